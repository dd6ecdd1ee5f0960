"""Parse CSV files with varying column layouts into typed claims."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import SOURCE_ORDER, SOURCE_COLUMNS
from procedure_costs.distributed.joins import balanced_join, ensure_size_stats
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.csv import (
    null_if_missing,
    parse_number,
    split_fields,
    unquote,
)
from procedure_costs.functions.evaluation import with_pushdown_barrier
from procedure_costs.functions.text import lower_ascii


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header source order, field count and 1-based source column `positions`.

    `positions` is null if the header is malformed or is missing a source column.
    """
    header_keys_df = (
        lines_df.groupBy("file_name")
        .agg(F.min(SOURCE_ORDER).alias(SOURCE_ORDER))
        .select(SOURCE_ORDER)
    )
    header_names = F.transform(
        split_fields(F.col("line_text")), lambda field: lower_ascii(unquote(field))
    )
    positions = F.transform(
        F.lit(list(SOURCE_COLUMNS)),
        lambda name: F.array_position("names", name).cast("int"),
    )
    return (
        lines_df.join(ensure_size_stats(header_keys_df), SOURCE_ORDER, "left_semi")
        .withColumn("names", header_names)
        .select(
            "file_name",
            F.col(SOURCE_ORDER).alias("header_order"),
            F.size("names").alias("field_count"),
            F.when(F.array_min(positions) > 0, positions).alias("positions"),
        )
    )


def parse_claim_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and set its `outcome`: `loaded` with typed columns, or `rejected` with a `reason` and raw text.

    Headers and empty lines are `skipped`. Each line is joined to its file's column layout and parsed
    independently, so a large file is processed in parallel with one task per input split.
    """
    joined_df = balanced_join(
        lines_df, materialize(parse_file_headers(lines_df)), "file_name"
    )
    source_fields = F.transform(
        "positions", lambda position: unquote(F.try_element_at("fields", position))
    )
    fields_df = joined_df.select(
        "*", with_pushdown_barrier(fields=split_fields(F.col("line_text")))
    ).select(
        "*", with_pushdown_barrier(texts=F.transform(source_fields, null_if_missing))
    )

    raw_cols = {
        name: F.col("texts")[index] for index, name in enumerate(SOURCE_COLUMNS)
    }
    numeric_cols = {
        name: parse_number(raw_cols[name], dtype)
        for name, dtype in SOURCE_COLUMNS.items()
        if dtype != "string"
    }
    reason = (
        F.when(F.col("positions").isNull(), "missing_column")
        .when(
            F.col("fields").isNull() | (F.size("fields") != F.col("field_count")),
            "malformed",
        )
        .when(
            reduce(
                or_,
                (
                    raw_cols[name].isNotNull() & F.col(name).isNull()
                    for name in numeric_cols
                ),
            ),
            "bad_number",
        )
    )
    typed_cols = (
        F.col(name) if name in numeric_cols else raw_col.alias(name)
        for name, raw_col in raw_cols.items()
    )
    validated_df = fields_df.select(
        "*", with_pushdown_barrier(**numeric_cols)
    ).withColumn("reason", reason)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    is_skipped = (F.col(SOURCE_ORDER) == F.col("header_order")) | (
        F.col("line_text") == ""
    )
    outcome = (
        F.when(is_skipped, "skipped")
        .when(F.col("reason").isNull(), "loaded")
        .otherwise("rejected")
    )
    return validated_df.select(
        SOURCE_ORDER,
        "file_name",
        *typed_cols,
        "reason",
        rejected_text,
        outcome.alias("outcome"),
    )


def loaded_claims(parsed_df: DataFrame) -> DataFrame:
    """Return the valid claims from the output of `parse_claim_lines`."""
    return parsed_df.filter(F.col("outcome") == "loaded").select(
        SOURCE_ORDER, "file_name", *SOURCE_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by `parse_claim_lines`, with the reason and raw text."""
    return parsed_df.filter(F.col("outcome") == "rejected").select(
        SOURCE_ORDER, "file_name", "reason", "line_text"
    )


def count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    """Count the read, loaded and rejected lines in each file."""
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_lines")
        for outcome in ("loaded", "rejected")
    )
    return parsed_df.groupBy("file_name").agg(F.count("*").alias("read_lines"), *counts)
