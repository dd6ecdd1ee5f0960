"""Extract and validate descriptions from the raw replies of a language model service."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import CLAIM_DESCRIPTION, CODE
from procedure_costs.functions.evaluation import with_pushdown_barrier
from procedure_costs.functions.replies import (
    object_entries,
    repair_reply,
    values_are_strings,
)
from procedure_costs.functions.text import distinct_terms, word_count

WORD_LIMIT = 15
EXCERPT_LENGTH = 200


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the `repaired` text and its parsed `entries`, which are null if the reply is rejected."""
    repaired = replies.select(
        "*", with_pushdown_barrier(repaired=repair_reply("response_text"))
    )
    return repaired.select("*", _repaired_entries_expr())


def drop_full_texts(parsed_replies: DataFrame) -> DataFrame:
    """Trim parsed replies to the data that `get_latest_descriptions` and `filter_rejected_replies` need."""
    return parsed_replies.drop("response_text").withColumn(
        "repaired", F.substring("repaired", 1, EXCERPT_LENGTH)
    )


def extract_generated_descriptions(replies: DataFrame) -> DataFrame:
    """Return the latest description, its batch ID and the reply count for each code in an accepted reply.

    Includes unrequested codes and null descriptions. Supports streaming DataFrames.
    """
    return get_latest_descriptions(parse_replies(replies))


def get_latest_descriptions(parsed_replies: DataFrame) -> DataFrame:
    """Return the result of `extract_generated_descriptions` for already parsed replies."""
    entries = _deduplicate_entries(parsed_replies).select(
        "batch_id", F.inline("entries")
    )
    return entries.groupBy(F.col("key").alias(CODE)).agg(
        F.max_by("value", "batch_id").alias("short_description"),
        F.max("batch_id").alias("batch_id"),
        F.count("*").alias("reply_count"),
    )


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Return failed calls and unparsable replies, with an excerpt to identify each reply."""
    return filter_rejected_replies(parse_replies(replies))


def filter_rejected_replies(parsed_replies: DataFrame) -> DataFrame:
    """Return the result of `rejected_replies` for already parsed replies."""
    return parsed_replies.filter(F.col("entries").isNull()).select(
        "batch_id",
        F.when(F.col("repaired").isNull(), "call_failed")
        .otherwise("unparsable")
        .alias("reason"),
        F.substring("repaired", 1, EXCERPT_LENGTH).alias("excerpt"),
        F.size("requested_codes").cast("bigint").alias("requested_count"),
    )


def audit_replies(replies: DataFrame, word_limit: int = WORD_LIMIT) -> DataFrame:
    """Count requested, answered, missing and unrequested codes, and overlong descriptions, per accepted reply."""
    typed_entries = F.zip_with(
        "entries",
        values_are_strings(F.col("repaired")),
        lambda entry, is_text: entry.withField("is_text", is_text),
    )
    accepted_replies = (
        parse_replies(replies)
        .filter(F.col("entries").isNotNull())
        .withColumn("entries", typed_entries)
    )

    requested_codes = F.array_distinct(F.array_compact("requested_codes"))
    described_codes = F.filter("entries", lambda entry: entry["value"].isNotNull())[
        "key"
    ]
    overlong_entries = F.filter(
        "entries",
        lambda entry: entry["is_text"] & (word_count(entry["value"]) > word_limit),
    )
    audit_arrays = {
        "requested": requested_codes,
        "answered": F.array_intersect(requested_codes, described_codes),
        "unanswered": F.array_except(requested_codes, described_codes),
        "volunteered": F.array_except(F.col("entries.key"), requested_codes),
        "too_long": overlong_entries,
    }
    return _deduplicate_entries(accepted_replies).select(
        "batch_id",
        *(
            F.size(array_col).cast("bigint").alias(name)
            for name, array_col in audit_arrays.items()
        )
    )


def get_outcomes_per_code(replies: DataFrame) -> DataFrame:
    """Return the `batch_id`, `status` and generated description for each code requested in each call."""
    parsed_replies = _deduplicate_entries(parse_replies(replies)).withColumn(
        "answers", F.map_from_entries("entries")
    )
    description = F.try_element_at("answers", CODE)
    status = (
        F.when(F.col("response_text").isNull(), "call_failed")
        .when(F.col("answers").isNull(), "unparsable")
        .when(description.isNull(), "left_out")
        .otherwise("described")
    )
    return parsed_replies.withColumn(CODE, F.explode("requested_codes")).select(
        CODE, "batch_id", status.alias("status"), description.alias("short_description")
    )


def get_latest_outcomes(replies: DataFrame) -> DataFrame:
    """Return the number of `attempts` and the latest outcome for each requested code."""
    latest_outcome = F.max(
        F.struct(F.col("batch_id").alias("batch_no"), "status", "short_description")
    ).alias("last")
    per_code = (
        get_outcomes_per_code(replies)
        .groupBy(CODE)
        .agg(F.count("*").alias("attempts"), latest_outcome)
    )
    return per_code.select(CODE, "attempts", "last.*")


def coalesce_descriptions(*tables: DataFrame) -> DataFrame:
    """Return every code in `tables` with its first non-null `short_description`, in argument order."""
    ranked_tables = (
        table.select(CODE, "short_description", F.lit(rank).alias("rank"))
        for rank, table in enumerate(tables)
    )
    first_non_null = F.min_by(
        "short_description", F.when(F.isnotnull("short_description"), F.col("rank"))
    )
    return (
        reduce(DataFrame.union, ranked_tables)
        .groupBy(CODE)
        .agg(first_non_null.alias("short_description"))
    )


def check_against_claims(
    generated_descriptions: DataFrame, claims: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Score each generated description by the fraction of its terms found in its code's most frequent claim description."""
    claim_descriptions = (
        claims.filter(F.col(CLAIM_DESCRIPTION).isNotNull())
        .groupBy(CODE, CLAIM_DESCRIPTION)
        .count()
        .groupBy(CODE)
        .agg(
            F.min(F.struct(-F.col("count"), CLAIM_DESCRIPTION))[
                CLAIM_DESCRIPTION
            ].alias("claim_description"),
            F.sum("count").alias("claim_count"),
        )
    )
    generated_terms, claim_terms = (
        distinct_terms(col_name, "a-z0-9")
        for col_name in ("short_description", "claim_description")
    )
    overlap_ratio = F.size(
        F.array_intersect(generated_terms, claim_terms)
    ) / F.greatest(F.size(generated_terms), F.lit(1))
    verdict = (
        F.when(F.isnull("score"), "unchecked")
        .when(F.col("score") < threshold, "doubtful")
        .otherwise("supported")
    )
    return (
        generated_descriptions.select(CODE, "short_description")
        .filter(F.col("short_description").isNotNull())
        .join(claim_descriptions, CODE, "left")
        .fillna({"claim_count": 0})
        .withColumn(
            "score", F.when(F.col("claim_description").isNotNull(), overlap_ratio)
        )
        .withColumn("verdict", verdict)
    )


@cache
def _repaired_entries_expr() -> Column:
    """Return the `entries` expression, cached because building it takes hundreds of JVM calls."""
    return with_pushdown_barrier(entries=object_entries(F.col("repaired")))


def _deduplicate_entries(parsed_replies: DataFrame) -> DataFrame:
    """Deduplicate each reply's entries by sorting within the row and keeping the last entry per key."""
    indexed_keys = F.transform(
        "entries.key",
        lambda key, index: F.struct(key.alias("key"), index.alias("place")),
    )
    sorted_keys = F.sort_array(indexed_keys)
    last_per_key = F.filter(
        "by_key",
        lambda item, index: ~item["key"].eqNullSafe(F.get("by_key", index + 1)["key"]),
    )
    entries = F.transform(last_per_key, lambda item: F.col("entries")[item["place"]])
    other_cols = [name for name in parsed_replies.columns if name != "entries"]
    return parsed_replies.select("*", with_pushdown_barrier(by_key=sorted_keys)).select(
        *other_cols, with_pushdown_barrier(entries=entries)
    )
