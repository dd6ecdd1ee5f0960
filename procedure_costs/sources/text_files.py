"""Read and write text files, preserving line order."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.columns import SOURCE_ORDER
from procedure_costs.distributed.joins import balanced_join, ensure_size_stats
from procedure_costs.distributed.scratch import materialize
from procedure_costs.sources.tables import VersionedOutput

_FILE_SPLIT_KEY = ("file_name", "file_block_start")
_SCHEME_AND_HOST = "^[^/:]+:(//[^/]*)?"


def raw_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with recursive file lookup. Spark still ignores names that start with . or _."""
    return spark.read.option("recursiveFileLookup", "true")


def file_name(spark: SparkSession, root: str) -> Column:
    """Return each row's file path relative to the scanned `root`, which distinguishes files with the same name."""
    root_path = re.sub(
        _SCHEME_AND_HOST, "", filesystem.qualify_path(spark, root)
    ).rstrip("/")
    depth = root_path.count("/") - filesystem.is_file(spark, root)
    encoded_path = F.regexp_replace(
        "_metadata.file_path", f"{_SCHEME_AND_HOST}(/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def with_file_order(scan_df: DataFrame, root: str, *columns: Column | str) -> DataFrame:
    """Select `columns` from a scan of `root`, adding `file_name` and the global row number `src_order`.

    Files are ordered by name. Spark packs file splits into tasks by size, so a row id orders
    rows only within a split; each split's offset is the row count of the preceding splits.
    The data rows are not shuffled, and the running total is computed over one row per split.
    """
    selected_df = scan_df.select(
        file_name(scan_df.sparkSession, root), "_metadata.file_block_start", *columns
    )
    indexed_df = materialize(
        selected_df.withColumn("_id", F.monotonically_increasing_id())
    )
    split_stats = indexed_df.groupBy(*_FILE_SPLIT_KEY).agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy(*_FILE_SPLIT_KEY))
    offsets = split_stats.select(
        *_FILE_SPLIT_KEY, (cumulative_count - F.col("_last_id")).alias("_shift")
    )
    return balanced_join(
        indexed_df, ensure_size_stats(offsets), _FILE_SPLIT_KEY
    ).select(
        (F.col("_id") + F.col("_shift")).alias(SOURCE_ORDER),
        "file_name",
        *selected_df.columns[len(_FILE_SPLIT_KEY) :],
    )


def read_lines(
    spark: SparkSession, path: str, except_files: DataFrame | None = None
) -> DataFrame:
    """Read the UTF-8 files at or below `path` as (src_order, file_name, line_text), one row per line.

    Files whose `file_name` is in `except_files` are not opened.
    """
    paths = [path]
    if except_files is not None:
        listing = (
            raw_reader(spark)
            .format("binaryFile")
            .load(path)
            .select("path", file_name(spark, path))
        )
        new_files = listing.join(except_files, "file_name", "left_anti")
        paths = [filesystem.escape_glob(file.path) for file in new_files.collect()]
    if not paths:
        return spark.createDataFrame(
            [], f"{SOURCE_ORDER} bigint, file_name string, line_text string"
        )
    return with_file_order(
        raw_reader(spark).text(paths), path, F.col("value").alias("line_text")
    )


def sorted_lines(df: DataFrame, sort_col: str, line_col: Column | str) -> DataFrame:
    """Select `line_col`, sorted by `sort_col` within and across partitions."""
    return (
        df.repartitionByRange(sort_col).sortWithinPartitions(sort_col).select(line_col)
    )


def write_lines(
    df: DataFrame, sort_col: str, line_col: Column | str, output: VersionedOutput
) -> str:
    """Commit `line_col` as UTF-8 files whose lines are sorted by `sort_col` when read in file name order."""
    return output.publish(sorted_lines(df, sort_col, line_col).write.text)
