"""Read and write whole JSON documents, as opposed to Spark's default JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.sources.tables import VersionedOutput
from procedure_costs.sources.text_files import with_file_order, raw_reader, sorted_lines

DOCUMENT_NAME = "document.json"


def read_json_object(
    spark: SparkSession, path: str, key_column: str, value_column: str
) -> DataFrame:
    """Read a JSON object as one row per entry, preserving order and duplicate keys."""
    entries = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    return with_file_order(
        raw_reader(spark).text(path, wholetext=True),
        path,
        F.explode(entries).alias(key_column, value_column),
    )


def write_json_object(
    df: DataFrame, key_column: str, value_column: str, output: VersionedOutput
) -> str:
    """Publish a single-file JSON object mapping the unique `key_column` to `value_column`, and return its path."""
    entry = F.regexp_replace(
        F.to_json(F.create_map(key_column, value_column)), r"\A\{|\}\z", ""
    )
    return _write_document(df, key_column, entry, "{}", output)


def write_json_records(df: DataFrame, key_column: str, output: VersionedOutput) -> str:
    """Publish a single-file JSON array sorted by the unique `key_column`, keeping null fields, and return its path."""
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return _write_document(df, key_column, record, "[]", output)


def _write_document(
    df: DataFrame, key_column: str, item: Column, brackets: str, output: VersionedOutput
) -> str:
    """Sort and write one item per line in parallel, then concatenate the part files.

    The whole document is never held in memory.
    """
    spark = df.sparkSession
    min_key, max_key = df.agg(F.min(key_column), F.max(key_column)).first()
    if min_key is None:
        lines_df = spark.range(1).select(F.lit(brackets))
    else:
        prefix = F.when(F.col(key_column) == min_key, brackets[0]).otherwise("")
        suffix = F.when(F.col(key_column) == max_key, brackets[1]).otherwise(",")
        lines_df = sorted_lines(df, key_column, F.concat(prefix, item, suffix))

    def write(output_dir: str) -> None:
        with filesystem.temporary_folder(spark, output_dir) as temp_dir:
            lines_df.write.text(f"{temp_dir}/parts")
            part_files = sorted(
                filesystem.find_descending(spark, temp_dir, "parts/part-*"),
                key=_part_number,
            )
            filesystem.concatenate_files(
                spark, part_files, f"{output_dir}/{DOCUMENT_NAME}"
            )

    return f"{output.publish(write)}/{DOCUMENT_NAME}"


def _part_number(path: str) -> int:
    return int(path.rpartition("/")[2].split("-")[1])
