"""Materialize intermediate tables in the cluster's shared checkpoint directory.

The tables survive executor loss and are deleted when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from procedure_costs import filesystem
from procedure_costs.session import is_single_process

# Disabling dictionary encoding speeds up writes and keeps the on-disk size closer to the in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = filesystem.create_temp_folder(
            spark, scratch_root, "procedure_costs"
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the application's scratch directory."""
    return f"{_get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like `checkpoint()`. It also enables column pruning in later
    steps and gives the planner accurate size statistics. Filters on the `partition_by`
    column benefit from partition pruning.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession), partition_by)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and delete it on exit, so scratch tables do not accumulate in long-running jobs."""
    spark = df.sparkSession
    with filesystem.temporary_folder(spark, _get_application_folder(spark)) as folder:
        yield _write_and_read(df, f"{folder}/rows")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until garbage collection, so a job that materializes its steps
    sequentially would hold disk space for all its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
