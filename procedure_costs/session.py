"""Spark session setup for the CLI."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
_TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings` applied. Master and resources come from `spark-submit`."""
    conf = SparkConf().setAppName("procedure_costs")
    conf.setAll(
        [
            *_TUNING_SETTINGS.items(),
            ("spark.ui.enabled", "false"),
            *(settings or {}).items(),
        ]
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
