"""Streaming table sinks with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from procedure_costs.plans import outputs
from procedure_costs.session import is_single_process
from procedure_costs.sources.tables import Table, Warehouse

# State never expires, so it must be stored off-heap. Explicit session settings override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[Table, DataFrame, dict], None]


def upsert_by(key: Sequence[str]) -> BatchWriter:
    """Return a writer that upserts each micro-batch by `key`."""
    return lambda table, batch_df, notes: table.upsert(batch_df, key, notes)


def start_stream(
    df: DataFrame,
    output_mode: str,
    out: Warehouse,
    table_name: str,
    write_fn: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_fn` with the target table, each micro-batch and its commit metadata.

    The metadata records the batch id. On restart Spark replays the last batch, which is skipped
    if already committed. The query fails if the table was populated by another writer.
    """
    table = out.table(table_name)

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        notes = {"stream": query_id, "batch": batch_id}
        last_commit = table.notes()
        if table.exists() and last_commit.get("stream") != query_id:
            raise FileExistsError(
                f"{table.path} holds rows that this stream's state knows nothing of"
            )
        if last_commit == notes:
            # Spark commits a batch's state only if its rows are computed.
            batch_df.count()
        else:
            write_fn(table, batch_df, notes)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_idempotently)
        .trigger(**trigger)
    )
    with _state_defaults(out.spark):
        return writer.option(
            "checkpointLocation",
            f"{out.path}/{outputs.STREAM_CHECKPOINTS}/{table_name}",
        ).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    settings = dict(_STATE_SETTINGS)
    if is_single_process(spark):
        # State partitions are never coalesced, and Spark's default of 200 state stores is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
