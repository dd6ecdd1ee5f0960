"""Cache external service responses to avoid repeating requests."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.scratch import materialize
from procedure_costs.sources.tables import Table


def fetch_with_cache(
    cache_table: Table,
    requests: DataFrame,
    key: str,
    fetch: Callable[[DataFrame], DataFrame],
    calls_per_write: int | None,
    retry_failed: bool = True,
) -> DataFrame:
    """Call `fetch` for requests with no cached response, and return all successful cached responses.

    `fetch` adds the response columns and an `error` column. Its output is appended to `cache_table`
    in chunks of about `calls_per_write` calls, which limits the calls wasted by an interruption or
    a lost executor. Failed calls are stored too and, with `retry_failed`, are retried on the next
    run. Downstream steps read from the cache, so recomputing them never calls the service.
    """

    def read_successful_responses() -> DataFrame:
        return cache_table.read().filter(F.col("error").isNull()).drop("error")

    cache_exists = cache_table.exists()
    if cache_exists:
        requests = requests.join(
            read_successful_responses() if retry_failed else cache_table.read(),
            key,
            "left_anti",
        )
    pending = materialize(requests)
    pending_count = pending.count()
    if pending_count or not cache_exists:
        for chunk in _split_into_chunks(
            pending,
            key,
            math.ceil(pending_count / calls_per_write) if calls_per_write else 1,
        ):
            cache_table.append(fetch(chunk))
    return read_successful_responses()


def _split_into_chunks(df: DataFrame, key: str, num_chunks: int) -> Iterator[DataFrame]:
    """Hash-partition `df` by `key` into `num_chunks` chunks, each of which reads only its own files."""
    if num_chunks <= 1:
        return iter([df])
    partitioned = df.withColumn("_slice", F.pmod(F.hash(key), num_chunks)).repartition(
        "_slice"
    )
    materialized = materialize(partitioned, partition_by="_slice")
    return (
        materialized.filter(F.col("_slice") == chunk_id).drop("_slice")
        for chunk_id in range(num_chunks)
    )
