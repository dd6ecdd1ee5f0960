"""Streaming jobs for patient price requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procedure_costs.columns import AMOUNT_COLUMNS, CODE, LOOKUP_KEY, STREET
from procedure_costs.distributed.scratch import materialize, materialized
from procedure_costs.operators import lookup
from procedure_costs.plans import outputs
from procedure_costs.sources.tables import Table, Warehouse
from procedure_costs.streaming.sinks import start_stream, upsert_by


def answer_requests(
    out: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the matching prices for each new request, using the price table snapshot at stream start."""
    prices = out.table(outputs.PRICES).read()

    def append_answers(table: Table, batch_df: DataFrame, notes: dict) -> None:
        with materialized(batch_df) as new_requests:
            answers = lookup.match_prices(new_requests, prices)
            table.append(
                answers.select(
                    "request_id", "requested_at", "client_id", STREET, *AMOUNT_COLUMNS
                ),
                notes,
            )

    return start_stream(
        _deduplicate_requests(requests),
        "append",
        out,
        outputs.STREAMED_ANSWERS,
        append_answers,
        interval,
    )


def track_latest_requests(
    out: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the latest request for each client."""
    latest_df = lookup.latest_requests(requests)
    return start_stream(
        latest_df,
        "update",
        out,
        outputs.LATEST_REQUESTS,
        upsert_by(["client_id"]),
        interval,
    )


def track_hourly_demand(
    out: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of total and unanswered request counts per hour and code."""
    priced_keys = materialize(
        out.table(outputs.PRICES).read().select(*LOOKUP_KEY).distinct()
    )
    key = ["hour_start", CODE]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("request_count", "unanswered_count")
    ]

    def upsert_counts(table: Table, batch_df: DataFrame, notes: dict) -> None:
        with materialized(batch_df) as new_requests, materialized(
            lookup.hourly_demand(new_requests, priced_keys)
        ) as counts:
            if table.exists():
                counts = (
                    counts.unionByName(table.read().join(counts, key, "left_semi"))
                    .groupBy(key)
                    .agg(*sum_exprs)
                )
            table.upsert(counts, key, notes)

    return start_stream(
        _deduplicate_requests(requests),
        "append",
        out,
        outputs.HOURLY_DEMAND,
        upsert_counts,
        interval,
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return lookup.complete_requests(requests).dropDuplicates(["request_id"])
