"""Incrementally update generated descriptions from a stream of service replies."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from procedure_costs.columns import CODE
from procedure_costs.operators.replies import (
    extract_generated_descriptions,
    rejected_replies,
)
from procedure_costs.plans import outputs
from procedure_costs.sources.tables import Table, Warehouse
from procedure_costs.streaming.sinks import start_stream, upsert_by


def maintain_generated_descriptions(
    out: Warehouse, replies: DataFrame, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Upsert each code's latest description and append rejected replies to the quarantine table."""
    return (
        start_stream(
            extract_generated_descriptions(replies),
            "update",
            out,
            outputs.GENERATED,
            upsert_by([CODE]),
            interval,
        ),
        start_stream(
            rejected_replies(replies),
            "append",
            out,
            outputs.REJECTED_REPLIES,
            Table.append,
            interval,
        ),
    )
