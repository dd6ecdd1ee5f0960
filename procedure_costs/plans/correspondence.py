"""Persistent log of all description service requests and replies."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import CODE
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators.catalog import build_code_batches
from procedure_costs.operators.services import DescriptionService, request_descriptions
from procedure_costs.plans import outputs
from procedure_costs.plans.asking import fetch_with_cache
from procedure_costs.sources.tables import Warehouse


@dataclass(frozen=True)
class DescriptionRequestLog:
    """Request log that persists batches before sending, so a batch number always identifies the same codes.

    At most `max_calls` calls run concurrently, and replies are persisted every `calls_per_write` calls.
    """

    out: Warehouse
    service: DescriptionService
    max_calls: int = 4
    calls_per_write: int = 100

    def batches(self) -> DataFrame:
        """Return all stored batches: batch_no, requested_codes, prompt, and the `round` within their run."""
        return self._stored(
            outputs.SERVICE_REQUESTS,
            "batch_no bigint, requested_codes array<string>, prompt string, round int",
        )

    def replies(self) -> DataFrame:
        """Return all stored replies as (batch_id, requested_codes, response_text)."""
        schema = "batch_no bigint, requested_codes array<string>, response_text string"
        return _to_replies(
            self._stored(outputs.SERVICE_REPLIES, schema).filter(
                F.isnotnull("response_text")
            )
        )

    def next_batch_no(self) -> int:
        return self.batches().count()

    def prepare(self, codes: DataFrame, round_no: int = 0) -> None:
        """Append new batches for the distinct `codes`, continuing from the last batch number."""
        batch_no = (F.col("batch_no") + self.next_batch_no()).alias("batch_no")
        new_batches = build_code_batches(codes).select(
            batch_no, "requested_codes", "prompt", F.lit(round_no).alias("round")
        )
        self.out.table(outputs.SERVICE_REQUESTS).append(new_batches)

    def send(self, batches: DataFrame, retry_failed: bool = True) -> DataFrame:
        """Return one reply per batch, null if the call failed. Only batches with no cached reply are sent."""
        requests = batches.select("batch_no", "requested_codes", "prompt")
        cache_table = self.out.table(outputs.SERVICE_REPLIES)
        fetch = partial(
            request_descriptions, service=self.service, max_calls=self.max_calls
        )
        cached_replies = fetch_with_cache(
            cache_table, requests, "batch_no", fetch, self.calls_per_write, retry_failed
        )
        return _to_replies(
            requests.join(
                cached_replies.select("batch_no", "response_text"), "batch_no", "left"
            )
        )

    def replies_about(self, codes: DataFrame) -> DataFrame:
        """Return the reply to the latest batch for each of the distinct `codes`. Only codes never requested get new batches."""
        self.prepare(codes.join(self._latest_batches(), CODE, "left_anti"))
        required_batches = self._latest_batches().join(codes, CODE, "left_semi")
        return self.send(
            materialize(self.batches().join(required_batches, "batch_no", "left_semi"))
        )

    def _latest_batches(self) -> DataFrame:
        requested_codes = self.batches().select(
            F.explode("requested_codes").alias(CODE), "batch_no"
        )
        return requested_codes.groupBy(CODE).agg(F.max("batch_no").alias("batch_no"))

    def _stored(self, table_name: str, fallback_schema: str) -> DataFrame:
        table = self.out.table(table_name)
        return (
            table.read()
            if table.exists()
            else self.out.spark.read.schema(fallback_schema).parquet()
        )


def _to_replies(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("batch_no").alias("batch_id"), "requested_codes", "response_text"
    )
