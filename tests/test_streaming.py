"""Test that streaming results match the reference SQL regardless of arrival order, batch boundaries and restarts."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from procedure_costs.plans import outputs
from procedure_costs.plans.prices import build_price_table
from procedure_costs.queries import sql
from procedure_costs.queries.dataset import Dataset
from procedure_costs.sources.inputs import stream_input
from procedure_costs.sources.tables import VersionedOutput
from procedure_costs.streaming import claims, replies, requests
from procedure_costs.streaming.sinks import await_queries
from tests.support import SimulatedCrash, assert_same_rows


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.001")


def query_expected_rows(data, query_name):
    connection = duckdb.connect()
    for kind in ("claims", "code_list", "price_requests", "description_replies"):
        connection.sql(f"CREATE TABLE {kind} AS FROM '{data.path(kind)}'")
    return connection.sql(sql.load_sql(query_name)).fetchall()


def run_stream_with_failure(data, base_dir, kind, start_queries, redeliver=False):
    """Stream the rows in random order from three files, crashing once between a write and its checkpoint."""
    rows = pq.read_table(data.path(kind))
    indices = random.Random(3).sample(range(len(rows)), len(rows))
    indices_per_file = [
        indices[0::3],
        indices[1::3],
        indices[2::3] + (indices[:60] if redeliver else []),
    ]
    landing_dir = base_dir / "landing"
    landing_dir.mkdir()
    original_publish = VersionedOutput.publish

    def write_input_file(file_index):
        pq.write_table(
            rows.take(indices_per_file[file_index]),
            landing_dir / f"{file_index}.parquet",
        )

    def run_stream():
        await_queries(
            *start_queries(
                stream_input(data.spark, kind, str(landing_dir), files_per_batch=1)
            )
        )

    def crash_after_second_write(output, *args):
        version_dir = original_publish(output, *args)
        if output.version() == 2:
            raise SimulatedCrash
        return version_dir

    write_input_file(0)
    write_input_file(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedOutput, "publish", crash_after_second_write)
        run_stream()
    write_input_file(2)
    run_stream()


def test_each_request_is_answered_exactly_once(data, out, tmp_path):
    build_price_table(out, data.claims, data.code_list)
    run_stream_with_failure(
        data,
        tmp_path,
        "price_requests",
        lambda df: [requests.answer_requests(out, df)],
        redeliver=True,
    )
    assert_same_rows(
        out.table(outputs.STREAMED_ANSWERS).read(),
        query_expected_rows(data, "stream_price_lookup"),
    )


def test_late_arriving_request_does_not_overwrite_newer_request(data, out, tmp_path):
    run_stream_with_failure(
        data,
        tmp_path,
        "price_requests",
        lambda df: [requests.track_latest_requests(out, df)],
        True,
    )
    assert_same_rows(
        out.table(outputs.LATEST_REQUESTS).read(),
        query_expected_rows(data, "stream_latest_request"),
    )


def test_hourly_demand_counts_each_request_once_by_event_time(data, out, tmp_path):
    build_price_table(out, data.claims, data.code_list)
    run_stream_with_failure(
        data,
        tmp_path,
        "price_requests",
        lambda df: [requests.track_hourly_demand(out, df)],
        True,
    )
    assert_same_rows(
        out.table(outputs.HOURLY_DEMAND).read(),
        query_expected_rows(data, "stream_hourly_demand"),
    )


def test_streaming_price_table_matches_batch_result(data, out, tmp_path):
    run_stream_with_failure(
        data,
        tmp_path,
        "claims",
        lambda df: [claims.maintain_price_table(out, df, data.code_list)],
    )
    assert_same_rows(
        out.table(outputs.PRICES).read(), query_expected_rows(data, "build_price_table")
    )


def test_highest_batch_takes_precedence_and_rejected_replies_are_quarantined_once(
    data, out, tmp_path
):
    run_stream_with_failure(
        data,
        tmp_path,
        "description_replies",
        lambda df: replies.maintain_generated_descriptions(out, df),
    )
    assert_same_rows(
        out.table(outputs.GENERATED).read(),
        query_expected_rows(data, "stream_generated_descriptions"),
    )
    assert_same_rows(
        out.table(outputs.REJECTED_REPLIES).read(),
        query_expected_rows(data, "rejected_replies"),
    )


def test_uses_rocksdb_state_store_and_rejects_table_written_by_another_job(
    spark, data, out
):
    query = requests.track_latest_requests(out, data.stream("price_requests"))
    await_queries(query)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

    build_price_table(out, data.claims, data.code_list)
    with pytest.raises(StreamingQueryException, match="state knows nothing of"):
        await_queries(
            claims.maintain_price_table(out, data.stream("claims"), data.code_list)
        )
