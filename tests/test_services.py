"""Test that calls to external services are kept to a minimum. All services and responses are fakes."""

import json
import time
import uuid
from collections import Counter

import pytest

from procedure_costs.plans import outputs
from procedure_costs.plans.asking import fetch_with_cache
from procedure_costs.plans.descriptions import (
    complete_descriptions,
    generate_descriptions,
)
from procedure_costs.plans.locations import Geocoder, resolve_places
from procedure_costs.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    count_rows_read,
    stopping_before,
    table,
)


class CallLog:
    """Records each service call made by a Python worker as a file in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def around(self, service, key_fn):
        folder = self.folder

        def call_and_record(request):
            start_time = time.time()
            time.sleep(0.05)
            (folder / f"{uuid.uuid4()}.call").write_text(
                json.dumps([key_fn(request), start_time, time.time()])
            )
            return service(request)

        return call_and_record

    def calls(self):
        return [json.loads(file.read_text()) for file in self.folder.glob("*.call")]

    def counts(self):
        return Counter(key for key, _, _ in self.calls())

    def most_at_once(self):
        calls = self.calls()
        return max(
            sum(start <= timestamp < end for _, start, end in calls)
            for _, timestamp, _ in calls
        )


@pytest.fixture
def log(tmp_path):
    return CallLog(tmp_path)


@pytest.fixture
def prices(spark):
    return spark.range(451).selectExpr("format_string('%05d', id) AS hcpcs_cd")


@pytest.fixture
def catalog(spark):
    return table(
        spark, "code_catalog", [(1, "00450", None, None), (2, None, "blank", None)]
    )


def test_service_errors_do_not_abort_run_and_only_failed_calls_are_retried(
    out, prices, catalog, log
):
    def unreliable_service(request):
        assert ", ".join(request.codes) in request.prompt
        if request.batch_no == 1:
            raise TimeoutError("no reply")
        return (
            "Sorry"
            if request.batch_no == 2
            else json.dumps({code: f"About {code}" for code in request.codes[1:]})
        )

    service = log.around(unreliable_service, lambda request: request.batch_no)
    for _ in range(2):
        result = generate_descriptions(out, prices, catalog, service, max_calls=2)
        outcomes = result.rows.collect()
        status_counts = Counter(row.status for row in outcomes)
        assert status_counts == {
            "described": 247,
            "left_out": 3,
            "call_failed": 100,
            "unparsable": 100,
        }
        assert ("00449", 4, "described", "About 00449") in outcomes
        assert result.report == {"call_failed": 1, "unparsable": 1}
    assert log.counts() == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1}
    assert log.most_at_once() <= 2
    assert (
        out.table(outputs.SERVICE_REPLIES)
        .read()
        .filter("error = 'TimeoutError: no reply'")
        .count()
        == 2
    )


def test_replies_cached_before_crash_are_not_refetched(out, prices, catalog, log):
    service = log.around(
        lambda request: json.dumps(dict.fromkeys(request.codes, "text")),
        lambda r: r.batch_no,
    )
    original_append = Table.append

    def append_then_crash(target_table, *args):
        original_append(target_table, *args)
        if target_table == out.table(outputs.SERVICE_REPLIES):
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "append", append_then_crash)
        generate_descriptions(out, prices, catalog, service, calls_per_write=3)
    assert 0 < len(log.calls()) < 5
    result = generate_descriptions(out, prices, catalog, service, calls_per_write=3)
    assert result.rows.filter("status = 'described'").count() == 450
    assert log.counts() == dict.fromkeys(range(5), 1)


def test_new_code_triggers_one_additional_call(spark, out, prices, catalog, log):
    service = log.around(
        lambda request: json.dumps(dict.fromkeys(request.codes, "text")),
        lambda r: len(r.codes),
    )
    generate_descriptions(out, prices, catalog, service)
    result = generate_descriptions(
        out, prices.union(spark.sql("SELECT '!first'")), catalog, service
    )
    assert result.rows.filter("status = 'described'").count() == 451
    assert log.counts() == {100: 4, 50: 1, 1: 1}


def test_rounds_request_only_missing_descriptions_and_resume_after_crash(
    spark, out, log
):
    def partial_reply_service(request):
        if request.batch_no == 1:
            raise TimeoutError("no reply")
        return json.dumps({"A": None, request.codes[0]: f"About {request.codes[0]}"})

    def describe_codes(*codes, **options):
        prices = spark.createDataFrame([(code,) for code in codes], "hcpcs_cd string")
        return complete_descriptions(out, prices, catalog, service, **options).rows

    service = log.around(
        partial_reply_service,
        lambda request: f"{request.batch_no}:{''.join(request.codes)}",
    )
    catalog = table(
        spark,
        "code_catalog",
        [(1, "K", None, ""), (2, "B", None, None), (3, None, "blank", None)],
    )
    earlier_replies = table(
        spark,
        "description_replies",
        [(7, ["A"], '{"A": "Old", "C": null, "Z": "Unpriced"}')],
    )
    with stopping_before(outputs.GENERATED_JSON):
        describe_codes(*"ABCDK", earlier_replies=earlier_replies)
    expected = [
        ("B", 1, 0, "described", "About B"),
        ("C", 3, 2, "described", "About C"),
        ("D", 3, 2, "left_out", None),
    ]
    assert_same_rows(
        describe_codes(*"ABCDK", earlier_replies=earlier_replies), expected
    )
    next_run_df = describe_codes(*"ABCDKN", rounds=1)
    assert_same_rows(
        next_run_df,
        [("D", 1, 3, "described", "About D"), ("N", 1, 3, "left_out", None)],
    )
    assert log.counts() == {"0:BCD": 1, "1:CD": 1, "2:CD": 1, "3:DN": 1}
    expected_descriptions = [
        ("A", "Old"),
        ("Z", "Unpriced"),
        *((code, f"About {code}") for code in "BCD"),
    ]
    assert_same_rows(out.table(outputs.GENERATED).read(), expected_descriptions)


def test_each_call_batch_reads_only_its_own_requests(spark, out):
    def fake_fetch(requests_df):
        return requests_df.selectExpr("id", "string(NULL) AS error")

    def fetch_all():
        return fetch_with_cache(
            out.table("log"), spark.range(1_000), "id", fake_fetch, calls_per_write=100
        )

    # One scan each to store, count, partition and send the requests, regardless of the number of batches.
    assert count_rows_read(spark, fetch_all) == 4 * 1_000
    assert_same_rows(fetch_all(), spark.range(1_000))


def test_each_place_is_geocoded_once_with_zip_fallback_only_on_miss(spark, out, log):
    coordinates = {
        "1 Elm St, 10001": (1, 2),
        "10001": (9, 9),
        "20002": (3.5, 4.5),
        "3 Ash St, 30003": (95, 0),
    }
    places = [("1 Elm St", "10001")] * 2 + [
        ("2 Oak St", "20002"),
        ("3 Ash St", "30003"),
        (None, "30003"),
        ("", None),
    ]
    addresses = table(
        spark,
        "provider_addresses",
        [(n, n, s, None, "", z) for n, (s, z) in enumerate(places)],
    )
    expected = [
        ("1 Elm St, 10001", True, 1.0, 2.0, 2),
        ("2 Oak St, 20002", False, None, None, 1),
        ("3 Ash St, 30003", False, None, None, 1),
        ("20002", True, 3.5, 4.5, 1),
        ("30003", False, None, None, 2),
    ]
    geocoder = Geocoder.from_service(log.around(coordinates.get, str), max_calls=1)
    for _ in range(2):
        assert_same_rows(resolve_places(out, addresses, geocoder).rows, expected)
    assert log.counts() == {row[0]: 1 for row in expected}
    assert log.most_at_once() == 1
