"""Tests for the serving database, using an embedded database private to this process."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from procedure_costs.sources.database import (
    PASSWORD_ENV_VAR,
    SETTINGS_PREFIX,
    get_configured_database,
    serving_database,
)
from tests.support import assert_same_rows, count_rows_read, setting

CODES = ["a", "a", "A", "a ", "a.", "", " ", "00501", "é\N{SLIGHTLY SMILING FACE}"]


@pytest.fixture
def database(spark):
    with serving_database(spark) as embedded_db:
        yield embedded_db


def test_replace_overwrites_table_and_round_trips_rows(spark, database):
    rows = [
        (n, code, 0.1 * n / 3, "x" * 40_000 * (n == 1), None if n % 2 else code)
        for n, code in enumerate(CODES)
    ]
    assert not database.has_table("prices")
    database.replace("prices", spark.range(3))
    schema = "id long, code string, amount double, long_text string, with_gaps string"
    database.replace("prices", spark.createDataFrame(rows, schema))
    assert_same_rows(database.read("prices", split_by="id"), rows)
    assert not database.has_table("prices_loading")


@pytest.mark.parametrize("codes", [CODES, [*CODES, None, None], []])
def test_distinct_uses_exact_string_comparison(spark, database, codes):
    database.replace(
        "codes", spark.createDataFrame([(code,) for code in codes], "code string")
    )
    assert_same_rows(
        database.distinct_texts("codes", "code"), [(code,) for code in set(codes)]
    )


def test_exact_match_filter_is_pushed_down(spark, database):
    codes = [*CODES, "x' OR '1'='1", "%"]
    database.replace(
        "codes", spark.createDataFrame(enumerate(codes), "id long, code string")
    )
    for filter_value in ("a", "a ", "", "x' OR '1'='1", "%", "_"):
        actual = database.rows_with("codes", {"code": filter_value})
        assert_same_rows(
            actual, [row for row in enumerate(codes) if row[1] == filter_value]
        )
    assert (
        count_rows_read(spark, database.rows_with("codes", {"code": "a"}).collect) == 2
    )


def test_text_updates_match_exact_keys_and_are_atomic(spark, database):
    def build_updates(*pairs):
        return database.setting_texts(
            "codes",
            "code",
            "text",
            spark.createDataFrame(pairs, "key string, text string"),
        )

    database.replace(
        "codes",
        spark.createDataFrame([("a",), ("a",), ("a ",), ("A",), ("b",)], "code string"),
    )
    database.transaction(
        build_updates(("a", "x" * 40_000), ("A", ""), ("b", "old"), (None, "blank"))
    )
    database.transaction(build_updates(("b", None)))
    with pytest.raises(Py4JJavaError):
        database.transaction([*build_updates(("a", "never")), "DROP TABLE absent"])
    assert_same_rows(
        database.read("codes"),
        [*[("a", "x" * 40_000)] * 2, ("a ", None), ("A", ""), ("b", None)],
    )


def test_replace_retries_load_after_duplicate_commit(spark, database, monkeypatch):
    original_jdbc, loads = DataFrameWriter.jdbc, []

    def duplicate_first_load(writer, url, name, mode, options):
        original_jdbc(writer, url, name, mode, options)
        if not loads:
            original_jdbc(writer, url, name, "append", options)
        loads.append(name)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_load)
    database.replace("prices", spark.range(5))
    assert len(loads) == 2
    assert_same_rows(database.read("prices", split_by="id"), spark.range(5))


def test_reads_connection_settings_from_session_and_environment(spark, monkeypatch):
    # The URL, user and password are dummy values; no connection is opened.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    assert get_configured_database(spark) is None
    with setting(spark, f"{SETTINGS_PREFIX}url", "jdbc:postgresql://db.invalid/prices"):
        with setting(spark, f"{SETTINGS_PREFIX}user", "loader"):
            database = get_configured_database(spark)
    assert database.options == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(database)
