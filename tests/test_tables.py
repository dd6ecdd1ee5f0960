"""Test that tables are published atomically, so readers always see a complete version."""

import pytest
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.sources import tables
from tests.support import (
    assert_same_rows,
    list_part_files,
    count_shuffled_rows,
    stopping_before,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(f"VALUES {', '.join(map(repr, pairs))}").toDF(
        "key", "value"
    )


def test_interrupted_write_leaves_previous_version_intact(out, rows):
    table = out.table("t")
    snapshot_df = table.replace(rows((1, "old")))
    with stopping_before("t"):
        table.replace(rows((1, "half")))
    assert_same_rows(table.read(), [(1, "old")])
    table.replace(table.read().withColumn("value", F.lit("new")))
    assert_same_rows(table.read(), [(1, "new")])
    assert_same_rows(snapshot_df, [(1, "old")])


def test_latest_published_version_is_current(out):
    output = out.files("f")
    for step in range(1, 31):
        output.publish(lambda folder: None, {"notes": {"step": step}})
        assert (output.version(), output.notes()) == (step, {"step": step})
    assert output.versions() == list(range(1, 31))


def test_reading_missing_table_or_creating_existing_table_raises(out, rows):
    with pytest.raises(FileNotFoundError):
        out.table("t").read()
    out.table("t").create(rows((1, "a")))
    with pytest.raises(FileExistsError):
        out.table("t").create(rows((2, "b")))


def test_upsert_replaces_all_rows_for_key_and_writes_only_changes(spark, out, rows):
    table = out.table("t")
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(rows((1, "e"), (4, "f"), (4, "f")), ["key"])
    table.upsert(
        rows((1, "g"), (2, "gone")).withColumn(tables.DELETED, F.col("key") == 2),
        ["key"],
        {"step": 2},
    )
    assert_same_rows(table.read(), [(1, "g"), (3, "d"), (4, "f"), (4, "f")])
    assert_same_rows(table.read(2), [(1, "e"), (2, "c"), (3, "d"), (4, "f"), (4, "f")])
    assert spark.read.parquet(table.folder()).count() == 2
    assert table.notes() == {"step": 2}
    assert table.superseded_folders() == []
    with pytest.raises(ValueError, match="not a mix"):
        table.append(rows((5, "h")))
    with pytest.raises(ValueError, match="differ in the columns value"):
        table.upsert(rows((5, "h")).drop("value"), ["key"])


def test_many_upserts_are_compacted_into_full_snapshot(spark, out, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_CHANGES", 1)
    table = out.table("t")
    for step in range(3):
        table.upsert(rows((-1, f"v{step}"), (step, "new")), ["key"], {"step": step})
    assert_same_rows(
        spark.read.parquet(table.folder()),
        [(-1, "v2"), (0, "new"), (1, "new"), (2, "new")],
    )
    assert table.notes() == {"step": 2}
    assert table.upserts_between(1, table.version()).count() == 4
    assert table.superseded_folders() == [
        table.folder(version) for version in (1, 2, 3)
    ]


@pytest.fixture
def large(spark):
    return spark.range(100_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")


def test_small_upserts_are_compacted_without_rewriting_large_base(
    out, rows, large, monkeypatch
):
    table = out.table("t")
    table.replace(large)
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "find_descending")
        for step in range(40):
            changes_df = rows((step, "new"), (step + 1, "gone")).withColumn(
                tables.DELETED, F.col("value") == "gone"
            )
            table.upsert(changes_df, ["key"])
    assert_same_rows(
        table.read().filter("key <= 40"), [(step, "new") for step in range(40)]
    )
    assert (
        table.read().count() == 99_999
        and table.upserts_between(1, table.version()).count() == 80
    )
    superseded = table.superseded_folders()
    assert table.folder(1) not in superseded
    assert len(table.versions()) - len(superseded) <= tables.MAX_PENDING_CHANGES + 1


def test_small_appends_are_compacted(out, rows, large, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_CHANGES", 2)
    table = out.table("t")
    table.replace(large)
    for _ in range(7):
        table.append(rows((-1, "again")))
    assert table.read().filter("key = -1").count() == 7
    assert len(table.versions()) - len(table.superseded_folders()) <= 3


def test_append_accumulates_rows_and_accepts_empty_batches(out, rows):
    table = out.table("t")
    for batch_df in (
        rows((1, "a")).limit(0),
        rows((1, "a")),
        rows((1, "a")).limit(0),
        rows((1, "a")),
    ):
        table.append(batch_df)
    assert_same_rows(table.read(), [(1, "a"), (1, "a")])


def test_external_files_are_read_in_place_and_never_modified(out, rows, tmp_path):
    source_path = str(tmp_path / "source")
    rows((1, "a"), (2, "b")).write.parquet(source_path)
    source_files = list_part_files(source_path)
    table = out.table("t")
    table.adopt(source_path, rows((1, "a")).schema)
    table.upsert(rows((2, "c")), ["key"])
    assert_same_rows(table.read(), [(1, "a"), (2, "c")])
    assert list_part_files(source_path) == source_files and not list_part_files(
        table.folder(1)
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, out, nothing_fits_broadcast
):
    table = out.table("t")
    num_rows = 20_000
    actual = []
    table.replace(
        spark.range(num_rows).selectExpr("nullif(id, 1) AS key", "'old' AS value")
    )
    table.upsert(
        spark.range(0, num_rows, 100).selectExpr("id AS key", "'new' AS value"), ["key"]
    )
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(table.read().collect()))
        < num_rows / 10
    )
    assert_same_rows(
        actual,
        [
            (None if key == 1 else key, "old" if key % 100 else "new")
            for key in range(num_rows)
        ],
    )
