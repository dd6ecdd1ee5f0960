"""Tests for description merges, updates and abbreviation expansion, with hand-computed expected results."""

import pytest

from procedure_costs.operators.abbreviations import expand_abbreviations
from procedure_costs.operators.catalog import merge_descriptions, update_descriptions
from procedure_costs.plans.descriptions import store_merged
from tests.support import assert_same_rows, table

CATALOG = [
    ("A", "L", "S"),
    ("B", None, "S"),
    ("C", None, None),
    ("D", None, None),
    ("E", "L2", None),
]
CATALOG += [("E", "L1", None), ("E", "L1", "S")]
EXPECTED_CATALOG_DESCRIPTIONS = [
    ("A", "L"),
    ("B", "S"),
    ("C", "G"),
    ("D", None),
    ("E", "L1"),
    ("E", "L2"),
]

ABBREVIATIONS = [
    (1, "w/o", "without"),
    (2, "red", "small crimson"),
    (3, "small", "tiny"),
    (4, "small", "compact"),
]
ABBREVIATIONS += [(5, "small", None), (6, "ring", "ring")]

# Each case holds the input text, then (expanded text, replacement count) without and with ignore_case and trim.
EXPANSIONS = [
    (
        "small bolt w/o nut",
        (" compact bolt without nut", 2),
        ("compact bolt without nut", 2),
    ),
    ("Small bolt", (" Small bolt", 0), ("compact bolt", 1)),
    ("a red ring", (" a small crimson ring", 2), ("a small crimson ring", 2)),
    ('"small bolt, w/o"', (' "small bolt, w/o"', 0), ('"small bolt, w/o"', 0)),
    ("small  bolt ", (" compact  bolt ", 1), ("compact  bolt", 1)),
    (
        "x " * 30_000 + "w/o",
        (" x" * 30_000 + " without", 1),
        ("x " * 30_000 + "without", 1),
    ),
    ("", (" ", 0), ("", 0)),
    (None, (None, 0), (None, 0)),
]


@pytest.fixture
def generated(spark):
    return spark.sql(
        "SELECT explode(array('A', 'B', 'C', 'N')) AS hcpcs_cd, 'G' AS short_description"
    )


def make_catalog(spark, rows):
    return table(
        spark, "code_catalog", [(order, *row) for order, row in enumerate(rows)]
    )


def test_merge_prefers_catalog_over_generated_descriptions(spark, generated):
    assert_same_rows(
        merge_descriptions(make_catalog(spark, CATALOG), generated),
        [*EXPECTED_CATALOG_DESCRIPTIONS, ("N", "G")],
    )


def test_null_catalog_code_blocks_inserts_unless_ignored(spark, generated):
    catalog = make_catalog(spark, [*CATALOG, (None, "blank", None)])
    without_inserts = [*EXPECTED_CATALOG_DESCRIPTIONS, (None, "blank")]
    assert_same_rows(merge_descriptions(catalog, generated), without_inserts)
    assert_same_rows(
        merge_descriptions(catalog, generated, ignore_null_codes=True),
        [*without_inserts, ("N", "G")],
    )


def test_overwriting_merged_table_requires_replace_flag(spark, out, generated):
    store_merged(out, make_catalog(spark, CATALOG), generated)
    with pytest.raises(FileExistsError):
        store_merged(out, make_catalog(spark, []), generated)
    assert (
        store_merged(out, make_catalog(spark, []), generated, replace=True).rows.count()
        == 4
    )


def test_update_overwrites_matches_even_with_null_and_is_idempotent(spark):
    merged = spark.createDataFrame(
        [*EXPECTED_CATALOG_DESCRIPTIONS, (None, "blank")],
        "hcpcs_cd string, descr string",
    )
    df = spark.sql(
        "SELECT explode(array('D', 'E', 'Z', NULL)) AS hcpcs_cd, 'old' AS text"
    )
    expected = [("D", None), ("E", "L1"), ("Z", "old"), (None, "old")]
    updated = update_descriptions(df, merged, "text")
    assert_same_rows(updated, expected)
    assert_same_rows(update_descriptions(updated, merged, "text"), expected)
    assert update_descriptions(df, merged, "other").columns == [
        "hcpcs_cd",
        "text",
        "other",
    ]


@pytest.mark.parametrize("inline_entries", [100, 0])
@pytest.mark.parametrize("lenient", [False, True])
def test_inline_and_join_based_expansion_match(spark, inline_entries, lenient):
    texts = table(
        spark, "code_lines", [(i, case[0]) for i, case in enumerate(EXPANSIONS)]
    )
    options = {
        "ignore_case": lenient,
        "trim": lenient,
        "inline_entries": inline_entries,
    }
    entries = table(spark, "abbreviations", ABBREVIATIONS)
    expanded = expand_abbreviations(texts, "line_text", "src_order", entries, **options)
    assert_same_rows(
        expanded.drop("src_order"),
        [(text, *results[lenient]) for text, *results in EXPANSIONS],
    )


@pytest.mark.parametrize("inline_entries", [100, 0])
def test_null_expansions_leave_words_unchanged(spark, inline_entries):
    texts = table(spark, "code_lines", [(1, "a b")])
    entries = table(spark, "abbreviations", [(1, "a", None)])
    expanded = expand_abbreviations(
        texts, "line_text", "src_order", entries, inline_entries=inline_entries
    )
    assert_same_rows(expanded, [(1, "a b", " a b", 0)])


@pytest.mark.parametrize("entries", [500, 501])
def test_expands_rows_with_duplicate_or_null_keys_independently(
    spark, nothing_fits_broadcast, entries
):
    rows = [(1, "a x y"), (1, "p q b"), (1, "p q b"), (None, "b"), (None, "a")]
    dictionary = [
        (0, "a", "AA"),
        (1, "b", "BB"),
        *((n, f"t{n}", "unused") for n in range(2, entries)),
    ]
    expanded = expand_abbreviations(
        table(spark, "code_lines", rows),
        "line_text",
        "src_order",
        table(spark, "abbreviations", dictionary),
    )
    assert sorted(row.expanded for row in expanded.collect()) == [
        " AA",
        " AA x y",
        " BB",
        " p q BB",
        " p q BB",
    ]
