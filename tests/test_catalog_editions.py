"""Tests for XLSX catalog editions and their history. The corrupt files are synthetic."""

import random

import pytest

from procedure_costs.operators.catalog import merge_descriptions_by_edition
from procedure_costs.plans import outputs
from procedure_costs.plans.descriptions import (
    load_catalog_editions,
    merge_catalog_history,
)
from procedure_costs.queries import descriptions
from procedure_costs.schemas import InputError
from procedure_costs.sources.inputs import read_input
from tests.support import assert_same_rows, table, collect_tuples
from tests.xlsx import HEADER, make_catalog_workbook, make_inline_row, make_workbook

EDITIONS_SCHEMA = "file_name string, sheet_row long, hcpc string, long_description string, short_description string"


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def reference_history(rows):
    candidates = {}
    for file, _, code, *texts in rows:
        if code is not None and first_non_null(*texts) is not None:
            candidates.setdefault(code, {}).setdefault(file, []).append(
                first_non_null(*texts)
            )
    history = []
    for code, by_file in candidates.items():
        versions = []
        for file in sorted(by_file):
            if not versions or versions[-1][0] != min(by_file[file]):
                versions.append((min(by_file[file]), file))
        ends = [file for _, file in versions[1:]] + [None]
        history += [
            (code, number, *version, end)
            for number, (version, end) in enumerate(zip(versions, ends), 1)
        ]
    return history


def reference_merge(rows, generated):
    merged = {
        (file, code, first_non_null(*texts, generated.get(code)), False)
        for file, _, code, *texts in rows
        if code
    }
    for file in {row[0] for row in rows}:
        codes = {row[2] for row in rows if row[0] == file}
        merged |= {
            (file, code, text, None in codes)
            for code, text in generated.items()
            if code not in codes
        }
    return merged


@pytest.fixture
def random_editions():
    rng = random.Random(2)
    texts = [None, None, "a", "b", " "]
    rows = [
        (f"e{rng.randrange(6)}", n, rng.choice("ABCDEFG"), *rng.choices(texts, k=2))
        for n in range(60)
    ]
    return [*rows, ("e2", 99, None, "no code", None), ("e9", 2, None, "no code", None)]


def test_reads_cells_as_displayed_and_quarantines_invalid_files(spark, out):
    shared_strings = "<si><r><t>Two </t></r><r><t>runs &amp; more</t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si>"
    sheet = (
        make_inline_row(
            1, ["NOTE", "SHORT DESCRIPTION", "HCPC", "LONG DESCRIPTION", "HCPC"]
        )
        + make_inline_row(2, ["x", " short ", "00100", None, "second code column"])
        + make_inline_row(3, ["only a note"])
        + '<row r="7"><c r="B7" t="s"><v>1</v></c><c r="C7"><v>1262</v></c><c r="D7" t="s"><v>0</v></c></row>'
        + '<row><c/><c t="str"><f>A1</f><v>formula</v></c><c r="AC8"><v>9</v></c></row>'
    )
    files = {
        "good.xlsx": make_workbook(sheet, shared_strings),
        "empty.xlsx": make_catalog_workbook([]),
        "cut.xlsx": make_workbook(sheet, shared_strings)[:300],
        "bad_xml.xlsx": make_workbook(sheet + "<row>", shared_strings),
        "renamed.xlsx": make_catalog_workbook([("A", "b", "c")], ("hcpc", *HEADER[1:])),
        "late_header.xlsx": make_workbook(
            make_inline_row(2, HEADER) + make_inline_row(3, "abc")
        ),
    }
    result = load_catalog_editions(
        out, table(spark, "catalog_workbooks", files.items())
    )
    expected = [
        (2, "00100", None, " short "),
        (7, "1262", "Two runs & more", None),
        (8, None, None, "formula"),
    ]
    assert_same_rows(result.rows, [("good.xlsx", *row) for row in expected])
    problems = dict(out.table(outputs.UNUSABLE_WORKBOOKS).read().collect())
    assert set(problems) == set(files) - {"good.xlsx", "empty.xlsx"}
    assert problems["renamed.xlsx"] == "missing columns: HCPC"
    assert result.report == {"unusable_files": 4}


def test_single_byte_corruption_does_not_fail_load(spark, out):
    # Simulate corruption by setting each byte in turn to 12, the ID of a different ZIP compression method.
    workbook = make_catalog_workbook([("A1", "Long", "Short")])
    files = [
        (f"{i}.xlsx", workbook[:i] + bytes([12]) + workbook[i + 1 :])
        for i in range(len(workbook))
    ]
    result = load_catalog_editions(out, table(spark, "catalog_workbooks", files))
    assert result.report["unusable_files"] + result.rows.count() == len(files)
    assert (
        not out.table(outputs.UNUSABLE_WORKBOOKS)
        .read()
        .filter("problem LIKE '%OSError%'")
        .isEmpty()
    )


def test_invalid_current_catalog_raises_input_error(spark, tmp_path):
    (tmp_path / "catalog.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(InputError, match="catalog.xlsx cannot be used"):
        read_input(spark, "code_catalog", str(tmp_path / "catalog.xlsx"))


def test_history_is_independent_of_edition_arrival_order(spark, out, random_editions):
    for files in (("e0", "e4", "e5"), ("e1", "e2", "e3", "e9"), ("e4", "e1")):
        editions = spark.createDataFrame(
            [row for row in random_editions if row[0] in files], EDITIONS_SCHEMA
        )
        history = merge_catalog_history(out, editions).rows
    assert_same_rows(history, reference_history(random_editions))


def test_merges_each_edition_independently(spark, random_editions):
    generated = {"A": "made", "B": None, "Y": "new", "Z": None}
    merged = merge_descriptions_by_edition(
        spark.createDataFrame(random_editions, EDITIONS_SCHEMA),
        spark.createDataFrame(
            list(generated.items()), "hcpcs_cd string, short_description string"
        ),
    )
    assert_same_rows(merged, reference_merge(random_editions, generated))


def test_queries_match_reference_on_sample_workbooks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_tuples(descriptions.load_catalog_workbooks(spark, data_dir))
    generated = dict(descriptions.parse_description_replies(spark, data_dir).collect())
    assert rows
    assert_same_rows(
        descriptions.catalog_history(spark, data_dir), reference_history(rows)
    )
    assert_same_rows(
        descriptions.merge_descriptions_by_edition(spark, data_dir),
        reference_merge(rows, generated),
    )
