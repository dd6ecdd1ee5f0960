"""Tests that reading and writing raw text, CSV and JSON files preserves order and content."""

from pathlib import Path

import pytest

from procedure_costs.plans.dictionary import export_corpus
from procedure_costs.schemas import InputError
from procedure_costs.sources.inputs import read_input
from procedure_costs.sources.json_files import write_json_object, write_json_records
from procedure_costs.sources.text_files import read_lines
from tests.support import (
    assert_same_rows,
    read_json,
    list_part_files,
    setting,
    table,
    read_part_files,
)

ENTRIES = {
    "": " empty",
    'q"\\': "line\nbreak}",
    "{é": None,
    **{f"k{number}": "text" for number in range(40)},
}


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    files = {
        "a.csv": ["short", "", "é"],
        "b.csv": [f"line {number}" for number in range(500)],
        "c +é%.csv": ["z"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        actual = read_lines(spark, str(tmp_path))
    expected_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert_same_rows(
        actual, [(number, *line) for number, line in enumerate(expected_lines, 1)]
    )


def test_files_in_subfolders_are_named_by_relative_path(spark, tmp_path):
    root = tmp_path / "raw é+"
    names = ["a.csv", "day=1/a.csv", "day=2/late one/a.csv"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    assert_same_rows(
        read_lines(spark, f"{root}/"),
        [(number, name, name) for number, name in enumerate(names, 1)],
    )
    assert_same_rows(
        read_lines(spark, str(root / "day=1" / "a.csv")), [(1, "a.csv", "day=1/a.csv")]
    )


def test_code_list_preserves_quoted_commas_unicode_and_leading_zeros(spark, tmp_path):
    file = tmp_path / "codes.csv"
    file.write_text(
        'HCPCS Code,Description\n00100,"Visit, ""new"", 20–35 min \\"\nG0008,\n',
        encoding="utf-8",
    )
    expected = [(1, "00100", 'Visit, "new", 20–35 min \\'), (2, "G0008", None)]
    assert_same_rows(read_input(spark, "code_list", str(file)), expected)


def test_abbreviations_preserve_order_and_duplicate_keys(spark, tmp_path):
    file = tmp_path / "abbreviations.json"
    file.write_text(
        '{\n "w/o": "without",\n "µg": null,\n "w/o": "lacking"\n}', encoding="utf-8"
    )
    expected = [(1, "w/o", "without"), (2, "µg", None), (3, "w/o", "lacking")]
    assert_same_rows(read_input(spark, "abbreviations", str(file)), expected)


def test_input_error_names_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="claims input .* does not exist"):
        read_input(spark, "claims", str(tmp_path / "nothing"))
    table(spark, "claims", []).drop("tot_benes", "hcpcs_cd").write.parquet(
        str(tmp_path / "claims")
    )
    with pytest.raises(InputError, match="hcpcs_cd, tot_benes"):
        read_input(spark, "claims", str(tmp_path / "claims"))


def test_corpus_export_preserves_line_order_and_overwrites_on_rerun(
    spark, out, many_partitions
):
    lines = [
        (number * 37 % 200, f"C\tdescription {number % 150}\tmore")
        for number in range(200)
    ]
    export_corpus(out, table(spark, "code_lines", [(1, "C\tstale")]))
    result = export_corpus(
        out, table(spark, "code_lines", [*lines, (-1, "C\t"), (-2, "heading")])
    )
    folder = out.files("description_corpus").folder()
    expected = ["", *(line.split("\t")[1] for _, line in sorted(lines))]
    assert len(list_part_files(folder)) > 1
    assert (
        read_part_files(folder).splitlines()
        == expected
        == [row.description for row in sorted(result.rows.collect())]
    )


@pytest.mark.parametrize("entries", [ENTRIES, {}])
def test_json_documents_round_trip(spark, out, many_partitions, entries):
    df = spark.createDataFrame(list(entries.items()), "code string, text string")
    assert (
        read_json(write_json_object(df, "code", "text", out.files("object"))) == entries
    )
    records = [{"code": code, "text": entries[code]} for code in sorted(entries)]
    assert read_json(write_json_records(df, "code", out.files("records"))) == records


def test_writes_json_object_with_over_a_million_entries_to_single_file(
    spark, out, many_partitions
):
    df = spark.range(1_000_001).selectExpr("string(id) AS code", "'text' AS text")
    json_path = Path(write_json_object(df, "code", "text", out.files("object")))
    assert len(read_json(json_path)) == 1_000_001
    assert list(json_path.parent.glob("[!._]*")) == [json_path]
