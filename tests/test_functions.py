"""Test column expressions against plain Python reference implementations. Malformed lines and replies are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from procedure_costs.functions.csv import parse_number, split_fields, unquote
from procedure_costs.functions.geo import format_address
from procedure_costs.functions.replies import object_entries, repair_reply
from procedure_costs.functions.text import WHITE_SPACE, pad_zip, strip_white_space

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def text_lists(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=10).map("".join),
        min_size=80,
        max_size=120,
    )


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def reference_parse_fields(line):
    fields, rest = [], line + ","
    while rest:
        if rest[0] != '"':
            field, _, rest = rest.partition(",")
        else:
            segments = []
            while rest.startswith('"'):
                segment, _, rest = rest[1:].partition('"')
                segments.append(segment)
            if not rest.startswith(","):
                return None
            field, rest = '"'.join(segments), rest[1:]
        fields.append(field)
    return fields


def reference_parse_json_entries(text):
    try:
        return (
            json.loads(text, object_pairs_hook=list)
            if text.lstrip().startswith("{")
            else None
        )
    except ValueError:
        return None


@few_large_examples
@given(text_lists(*"0123+-K", *WHITE_SPACE))
def test_zip_normalization_matches_python_strip_and_zfill(spark, zips):
    assert evaluate(spark, lambda text: pad_zip(strip_white_space(text)), zips) == [
        z.strip().zfill(5) for z in zips
    ]


@few_large_examples
@given(text_lists(",", ",", '"', '""', '"a,b"', "a", " ", "\\", "é", "\n"))
def test_csv_fields_match_reference_parser(spark, lines):
    fields = evaluate(
        spark, lambda line: F.transform(split_fields(line), unquote), lines
    )
    assert fields == [reference_parse_fields(line) for line in lines]


def test_split_fields_handles_very_long_line(spark):
    line = '"' + 'a""' * 100_000 + '",' + ",".join(["x"] * 50_000)
    [fields] = evaluate(
        spark, lambda text: F.transform(split_fields(text), unquote), [line]
    )
    assert fields == ['a"' * 100_000] + ["x"] * 50_000


@pytest.mark.parametrize(
    ("type_", "numbers", "others"),
    [
        (
            "bigint",
            {" +007 ": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e3", "1\n", "", "1 2"],
        ),
        (
            "double",
            {"1e2": 100.0, " -.5 ": -0.5, "5.": 5.0},
            ["NaN", "inf", "1d", "0x1p3", ".", "1e", "$1", "1,204.5"],
        ),
    ],
)
def test_parse_number_accepts_only_plain_numbers(spark, type_, numbers, others):
    parsed = evaluate(
        spark, lambda text: parse_number(text, type_), [*numbers, *others]
    )
    assert parsed == [*numbers.values(), *[None] * len(others)]


@few_large_examples
@given(
    text_lists(
        '"a":"b"',
        '"a":null',
        ',"c":"\\u00e9"',
        ',"a":"]"',
        ",",
        "}",
        "{",
        "]",
        "[",
        " ",
        "'",
        "x",
    )
)
def test_object_entries_requires_single_json_object(spark, bodies):
    texts = [f"{{{body}}}" for body in bodies]
    assert evaluate(spark, object_entries, texts) == [
        reference_parse_json_entries(text) for text in texts
    ]


@few_large_examples
@given(
    text_lists(
        ',"a":',
        ',"\\u00e9 1":"2"',
        ',"b":null',
        '"\\x"',
        "0",
        "12",
        "-",
        ".",
        "e",
        "true",
        '"',
        " ",
        "}",
    )
)
def test_object_entries_strictly_validates_json_with_numbers(spark, bodies):
    texts = [f'{{"n":1{body}}}' for body in bodies + [body[:3] for body in bodies]]
    keys = evaluate(spark, lambda text: object_entries(text)["key"], texts)
    assert keys == [
        (entries := reference_parse_json_entries(text)) and [key for key, _ in entries]
        for text in texts
    ]


def test_object_entries_preserves_number_literals_and_long_tokens(spark):
    key, number = "k" * 60_000, "9" * 1_200
    texts = [
        f'{{"{key}": "long", "b": null}}',
        f'{{"a": 1e999, "b": {number}, "a": [0.10, {{"c 1": true}}], "d": "\\n5"}}',
    ]
    assert evaluate(spark, object_entries, texts) == [
        [(key, "long"), ("b", None)],
        [("a", "1e999"), ("b", number), ("a", '[0.10,{"c 1":true}]'), ("d", "\n5")],
    ]


@few_large_examples
@given(
    text_lists(
        "```json", "```", "`", "[", "]", "{", "x", " ", "\n", "\N{NO-BREAK SPACE}"
    )
)
def test_repair_reply_changes_only_prefix_and_suffix(spark, replies):
    def reference_repair_reply(reply):
        chars = list(reply.strip().removeprefix("```json").removesuffix("```").strip())
        for index, bracket, brace in ((0, "[", "{"), (-1, "]", "}")):
            if chars and chars[index] == bracket:
                chars[index] = brace
        return "".join(chars)

    assert evaluate(spark, repair_reply, replies) == [
        reference_repair_reply(reply) for reply in replies
    ]


def test_format_address_skips_null_and_empty_parts_but_keeps_whitespace(spark):
    def build_address(street):
        return format_address(street, F.lit("Ayr"), F.lit(None), F.lit("00501"))

    assert evaluate(spark, build_address, ["", None, " "]) == [
        "Ayr, 00501",
        "Ayr, 00501",
        " , Ayr, 00501",
    ]
