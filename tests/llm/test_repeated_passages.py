"""Tests that index-based repeated passage removal matches a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from procedure_costs.distributed.joins import balanced_join
from procedure_costs.llm.queries import repeated_passages
from procedure_costs.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from procedure_costs.llm.run_length_index import RunLengthIndex
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text, read_sample_rows
from tests.support import assert_same_rows


def reference_remove_passages(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_reference(spark, rows, min_length, **options):
    result_rows = find_repeated_passages(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [(*row[:2], list(map(tuple, row.spans)), row.kept) for row in result_rows]
    assert_same_rows(actual, reference_remove_passages(rows, min_length))


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b" ", b"\0", b"\xff", b"ab" * 6]), max_size=9
        ).map(b"".join)
    )
)
@settings(deadline=None, database=None)
def test_matching_statistics_equal_brute_force(passages):
    counts = Counter(
        text[i:j]
        for text in passages
        for i in range(len(text))
        for j in range(i + 1, len(text) + 1)
    )
    expected = [
        [
            sum(counts[text[i:j]] > 1 for j in range(i + 1, len(text) + 1))
            for i in range(len(text))
        ]
        for text in passages
    ]
    assert [
        matches.tolist() for matches in RunLengthIndex(passages).matching_statistics()
    ] == expected


def test_runs_encode_bwt_and_duplicates_add_few_runs():
    index = RunLengthIndex([b"banana"])
    assert (
        bytes(
            symbol - 2
            for symbol in np.repeat(index.symbols, index.lengths)
            if symbol > 1
        )
        == b"annbaa"
    )
    text = generate_text(1, 200).encode()
    assert (
        len(RunLengthIndex([text] * 50).symbols)
        <= len(RunLengthIndex([text]).symbols) + 2
    )


def test_edge_case_docs_match_reference(spark):
    assert_matches_reference(spark, EDGE_CASE_DOCS, 400)


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    at_min = generate_text(1, 99).encode()[:400].decode()
    below_min = generate_text(2, 99).encode()[:399].decode()
    large_text = generate_text(3, 20_000)
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        below_min[:200],
        below_min[200:] + ">",
    ]
    texts += [large_text, large_text[62_000:66_000]]
    assert_matches_reference(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("length, crowd", [(400, 3), (40, 1), (40, 128)])
def test_high_frequency_anchors_match_reference(
    spark, nothing_fits_broadcast, length, crowd
):
    rng = random.Random(length)
    common = generate_text(0, 150)
    texts = [
        generate_text(n % 25, rng.randrange(60))
        + common[rng.randrange(9) :]
        + generate_text(n % 7, n)
        for n in range(40)
    ]
    texts += [common[:i] + "#" + common[i + 1 :] for i in range(0, 800, 50)]
    texts += ["a" * size for size in (length - 1, length, 700, 5_000)] + [
        "b" * length,
        "c" * (length + 1),
    ]
    texts += [
        "xyz" * 300,
        generate_text(90, 20) * 8,
        "".join(rng.choices("ab", [30, 1], k=3_000)),
    ]
    assert_matches_reference(spark, list(enumerate(texts)), length, crowd=crowd)


def test_high_frequency_passage_yields_one_span_per_occurrence(spark, monkeypatch):
    spans_per_occurrence = []

    def join_spy(left, right, on):
        joined = balanced_join(left, right, on)
        if on == "passage":
            spans_per_occurrence.append(joined.count() / left.count())
        return joined

    monkeypatch.setattr("procedure_costs.llm.repeated_passages.balanced_join", join_spy)
    common = generate_text(0, 150)
    texts = [common] * 20 + [
        common[:i] + "#" + common[i + 1 :] for i in range(0, 800, 50)
    ] * 2
    assert_matches_reference(spark, list(enumerate(texts)), 400, crowd=3)
    assert max(spans_per_occurrence) == 1


def test_removal_preserves_character_boundaries_and_other_columns(spark):
    shared = generate_text(1, 30)
    docs = documents(
        spark,
        [
            (1, f"ü ä{shared}é x"),
            (2, f"Ĥ{shared}è"),
            (3, shared),
            (4, None),
            (5, ""),
            (6, "clean"),
        ],
    )
    result = remove_repeated_passages(docs, 64)
    assert result.dtypes == docs.dtypes
    expected = [
        (1, "ü  x", None),
        (4, None, "extra"),
        (5, "", None),
        (6, "clean", "extra"),
    ]
    assert_same_rows(result.select("doc_id", "text", "kept"), expected)


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []


def test_sample_passages_match_reference(spark, data_root):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_passages(
            read_sample_rows(f"{data_root}/sf0.001"), 400
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(repeated_passages(spark, f"{data_root}/sf0.001"), expected)
