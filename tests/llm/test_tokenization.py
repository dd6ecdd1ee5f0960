"""Tests that token IDs match the tokenizer libraries' output and that cached token counts are reused."""

import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from procedure_costs.llm.hashing import hash_strings
from procedure_costs.llm.queries import (
    WORD_TOKENIZER_FILE,
    token_counts,
    get_tokenizer_path,
)
from procedure_costs.llm.token_counts import count_tokens, tokenizer_digest
from procedure_costs.llm.token_ids import EncodingCache, pack_ids
from procedure_costs.llm.tokenization import is_white_space_invariant, broadcast_encoder
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    pack_token_ids,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_tuples

TEXTS = st.lists(
    st.text(st.sampled_from(" \n\t\x0b\x1c ́'sAe.,1Σ") | st.characters(codec="utf-8")),
    min_size=1,
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    encoder = broadcast_encoder(spark, get_tokenizer_path(name)).get()

    @given(TEXTS)
    @settings(deadline=None, database=None)
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            pack_token_ids(reference_token_ids(text, name)) for text in texts
        ]

    assert_matches_reference()
    assert is_white_space_invariant(get_tokenizer_path(name)) == (
        name == WORD_TOKENIZER_FILE
    )


def test_latin_letter_and_punctuation_pairs_match_reference(spark):
    texts = [
        " ".join(
            f"A{chr(code)}{mark} {chr(code)}{mark}s" for mark in string.punctuation
        )
        for code in range(0x250)
    ]
    encoder = broadcast_encoder(spark, get_tokenizer_path(WORD_TOKENIZER_FILE)).get()
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        pack_token_ids(reference_token_ids(text)) for text in texts
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_encoding_cache_handles_overflow_and_hash_collisions(monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            "procedure_costs.llm.token_ids.hash_strings",
            lambda strings: hash_strings(strings) % 3,
        )
    cache = EncodingCache(
        lambda words: pack_ids([list(word.encode()) for word in words.to_pylist()]),
        max_bytes=600,
    )
    for start in range(0, 200, 10):
        words = [str(number) for number in range(start, start + 30)]
        assert cache(pa.array(words)).to_pylist() == [
            pack_token_ids(word.encode()) for word in words
        ]


def test_counts_tokens_in_edge_case_docs(spark, tmp_path):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_DOCS),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path),
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )


def test_encodes_only_distinct_cache_misses_and_reuses_cached_counts(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    cache_dir = tmp_path / f"tokenizer={tokenizer_digest(tokenizer_path)}"
    count_tokens(
        documents(spark, [(1, "a cat"), (2, "a cat"), (3, " a\n\ncat ")]),
        tokenizer_path,
        str(tmp_path),
    )
    (entry,) = pq.read_table(cache_dir).to_pylist()

    # Seed the cache with a deliberately wrong count to verify that hits are not re-encoded.
    seeded_cache_dir = tmp_path / "forged" / cache_dir.name
    seeded_cache_dir.mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([entry | {"n_tokens": 99}] * 2),
        seeded_cache_dir / "entries.parquet",
    )
    counts_df = count_tokens(
        documents(spark, [(1, "a cat"), (2, "a dog")]),
        tokenizer_path,
        str(seeded_cache_dir.parent),
    )
    assert_same_rows(counts_df, [(1, 5, 99), (2, 5, 2)])
    assert pq.read_table(seeded_cache_dir).num_rows == 3

    sentencepiece_path = get_tokenizer_path("piece_bpe_32k.model")
    expected = len(
        sentencepiece.SentencePieceProcessor(model_file=sentencepiece_path).encode(
            "a cat"
        )
    )
    assert collect_tuples(
        count_tokens(
            documents(spark, [(1, "a cat")]),
            sentencepiece_path,
            str(seeded_cache_dir.parent),
        )
    ) == [(1, 5, expected)]


@pytest.mark.parametrize("filter_words", [1 << 21, 1])
def test_caches_each_text_once_regardless_of_hit_rate(
    spark, tmp_path, monkeypatch, nothing_fits_broadcast, filter_words
):
    monkeypatch.setattr("procedure_costs.llm.corpus._FILTER_WORDS", filter_words)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    mostly_new = (
        [(n, "cat " * n) for n in range(1, 61)]
        + [(1, "cat ")] * 3
        + [(n, "cat") for n in range(61, 80)]
    )
    mostly_cached = (
        mostly_new
        + [(n, "dog " * n) for n in range(1, 41)]
        + [(None, "dog"), (None, "dog")]
    )
    for rows, expected_entries in ((mostly_new, 60), (mostly_cached, 100)):
        counts_df = count_tokens(documents(spark, rows), tokenizer_path, str(tmp_path))
        assert_same_rows(
            counts_df,
            [
                (doc_id, len(text), len(reference_token_ids(text)))
                for doc_id, text in rows
            ],
        )
        assert (
            pq.read_table(
                tmp_path / f"tokenizer={tokenizer_digest(tokenizer_path)}"
            ).num_rows
            == expected_entries
        )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE), str(tmp_path)
        ).collect()
        == []
    )


def test_sample_token_counts_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in read_sample_rows(data_dir)
    ]
    expected = [(*row, row[-1] > 2048) for row in counts]
    assert_same_rows(token_counts(spark, data_dir), expected)
