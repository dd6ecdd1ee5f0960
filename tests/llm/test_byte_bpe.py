"""Test that the two-tier encoder matches tiktoken's token ids and that decoding is lossless."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from procedure_costs.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_documents,
    encode_documents,
    read_ranks,
    unclassified_characters,
)
from procedure_costs.llm.perfect_hash import MinimalPerfectHash
from procedure_costs.llm.queries import (
    BYTE_RANKS_FILE,
    byte_bpe_round_trip,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, read_sample_rows
from tests.support import assert_same_rows


def reference_encoder(name=BYTE_RANKS_FILE):
    ranks = read_ranks(get_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 7, 20_000])
def test_hash_is_perfect_and_minimal(size):
    keys = pa.array([b"\0" * (i % 20) + b"%d" % (i // 20) for i in range(size)])
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(size))


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_for_arbitrary_text(name):
    codec = Codec(
        read_ranks(get_tokenizer_path(name)), SPLIT_PATTERN, unclassified_characters()
    )
    reference_encode = reference_encoder(name)

    @given(
        st.lists(
            st.text(
                st.sampled_from(" \n\t\x1c 'stlaaee.1") | st.characters(codec="utf-8")
            ),
            min_size=1,
        )
    )
    @example(
        [f"a{character}'s" for character in unclassified_characters()[::50]]
        + [" " * 99, "ab" * 500]
    )
    @settings(deadline=None, database=None, max_examples=300)
    def check_round_trip(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_round_trip()


def test_edge_case_documents_round_trip(spark):
    encoded = encode_documents(
        documents(spark, EDGE_CASE_DOCS), get_tokenizer_path(BYTE_RANKS_FILE)
    )
    reference_encode = reference_encoder()
    assert_same_rows(
        encoded,
        [(doc_id, reference_encode(text or "")) for doc_id, text in EDGE_CASE_DOCS],
    )
    decoded = decode_documents(encoded, get_tokenizer_path(BYTE_RANKS_FILE))
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS]
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [
        (1, [64]),
        (2, None),
        (3, [64, None]),
        (4, [-1]),
        (5, [50_256]),
        (6, [2**40]),
        (7, []),
    ]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"),
        get_tokenizer_path(BYTE_RANKS_FILE),
    )
    assert_same_rows(
        decoded, [(1, b"a"), *((doc_id, None) for doc_id in range(2, 7)), (7, b"")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            documents(spark, []), get_tokenizer_path(BYTE_RANKS_FILE)
        ).collect()
        == []
    )


def test_sample_document_digests_match_reference(spark, data_root):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = f"{data_root}/sf0.001"
    reference_encode = reference_encoder()
    expected = [
        (
            doc_id,
            len(ids := reference_encode(text)),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_sample_rows(data_dir)
    ]
    assert_same_rows(byte_bpe_round_trip(spark, data_dir), expected)
