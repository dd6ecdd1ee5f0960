"""Tests that every token is packed into exactly one sequence of power-of-two length."""

import zlib

import pytest

from procedure_costs.llm.packing import (
    pack_documents,
    compute_chunk_lengths,
    write_length_buckets,
)
from procedure_costs.llm.queries import (
    WORD_TOKENIZER_FILE,
    packed_sequences,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    pack_token_ids,
    read_sample_rows,
)
from tests.support import assert_same_rows


def expected_chunks(rows, max_length):
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 1]
        start = 0
        length = max_length
        while start < len(ids):
            if start + length > len(ids):
                length //= 2
                continue
            yield doc_id, start, length, len(ids), pack_token_ids(
                ids[start : start + length]
            )
            start += length


def test_chunk_lengths_follow_binary_decomposition():
    assert compute_chunk_lengths(4096 + 1024 + 5, 2048) == [2048, 2048, 1024, 4, 1]
    assert compute_chunk_lengths(2048, 2048) == [2048]


def test_edge_case_docs_are_fully_packed_and_numbered_by_bucket(
    spark, tmp_path, many_partitions, nothing_fits_broadcast
):
    sequences = pack_documents(
        documents(spark, EDGE_CASE_DOCS),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
        max_length=256,
    )
    assert_same_rows(
        sequences.drop("sequence_id"), expected_chunks(EDGE_CASE_DOCS, 256)
    )
    sequence_ids, lengths = zip(
        *sorted(sequences.select("sequence_id", "length").collect())
    )
    assert list(sequence_ids) == list(range(len(sequence_ids))) and list(
        lengths
    ) == sorted(lengths, reverse=True)

    write_length_buckets(sequences, str(tmp_path / "buckets"))
    assert spark.read.parquet(
        str(tmp_path / "buckets" / "length=256")
    ).count() == lengths.count(256)


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE), 1
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_documents(
            documents(spark, []),
            get_tokenizer_path(WORD_TOKENIZER_FILE),
            1,
            max_length=1000,
        )


def test_sample_chunks_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    chunks = expected_chunks(read_sample_rows(data_dir), 2048)
    expected = [
        (*chunk, zlib.crc32(ids), num_tokens, 0) for *chunk, num_tokens, ids in chunks
    ]
    assert_same_rows(packed_sequences(spark, data_dir).drop("sequence_id"), expected)
