"""Byte-level BPE from a .tiktoken rank file, with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged using a heap over a linked list of their bytes, in O(n log n) steps for any length.
"""

import base64
import re
import sys
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.llm.corpus import select_texts
from procedure_costs.llm.perfect_hash import MinimalPerfectHash
from procedure_costs.llm.token_ids import (
    EncodingCache,
    encode_pieces,
    pack_flat_ids,
    pack_ids,
    unpack_ids,
)
from procedure_costs.llm.workers import PerWorker, slice_text_batches

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PLAIN_SYMBOL = "\N{REPLACEMENT CHARACTER}"


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    *,
    with_decoded: bool = False,
) -> DataFrame:
    """Return doc_id and token `ids` for every row, matching tiktoken's output without special tokens.

    `with_decoded` adds the decoded bytes so that the round trip can be verified in the same pass.
    Null or empty text has no IDs, and text is never truncated. Rows with a null or duplicate
    doc_id are each encoded. Other columns are ignored, and empty input produces an empty result.
    """
    codec = _broadcast_codec(docs.sparkSession, ranks_file, pattern)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids = codec.get().encode(batch["text"])
            decoded = {"decoded": codec.get().decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return select_texts(docs).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return doc_id and the `decoded` bytes for every row; null if `ids` is null or contains an unknown ID."""
    codec = _broadcast_codec(encoded.sparkSession, ranks_file, SPLIT_PATTERN)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.get().decode(batch["ids"])}
            )

    ids = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<bigint>")
    )
    return ids.mapInArrow(decode, "doc_id bigint, decoded binary")


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping. All 256 single bytes must be tokens so that any text can be encoded."""
    lines = (
        line.split()
        for line in Path(ranks_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some single byte")
    return ranks


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token as token IDs by merging adjacent pairs, lowest rank first and leftmost on a tie."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        # Point the removed right-hand node at the end of the piece to invalidate its heap entries.
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class Codec:
    """Encodes and decodes batches within one worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, unclassified: str):
        self._pattern = regex.compile(pattern)
        self._masks = dict.fromkeys(map(ord, unclassified), _PLAIN_SYMBOL)
        self._may_need_mask = re.compile(
            f"[{min(unclassified, default=chr(sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )
        tokens = pa.array(list(ranks), pa.binary())
        self._hash = MinimalPerfectHash(tokens)
        slot_order = np.argsort(self._hash.slots(tokens))
        self._slot_tokens = tokens.take(slot_order)
        self._slot_ids = np.array(list(ranks.values()))[slot_order]
        self._merged = EncodingCache(
            lambda pieces: pack_ids(
                [merge_bytes(piece.encode(), ranks) for piece in pieces.to_pylist()]
            )
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._id_tokens = pa.array(
            [*map(id_to_token.get, range(max(id_to_token) + 1)), None], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = pa.array(
            map(self._split, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )
        return unpack_ids(encode_pieces(pre_tokens, self._look_up))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.fill_null(-1).to_numpy()
        unknown_id = len(self._id_tokens) - 1
        tokens = self._id_tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b""),
            None,
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self._may_need_mask.search(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._masks))
        ]

    def _look_up(self, pre_tokens: pa.Array) -> pa.Array:
        slots = self._hash.slots(pre_tokens)
        is_out_of_vocab = pc.not_equal(
            self._slot_tokens.take(slots), pre_tokens.cast(pa.binary())
        )
        packed_ids = pack_flat_ids(self._slot_ids[slots], np.arange(len(slots) + 1))
        return pc.replace_with_mask(
            packed_ids,
            is_out_of_vocab,
            self._merged(pre_tokens.filter(is_out_of_vocab)),
        )


@cache
def unclassified_characters() -> str:
    """Return the letters and digits too new for tiktoken's Unicode tables, which it splits like punctuation."""
    letter_or_digit = r"[\p{L}\p{N}]"
    alphanumerics = "".join(
        regex.findall(letter_or_digit, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "classes",
        pat_str=letter_or_digit,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return "".join(
        sorted(
            set(alphanumerics)
            - set(encoding.decode(encoding.encode_ordinary(alphanumerics)))
        )
    )


def _broadcast_codec(
    spark: SparkSession, ranks_file: str, pattern: str
) -> PerWorker[Codec]:
    if regex.compile(pattern).groups:
        raise ValueError(
            "The split pattern must not have capturing groups; write (?:...) instead"
        )
    return PerWorker(
        spark, Codec, read_ranks(ranks_file), pattern, unclassified_characters()
    )
