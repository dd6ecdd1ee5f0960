"""Encode texts with a pretrained tokenizer: `tokenizers` for .json files, `sentencepiece` for .model files."""

import json
import os
import re
from collections.abc import Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from procedure_costs.llm.token_ids import (
    EncodingCache,
    encode_pieces,
    pack_flat_ids,
    pack_ids,
    unpack_ids,
)
from procedure_costs.llm.workers import PerWorker

# Normalisers that process each word independently.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Pre-tokenizer that removes whitespace and separates letters from punctuation.
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Matches a Latin-1 letter, which no normaliser composes, splits or lowercases to multiple letters.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"

_STRINGS_PER_CALL = 1024
_WORDS_PER_STRING = 64


class TextEncoder:
    """Encodes texts to token ids without added special tokens, truncation or padding.

    If the tokenizer definition shows that a word's ids are independent of case and context,
    each distinct word is encoded once and cached. This produces the same ids several times faster.
    """

    def __init__(self, suffix: str, definition: bytes):
        self._memo = None
        if suffix == ".model":
            tokenizer = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self.largest_id = tokenizer.vocab_size() - 1
            self._ids_of = lambda texts: tokenizer.encode(texts, num_threads=1)
            return
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ids_of = lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        if _encodes_word_by_word(json.loads(definition)):
            word_suffix = tokenizer.model.end_of_word_suffix
            self._ends_word = np.zeros(self.largest_id + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(word_suffix)
                ]
            ] = True
            self._memo = EncodingCache(self._encode_new_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if self._memo is None:
            return self._ask_library(texts.to_pylist())
        return encode_pieces(pc.ascii_split_whitespace(texts), self._encode_spellings)

    def _encode_spellings(self, raw_words: pa.Array) -> pa.Array:
        """Lowercase Latin-1 words and split off trailing punctuation before encoding, so variants share a cache entry."""
        word_pattern = f"^({_PLAIN_LETTER}+)([[:punct:]]*)$"
        separated = pc.utf8_lower(
            pc.replace_substring_regex(raw_words, word_pattern, r"\1 \2")
        )
        normalised = pc.if_else(
            pc.match_substring_regex(raw_words, word_pattern), separated, raw_words
        )
        return encode_pieces(pc.split_pattern(normalised, " "), self._memo)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Latin-1 words each have exactly one end-of-word token, so they can be joined and split afterwards."""
        is_latin1 = pc.match_substring_regex(words, f"^{_PLAIN_LETTER}+$")
        latin1_words = words.filter(is_latin1).to_pylist()
        other_words = words.filter(pc.invert(is_latin1)).to_pylist()
        ids = unpack_ids(
            self._ask_library(map(" ".join, batched(latin1_words, _WORDS_PER_STRING)))
        ).values.to_numpy()
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        if len(offsets) != len(latin1_words) + 1:
            return self._ask_library(words.to_pylist())
        encoded = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_latin1, pack_flat_ids(ids, offsets)
        )
        return pc.replace_with_mask(
            encoded, pc.invert(is_latin1), self._ask_library(other_words)
        )

    def _ask_library(self, texts: Iterable[str]) -> pa.Array:
        batches = batched(texts, _STRINGS_PER_CALL)
        return pa.concat_arrays(
            [pack_ids([]), *(pack_ids(self._ids_of(list(batch))) for batch in batches)]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> PerWorker[TextEncoder]:
    """Broadcast an encoder to the workers. The file is read on the driver, so executors need no local copy."""
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    return PerWorker(spark, TextEncoder, path.suffix, path.read_bytes())


def is_white_space_invariant(tokenizer_file: str) -> bool:
    """Return whether token ids are guaranteed not to depend on the amount or kind of ASCII whitespace around words."""
    path = Path(tokenizer_file)
    return path.suffix == ".json" and _encodes_word_by_word(
        json.loads(path.read_bytes())
    )


def library_version(tokenizer_file: str) -> str:
    library = sentencepiece if Path(tokenizer_file).suffix == ".model" else tokenizers
    return f"{library.__name__} {library.__version__}"


def _encodes_word_by_word(definition: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    normalisers = get_steps(definition.get("normalizer"), "normalizers")
    splitter, *remaining_steps = get_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        {"type": "Lowercase"} in normalisers
        and all(step in _WORDWISE_NORMALISERS for step in normalisers)
        and splitter == _WORD_SPLITTER
        and all(
            step["type"] == "ByteLevel" and not step["use_regex"]
            for step in remaining_steps
        )
        and all(
            re.fullmatch(r"<\S*[a-z]\S*>", token["content"])
            for token in definition.get("added_tokens", [])
        )
        and bool(definition["model"].get("end_of_word_suffix"))
        and not definition["model"].get("dropout")
    )
