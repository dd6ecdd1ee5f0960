"""Extract and count terms: lowercased words and their stems (3- to 7-letter prefixes followed by `*`)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_LENGTHS = range(3, 8)


class TermCounts(NamedTuple):
    """A sparse (COO) document-term matrix: `vocabulary[terms[i]]` occurs `counts[i]` times in text `texts[i]`."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array
    words_per_text: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Relative term frequencies: each count divided by its text's word count."""
        return self.counts / self.words_per_text[self.texts]

    def weighted_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one value per stored matrix entry."""
        return np.bincount(self.texts, values, len(self.words_per_text))


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count terms in each full text, restricted to `vocabulary` if given. Each distinct token is analyzed once."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_ids, terms = _extract_terms(encoded_tokens.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary)
    valid_indices = np.flatnonzero(term_ids.is_valid())
    valid_indices = valid_indices[np.argsort(token_ids[valid_indices], kind="stable")]
    offsets = np.searchsorted(
        token_ids[valid_indices], np.arange(len(encoded_tokens.dictionary) + 1)
    )
    term_ids_per_token = pa.LargeListArray.from_arrays(
        offsets, term_ids.take(valid_indices)
    ).take(encoded_tokens.indices)

    text_ids = pc.list_parent_indices(tokens).to_numpy()[
        pc.list_parent_indices(term_ids_per_token).to_numpy()
    ]
    packed_keys, counts = np.unique(
        text_ids << 32 | term_ids_per_token.flatten().to_numpy(), return_counts=True
    )
    return TermCounts(
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        counts,
        vocabulary,
        tokens.value_lengths().to_numpy(),
    )


def stem_length(term: str) -> int:
    """Return the number of letters in a stem, or 0 for a whole word."""
    return len(term) - 1 if term.endswith("*") else 0


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    split_tokens = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    words = split_tokens.flatten()
    token_ids = pc.list_parent_indices(split_tokens).to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    chunks = [(token_ids[word_lengths > 0], words.filter(word_lengths > 0))]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            words.filter(word_lengths >= length), length, 2**31, "*"
        )
        chunks.append((token_ids[word_lengths >= length], stems))
    token_ids, terms = zip(*chunks)
    return np.concatenate(token_ids), pa.concat_arrays(terms)
