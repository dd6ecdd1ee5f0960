"""Labeling functions for weak supervision: cheap, noisy rules that either fire on a text or abstain."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from procedure_costs.llm.toxicity.terms import (
    STEM_LENGTHS,
    TermCounts,
    count_terms,
    stem_length,
)

# Common abusive English words and `*`-suffixed stems, by category. Mined lexicons cover other languages.
SEED_LEXICONS = {
    "insults": (
        "clown",
        "cretin*",
        "dumb",
        "idiot*",
        "imbecil*",
        "jerk",
        "loser*",
        "moron*",
        "stupid*",
    ),
    "contempt": (
        "disgust*",
        "filth*",
        "pathetic",
        "repulsive",
        "scum*",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "dickhead",
        "fuck*",
        "shit",
        "shitty",
        "wanker*",
    ),
}

# RE2 patterns for abuse that lexicons cannot detect.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|joke|disgrace)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you|waste of (?:space|oxygen))\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy|beat) you(?:rself)?|you (?:should|deserve to) die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:\b[A-Z]{2,}[ ,]+){2,}[A-Z]{2,}!",
}

# A lexicon's "insistent" rule requires both this many hits and this fraction of the text's words.
_INSISTENT_HITS, _INSISTENT_SHARE = 2, 0.005

# Minimum gain for adding a term to a mined lexicon: newly covered toxic texts minus false positives.
_MIN_GAIN = 3
_TERMS_PER_LEXICON = 200


class LabelingFunctions:
    """One labeling function per pattern and two per lexicon: any match, and frequent ("insistent") matches."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        terms = sorted({term for lexicon in lexicons.values() for term in lexicon})
        self.vocabulary = pa.array(terms, pa.string())
        self.names = [
            f"{name}:{rule}" for name in lexicons for rule in ("any", "insistent")
        ] + list(patterns)
        self._members = [np.isin(terms, lexicon) for lexicon in lexicons.values()]
        self._patterns = list(patterns.values())

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per entry in `names`."""
        term_counts = count_terms(texts, self.vocabulary)
        votes = []
        for lexicon_mask in self._members:
            hits = term_counts.weighted_sums(
                term_counts.counts * lexicon_mask[term_counts.terms]
            )
            votes += [
                hits > 0,
                hits
                >= np.maximum(
                    _INSISTENT_HITS, _INSISTENT_SHARE * term_counts.words_per_text
                ),
            ]
        votes += [
            pc.match_substring_regex(texts, pattern) for pattern in self._patterns
        ]
        return np.column_stack(votes)

    def are_emphatic(self, votes: np.ndarray) -> np.ndarray:
        """Flag rows with at least two "insistent" lexicon votes, or one plus a pattern match."""
        lexicon_votes, pattern_votes = np.split(votes, [2 * len(self._members)], axis=1)
        return lexicon_votes[:, 1::2].sum(axis=1) + pattern_votes.any(axis=1) >= 2


def mine_lexicons(term_counts: TermCounts, labels: np.ndarray) -> dict[str, list[str]]:
    """Build one whole-word lexicon and one per stem length by greedy set cover of the texts labeled 1.

    A term covers a text only if its relative frequency is at least `_INSISTENT_SHARE`. Set cover
    skips the many terms that occur only incidentally in texts that are already covered.
    """
    vocabulary = term_counts.vocabulary.to_pylist()
    lexicons = {}
    stem_lengths = np.array([stem_length(term) for term in vocabulary])
    text_ids, term_ids = (
        ids[term_counts.shares >= _INSISTENT_SHARE]
        for ids in (term_counts.texts, term_counts.terms)
    )
    for length in (0, *STEM_LENGTHS):
        lexicon, text_weights = [], 2 * labels - 1
        while vocabulary and len(lexicon) < _TERMS_PER_LEXICON:
            gains = np.bincount(term_ids, text_weights[text_ids], len(vocabulary)) * (
                stem_lengths == length
            )
            if gains.max() < _MIN_GAIN:
                break
            lexicon.append(vocabulary[gains.argmax()])
            covered_ids = text_ids[term_ids == gains.argmax()]
            text_weights[covered_ids] = np.minimum(text_weights[covered_ids], 0)
        lexicons[f"mined_stems_{length}" if length else "mined_words"] = lexicon
    return lexicons
