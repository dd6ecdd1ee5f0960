"""Word-level abbreviation expansion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import SOURCE_ORDER
from procedure_costs.distributed.joins import SAMPLE_FRACTION, HotKeys, balanced_join
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.evaluation import with_pushdown_barrier, let
from procedure_costs.functions.text import lower_ascii, split_words

# Dictionaries with up to this many entries are inlined as query plan literals; larger ones are joined.
MAX_INLINE_ENTRIES = 500


def deduplicate_abbreviations(
    abbreviations: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return one (token, expansion) row per token, keeping its last non-null expansion."""
    token = lower_ascii("token") if ignore_case else F.col("token")
    return (
        abbreviations.filter(F.col("expansion").isNotNull())
        .groupBy(token.alias("token"))
        .agg(F.max_by("expansion", SOURCE_ORDER).alias("expansion"))
    )


def expand_abbreviations(
    rows: DataFrame,
    text: str,
    key: str,
    abbreviations: DataFrame,
    *,
    ignore_case: bool = False,
    trim: bool = False,
    inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Expand abbreviations in the `text` column, adding `expanded` and a `replaced_words` count.

    Text is split on single spaces, so attached punctuation prevents a match. Expansion is not
    recursive. Each output word is prefixed with one space, which preserves the spacing and adds a
    leading space; `trim` removes leading and trailing spaces. `key` names a column used to
    distribute identical texts across partitions; it may contain duplicates or nulls.
    """
    entries = deduplicate_abbreviations(abbreviations, ignore_case)
    lookup_words = split_words(lower_ascii(text) if ignore_case else text)
    if abbreviations.limit(inline_entries + 1).count() <= inline_entries:
        matched = rows.select(
            "*",
            with_pushdown_barrier(
                _matches=_match_inline(lookup_words, dict(entries.collect()))
            ),
        )
    else:
        matched = _match_by_join(
            rows, F.struct(key, F.xxhash64(text)), lookup_words, materialize(entries)
        )

    expanded_text = let(
        split_words(text), lambda words: _apply_expansions(words, F.col("_matches"))
    )
    output_text = F.trim(expanded_text) if trim else F.concat(F.lit(" "), expanded_text)
    replaced_count = F.coalesce(F.array_size("_matches"), F.lit(0)).cast("bigint")
    return matched.select(
        *rows.columns,
        output_text.alias("expanded"),
        replaced_count.alias("replaced_words"),
    )


def _match_inline(words: Column, dictionary: dict[str, str]) -> Column:
    """Return (place, expansion) for each matched word. `isin` skips the linear map lookup for most words."""
    tokens, expansions = (
        F.lit(list(strings)).cast("array<string>")
        for strings in (dictionary, dictionary.values())
    )
    lookup = F.map_from_arrays(tokens, expansions)

    def match_word(word: Column, position: Column) -> Column:
        return F.when(
            word.isin(*dictionary),
            F.struct(position.alias("place"), lookup[word].alias("expansion")),
        )

    return F.array_compact(F.transform(words, match_word))


def _match_by_join(
    df: DataFrame, join_key: Column, words: Column, entries: DataFrame
) -> DataFrame:
    """Add `_matches`, the (place, expansion) of each matched word. Rows sharing a `join_key` must have the same text.

    Words outside the range of token lengths are filtered out before the join, and only matches
    are aggregated and joined back. The input is repartitioned by `join_key` first, so the exploded
    words need no shuffle if the dictionary can be broadcast.
    """
    min_length, max_length = entries.agg(
        F.min(F.length("token")), F.max(F.length("token"))
    ).first()

    def extract_candidates(texts: DataFrame) -> DataFrame:
        exploded = texts.select("_key", F.posexplode(words).alias("place", "token"))
        return exploded.filter(F.length("token").between(min_length, max_length))

    def find_hot_tokens() -> HotKeys:
        return HotKeys.of_sample(
            extract_candidates(keyed.sample(SAMPLE_FRACTION, seed=0)), ["token"]
        )

    # A struct is never null, so both uses of `repartitioned` get the same plan and share one shuffle.
    keyed = df.withColumn("_key", join_key)
    repartitioned = keyed.repartition("_key")
    matches = (
        balanced_join(
            extract_candidates(repartitioned),
            entries,
            "token",
            hot_keys=find_hot_tokens,
        )
        .groupBy("_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "expansion"))).alias(
                "_matches"
            )
        )
    )
    return repartitioned.join(matches, "_key", "left")


def _apply_expansions(words: Column, matches: Column) -> Column:
    """Replace matched words with their expansions and join the words with spaces, in linear time."""

    def slice_after_match(match: Column, end: Column) -> Column:
        start = F.coalesce(match["place"] + 1, F.lit(0))
        return F.slice(words, start + 1, end - start)

    def build_segment(match: Column, index: Column) -> Column:
        return F.concat_ws(
            " ",
            slice_after_match(F.get(matches, index - 1), match["place"]),
            match["expansion"],
        )

    segments = F.transform(matches, build_segment)
    trailing_words = slice_after_match(
        F.try_element_at(matches, F.lit(-1)), F.size(words)
    )
    return F.when(words.isNotNull(), F.concat_ws(" ", segments, trailing_words))
