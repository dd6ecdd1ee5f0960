"""Build and maintain the dictionary that maps procedure codes to readable descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    CLAIM_DESCRIPTION,
    CODE,
    SOURCE_ORDER,
    ESTIMATED_PAYMENT,
    ZIP,
)
from procedure_costs.distributed.joins import balanced_join
from procedure_costs.distributed.ordering import top_n_per_group
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.text import distinct_terms, lower_ascii, split_words
from procedure_costs.operators.abbreviations import (
    deduplicate_abbreviations,
    expand_abbreviations,
)

# Common leading or trailing punctuation that prevents a word from matching its abbreviation entry.
ATTACHED_PUNCTUATION = '",.'


def split_code_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines into code and description. Lines without a tab are skipped as headings."""
    fields = F.split("line_text", "\t", 3)
    return lines.filter(F.col("line_text").contains("\t")).select(
        SOURCE_ORDER,
        F.get(fields, 0).alias(CODE),
        F.get(fields, 1).alias("description"),
    )


def build_code_dictionary(lines: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Return each code's last description with abbreviations expanded. Superseded lines are never expanded."""
    latest = (
        split_code_lines(lines)
        .groupBy(CODE)
        .agg(F.max_by("description", SOURCE_ORDER).alias("description"))
    )
    expanded = expand_abbreviations(latest, "description", CODE, abbreviations)
    return expanded.select(CODE, F.col("expanded").alias("description"))


def prune_dictionary(dictionary: DataFrame, prices: DataFrame) -> DataFrame:
    """Label each code with the action (`keep`, `remove` or `add`) that syncs the dictionary with the prices."""
    priced_codes = prices.select(CODE).distinct().withColumn("priced", F.lit(True))
    action = (
        F.when(F.col("priced").isNull(), "remove")
        .when(F.col("known"), "keep")
        .otherwise("add")
    )
    joined = dictionary.withColumn("known", F.lit(True)).join(
        priced_codes, CODE, "full"
    )
    return joined.select(CODE, action.alias("action"), "description")


def build_procedure_picklist(
    prices: DataFrame, dictionary: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return each priced code with its best available label, price row and ZIP counts, and patient share range."""
    price_stats = prices.groupBy(CODE).agg(
        F.count("*").alias("price_rows"),
        F.count_distinct(ZIP).alias("zip_count"),
        F.min(ESTIMATED_PAYMENT).alias("lowest_share"),
        F.max(ESTIMATED_PAYMENT).alias("highest_share"),
    )
    reconciled = descriptions.groupBy(CODE).agg(F.min("descr").alias("descr"))
    dictionary_label, catalog_label = (
        F.nullif(F.trim(name), F.lit("")) for name in ("description", "descr")
    )
    label_source = F.when(dictionary_label.isNotNull(), "dictionary").when(
        catalog_label.isNotNull(), "reconciled"
    )
    return (
        price_stats.join(dictionary, CODE, "left")
        .join(reconciled, CODE, "left")
        .select(
            CODE,
            F.coalesce(dictionary_label, catalog_label, CODE).alias("label"),
            label_source.otherwise("code").alias("label_source"),
            *price_stats.columns[1:],
        )
    )


def vocabulary(lines: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Count each word in the code lists and classify it as `expands`, `blocked` (by case or punctuation) or `no_entry`."""
    words = (
        split_code_lines(lines)
        .select(CODE, F.explode(split_words("description")).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(CODE).alias("code_count"),
        )
        .withColumn(
            "bare_word", lower_ascii(F.btrim("word", F.lit(ATTACHED_PUNCTUATION)))
        )
    )
    for column, ignore_case in (("word", False), ("bare_word", True)):
        tokens = deduplicate_abbreviations(abbreviations, ignore_case)
        words = balanced_join(
            words, tokens.toDF(column, f"{column}_expansion"), column, "left"
        )
    status = (
        F.when(F.col("word_expansion").isNotNull(), "expands")
        .when(F.col("bare_word_expansion").isNotNull(), "blocked")
        .otherwise("no_entry")
    )
    return words.select("word", "occurrences", "code_count", status.alias("status"))


def search_procedures(
    phrases: DataFrame, dictionary: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top dictionary entries for each (phrase_id, phrase), ranked by Jaccard similarity of their words.

    Phrases and entries are joined on words, so pairs with no words in common are never compared.
    """

    def build_postings(
        df: DataFrame, key_column: str, text_column: str, size_column: str
    ) -> DataFrame:
        tokenized = df.select(
            key_column, distinct_terms(text_column, "a-z0-9").alias("words")
        )
        return tokenized.select(
            key_column,
            F.size("words").alias(size_column),
            F.explode("words").alias("word"),
        )

    entry_postings = materialize(
        build_postings(dictionary, CODE, "description", "entry_size")
    )
    intersection_size = F.col("count")
    scores = (
        balanced_join(
            entry_postings,
            build_postings(phrases, "phrase_id", "phrase", "phrase_size"),
            "word",
            many_to_many=True,
        )
        .groupBy("phrase_id", "phrase_size", CODE, "entry_size")
        .count()
        .withColumn(
            "score",
            intersection_size
            / (F.col("phrase_size") + F.col("entry_size") - intersection_size),
        )
    )
    top_matches = top_n_per_group(
        scores, ["phrase_id"], [F.desc("score"), CODE], top_n, "match_rank"
    )
    return top_matches.select("phrase_id", "match_rank", CODE, "score")


def suggest_expansions(
    lines: DataFrame, claims: DataFrame, abbreviations: DataFrame, min_support: int = 2
) -> DataFrame:
    """For each abbreviation in the code lists, suggest the claim description word supported by the most codes.

    A code supports a pair if its abbreviation is a subsequence of its full word and both start with
    the same letter. Candidate pairs are limited to words of the same code that share the first
    letter and a later one.
    """
    full_words = materialize(_extract_words_per_code(claims, CLAIM_DESCRIPTION))
    tokens = materialize(
        _extract_words_per_code(split_code_lines(lines), "description")
        .filter(F.length("word") >= 3)
        .join(full_words, [CODE, "word"], "left_anti")
        .select(
            CODE,
            F.col("word").alias("token"),
            F.substring("word", 1, 2).alias("opening"),
        )
    )
    remaining_letters = F.array_distinct(F.split(F.substr("word", F.lit(2)), ""))
    expansions = full_words.withColumn("letter", F.explode(remaining_letters)).select(
        CODE,
        F.col("word").alias("expansion"),
        F.concat(F.substring("word", 1, 1), "letter").alias("opening"),
    )
    candidates = (
        balanced_join(expansions, tokens, [CODE, "opening"], many_to_many=True)
        .filter(_is_subsequence(F.col("token"), F.col("expansion")))
        .groupBy("token", "expansion")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    suggestions = top_n_per_group(
        candidates, ["token"], [F.desc("support"), "expansion"], 1, "place"
    )
    known_tokens = (
        abbreviations.select("token").distinct().withColumn("known", F.lit(True))
    )
    return suggestions.join(known_tokens, "token", "left").select(
        *candidates.columns, F.col("known").isNotNull().alias("known")
    )


def _extract_words_per_code(df: DataFrame, text_column: str) -> DataFrame:
    """Return the distinct words for each code. Descriptions are deduplicated first to avoid repeated tokenization."""
    descriptions = df.select(CODE, text_column).dropna().distinct()
    return descriptions.select(
        CODE, F.explode(distinct_terms(text_column, "a-z")).alias("word")
    ).distinct()


def _is_subsequence(token: Column, word: Column) -> Column:
    def advance(start: Column, letter: Column) -> Column:
        position = F.position(letter, word, start)
        return F.when(position > 0, position + 1)

    return F.aggregate(F.split(token, ""), F.lit(1), advance).isNotNull()
