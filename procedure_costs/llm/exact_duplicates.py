"""Exact deduplication that keeps the most frequent texts out of the shuffle, using only the DataFrame API.

A Misra-Gries summary finds candidate heavy-hitter digests. These are counted exactly, and the
doc_id to keep for each heavy hitter is broadcast, so its duplicates are resolved map-side.
All other digests are shuffled as usual, and none of them is frequent enough to overload a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procedure_costs.distributed.ordering import top_n_per_group
from procedure_costs.distributed.scratch import materialize
from procedure_costs.llm.corpus import sha256, select_texts, select_texts_with_rows

MISRA_GRIES_COUNTERS = 10_000

# Each partition is summarised in chunks of at most 2 ** 20 rows, which bounds a task's memory.
_CHUNK_BITS = 20


def mark_exact_duplicates(
    docs: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the text's SHA-256 `digest` for every row.

    Texts are compared in full, with null treated as empty. The largest doc_id in each group is
    kept, with nulls ranked last. Rows with the same doc_id and text all count towards group_size
    and get identical output. Other columns are ignored, and empty input produces an empty result.
    At most `counters` heavy hitters are broadcast; this limit never affects the result.
    """
    digests = materialize(_compute_digests(docs))
    joined = digests.join(
        F.broadcast(find_frequent_digests(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    frequent = joined.filter(F.col("group_size").isNotNull())
    infrequent = joined.filter(F.col("group_size").isNull()).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return frequent.unionByName(infrequent).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, unchanged. If duplicates tie on doc_id, keep only one."""
    heavy_hitters = find_frequent_digests(materialize(_compute_digests(docs)), counters)
    candidates = (
        select_texts_with_rows(docs)
        .select("doc_id", "row", sha256("text").alias("digest"))
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter(
            F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
        )
    )
    return top_n_per_group(
        candidates, ["digest"], [F.desc("doc_id")], 1, "place"
    ).select("row.*")


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return digest, keep_id and exact group_size for each duplicated text in over 1 / (counters + 1) of all rows."""
    digest_hash = F.xxhash64("digest")
    candidates = misra_gries(digests.select(digest_hash.alias("item")), counters)
    return materialize(
        digests.join(F.broadcast(candidates), digest_hash == F.col("item"), "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(digests.count() // (counters + 1), 1))
    )


def misra_gries(items: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` values of `item`, each `count` underestimated by at most 1 / (counters + 1) of all rows.

    Uses the mergeable form from Agarwal et al., "Mergeable summaries", PODS 2012: sum the counts,
    subtract the (counters + 1)-th largest from each, and keep those that remain positive.
    This is applied to each chunk, then to the merged chunk summaries.
    """

    def decrement_counts(counts: DataFrame) -> DataFrame:
        chunk_window = Window.partitionBy("chunk")
        ranked = counts.withColumn(
            "place", F.row_number().over(chunk_window.orderBy(F.desc("count")))
        )
        decrement = F.max(
            F.when(F.col("place") == counters + 1, F.col("count")).otherwise(0)
        ).over(chunk_window)
        return ranked.select(
            "item", (F.col("count") - decrement).alias("count")
        ).filter(F.col("count") > 0)

    chunked = items.withColumn(
        "chunk", F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS)
    )
    chunk_items = chunked.groupBy("chunk").agg(F.collect_list("item").alias("items"))
    summaries = decrement_counts(
        chunk_items.select("chunk", F.explode("items").alias("item"))
        .groupBy("chunk", "item")
        .count()
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    return decrement_counts(
        merged.orderBy(F.desc("count"))
        .limit(counters + 1)
        .withColumn("chunk", F.spark_partition_id())
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select("doc_id", sha256("text").alias("digest"))
