"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

1. Documents with identical weighted shingles are collapsed into a single node.
2. Signatures are split into bands. Nodes that share an LSH bucket are grouped under that bucket's
   most central node (the pivot), which avoids enumerating candidate pairs.
3. Each pivot's candidate group is verified exactly, in blocks of bounded size. No bucket is capped.
4. The duplicate classes are the connected components of the verified links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.components import with_component
from procedure_costs.distributed.joins import balanced_join, with_group_totals
from procedure_costs.distributed.ordering import top_n_per_group
from procedure_costs.distributed.scratch import (
    materialize,
    materialized,
    releasing_shuffles,
)
from procedure_costs.llm.corpus import (
    row_key,
    split_by_key_bloom_filter,
    select_texts,
    select_texts_with_rows,
)
from procedure_costs.llm.hashing import GOLDEN_GAMMA, mix64
from procedure_costs.llm.probminhash import (
    SimilarityConfig,
    compute_signatures,
    compute_weighted_shingles,
)
from procedure_costs.llm.verification import verify_candidate_links
from procedure_costs.llm.workers import slice_text_batches

_SKETCH_BATCH_BYTES = 1 << 19
_SKETCH_SCHEMA = (
    "doc_id bigint, key binary, content binary, shingles bigint, buckets array<bigint>"
)


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id (the minimum doc_id in the class), class_size and `kept` for every row.

    Directly or transitively linked documents form a class, and the one with the minimum doc_id is
    kept (nulls last). Matching ignores case and spacing. A text shorter than one shingle matches
    only texts with the same words, so null, empty and blank texts form one class. Long texts are
    not truncated. Duplicate rows are all counted and marked identically; if different texts share
    the minimum doc_id, only one is kept. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_duplicate_classes(select_texts(docs), config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to exactly one unchanged row per class, the one that `mark_near_duplicates` keeps."""
    marked = _assign_duplicate_classes(select_texts(docs), config)
    duplicate_keys = materialize(
        marked.filter(F.col("class_size") > 1).select("key", "kept").distinct()
    )
    candidates, unique = split_by_key_bloom_filter(
        select_texts_with_rows(docs).select(row_key().alias("key"), "row"),
        duplicate_keys,
    )
    retained = candidates.join(
        duplicate_keys.filter(~F.col("kept")), "key", "left_anti"
    )
    return (
        top_n_per_group(retained, ["key"], ["key"], 1, "place")
        .drop("place")
        .union(unique)
        .select("row.*")
    )


def _assign_duplicate_classes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    keyed = texts.withColumn("key", row_key())
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    with releasing_shuffles(texts.sparkSession):
        sketches = materialize(
            keyed.mapInArrow(
                lambda batches: _compute_sketches(batches, config), _SKETCH_SCHEMA
            )
        )
        nodes = materialize(
            sketches.groupBy("content")
            .agg(
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
                *(F.any_value(name).alias(name) for name in ("shingles", "buckets")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidate_groups = _build_candidate_groups(nodes, config)
        candidates = materialize(
            nodes.join(candidate_groups, "node", "left_semi").select(
                "first.key", "node"
            )
        )
        bloom_matches, _ = split_by_key_bloom_filter(keyed, candidates)
        with materialized(
            bloom_matches.join(candidates, "key")
            .dropDuplicates(["key"])
            .select("node", "text")
        ) as candidate_texts:
            links = verify_candidate_links(candidate_groups, candidate_texts, config)
        labelled_nodes = materialize(
            with_component(
                nodes.select("content", "first", "copies", "node"), "node", links
            )
        )
        classes = with_group_totals(
            labelled_nodes,
            "component",
            winner=F.min("first"),
            class_size=F.sum("copies"),
        ).select(
            "content",
            F.col("winner.doc_id").alias("class_id"),
            "class_size",
            F.col("winner.key").alias("kept_key"),
        )
        members = balanced_join(
            sketches.select("doc_id", "key", "content"), classes, "content"
        )
    return members.select(
        "doc_id",
        "key",
        "class_id",
        "class_size",
        (F.col("key") == F.col("kept_key")).alias("kept"),
    )


def _build_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (pivot, node, shingles) rows such that any two nodes sharing enough bands have a common pivot.

    Such nodes must also share a bucket outside the `shared_bands - 1` largest of either. Each node
    can therefore skip those, which eliminates hot buckets caused only by boilerplate.
    """
    node_buckets = nodes.select(
        "node", "shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    buckets_by_size_desc = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    )
    memberships = materialize(
        balanced_join(node_buckets, shared_buckets, "bucket")
        .groupBy("node", "shingles")
        .agg(
            buckets_by_size_desc["bucket"].alias("buckets"),
            F.sum("count").alias("centrality"),
        )
        .withColumn(
            "bucket", F.explode(F.slice("buckets", config.shared_bands, config.bands))
        )
        .drop("buckets")
    )
    pivots = (
        memberships.groupBy("bucket")
        .agg(
            F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") > 1)
    )
    pivot_members = balanced_join(memberships, pivots, "bucket")
    return materialize(pivot_members.select("pivot", "node", "shingles").distinct())


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_registers = config.bands * config.registers_per_band
    for batch in slice_text_batches(batches, _SKETCH_BATCH_BYTES):
        texts = compute_weighted_shingles(batch["text"], config.words)
        register_hashes = mix64(
            compute_signatures(texts, num_registers)
            + np.arange(num_registers, dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = (
            register_hashes.reshape(-1, config.registers_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "content": [
                    xxhash.xxh3_128_digest(
                        text.hashes.tobytes() + text.weights.tobytes()
                    )
                    for text in texts
                ],
                "shingles": [len(text.hashes) for text in texts],
                "buckets": pa.FixedSizeListArray.from_arrays(
                    buckets, config.bands
                ).cast(pa.list_(pa.int64())),
            }
        )
