"""Count tokens using a persistent cache to avoid re-encoding texts within or across runs."""

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.distributed.joins import balanced_join
from procedure_costs.distributed.scratch import materialize, releasing_shuffles
from procedure_costs.llm.corpus import (
    row_key,
    sha256,
    split_by_key_bloom_filter,
    select_texts,
)
from procedure_costs.llm.token_ids import ID_BYTES
from procedure_costs.llm.tokenization import (
    TextEncoder,
    is_white_space_invariant,
    library_version,
    broadcast_encoder,
)
from procedure_costs.llm.workers import slice_text_batches

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_folder: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row, first adding any missing counts to `cache_folder`.

    Entries are keyed by the tokenizer digest and the SHA-256 of the normalised text, so changing
    the vocabulary or library invalidates the cache. The cache is append-only, and duplicate
    entries are harmless.

    Null or empty texts have 0 tokens, and texts are never truncated. Rows with a null or duplicate
    doc_id each get a count. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("key", row_key())
    cache_path = f"{cache_folder}/tokenizer={tokenizer_digest(tokenizer_file)}"
    digest = sha256(_normalise_white_space(F.col("text"), tokenizer_file))
    n_bytes = F.octet_length("text").cast("bigint")
    with releasing_shuffles(spark):
        digests = materialize(
            texts.select(
                "doc_id", "key", n_bytes.alias("n_bytes"), digest.alias("digest")
            )
        )
        distinct_digests = materialize(
            digests.groupBy("digest").agg(
                F.min("key").alias("key"), F.count("*").alias("copies")
            )
        )
        cache_misses = materialize(
            distinct_digests.join(
                _read_cached_counts(cache_path, distinct_digests), "digest", "left_anti"
            )
        )
        if not cache_misses.isEmpty():
            encoder = broadcast_encoder(spark, tokenizer_file)
            uncached_texts = _select_uncached_texts(
                texts.select("key", "text"), digests, cache_misses
            )
            new_counts = uncached_texts.mapInArrow(
                lambda batches: _count_batch_tokens(batches, encoder.get()),
                "key binary, n_tokens bigint",
            )
            new_counts.join(cache_misses, "key").select(
                "digest", "n_tokens"
            ).write.mode("append").parquet(cache_path)
    return balanced_join(
        digests, _read_cached_counts(cache_path, distinct_digests), "digest"
    ).select("doc_id", "n_bytes", "n_tokens")


def tokenizer_digest(tokenizer_file: str) -> str:
    """Return a SHA-256 fingerprint of the tokenizer's library version and file contents."""
    return hashlib.sha256(
        library_version(tokenizer_file).encode() + Path(tokenizer_file).read_bytes()
    ).hexdigest()


def _normalise_white_space(text: Column, tokenizer_file: str) -> Column:
    """Collapse and trim whitespace if doing so cannot change the token count."""
    if not is_white_space_invariant(tokenizer_file):
        return text
    return F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))


def _read_cached_counts(cache_path: str, requested_digests: DataFrame) -> DataFrame:
    """Read cache entries for the requested digests. A small batch filters a large cache without shuffling it."""
    spark = requested_digests.sparkSession
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        *([cache_path] if filesystem.exists(spark, cache_path) else [])
    )
    return entries.join(requested_digests, "digest", "left_semi").distinct()


def _select_uncached_texts(
    texts: DataFrame, digests: DataFrame, cache_misses: DataFrame
) -> DataFrame:
    """Select one row of `texts` per cache miss, using a Bloom filter on keys to minimise shuffled text.

    If most rows are uncached and unique, the filter is built from the other rows, and non-matching
    rows are encoded without a shuffle. Otherwise it is built from the misses to drop cache hits early.
    """
    singleton_misses = cache_misses.filter(F.col("copies") == 1)
    if 2 * singleton_misses.count() > digests.count():
        cached_or_duplicate_keys = materialize(
            digests.select("key").subtract(singleton_misses.select("key"))
        )
        candidates, definite_misses = split_by_key_bloom_filter(
            texts, cached_or_duplicate_keys
        )
    else:
        candidates = split_by_key_bloom_filter(texts, cache_misses)[0]
        definite_misses = texts.limit(0)
    return (
        candidates.dropDuplicates(["key"])
        .join(cache_misses, "key", "left_semi")
        .unionByName(definite_misses)
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        packed_bytes = pc.binary_length(encoder.encode(batch["text"])).cast(pa.int64())
        yield pa.record_batch(
            {"key": batch["key"], "n_tokens": pc.divide(packed_bytes, ID_BYTES)}
        )
