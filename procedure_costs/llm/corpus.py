"""Input normalization and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's default batch sizes suit short rows. With full documents they hold hundreds of megabytes per executor.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

_FILTER_WORDS = 1 << 21


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, treating null text as empty. Set small session batch sizes unless already configured."""
    return _configure_small_batches(docs).select(*_id_and_text_columns())


def select_texts_with_rows(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but also nest the full input row in a `row` struct to avoid column name collisions."""
    return _configure_small_batches(docs).select(
        *_id_and_text_columns(), F.struct("*").alias("row")
    )


def row_key() -> Column:
    """Build a 16-byte join key for a `select_texts` row. It is never null and is shared only by duplicate rows."""
    hashes = F.xxhash64("doc_id"), F.xxhash64(F.isnull("doc_id"), "text")
    return F.unhex(
        F.concat(*(F.lpad(F.hex(hash_value), 16, "0") for hash_value in hashes))
    )


def split_by_key_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by `key` into possible matches and definite non-matches against the materialized `lookup_keys`.

    Uses a broadcast Bloom filter of at most 2 ** 21 words, so only possible matches need to be shuffled
    for a join. If there are enough keys to fill half the filter, all rows are returned as possible matches.
    """
    if lookup_keys.count() > 32 * _FILTER_WORDS:
        return rows, rows.limit(0)
    word_index = F.pmod(F.xxhash64("key"), _FILTER_WORDS)
    bit_mask = F.expr("shiftleft(1L, hash(key))")
    bloom_filter = F.broadcast(
        lookup_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    might_contain = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def sha256(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a UTF-8 string."""
    return F.unhex(F.sha2(value, 256))


def _configure_small_batches(docs: DataFrame) -> DataFrame:
    conf = docs.sparkSession.conf
    for key, value in _BATCH_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return docs


def _id_and_text_columns() -> tuple[Column, Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
