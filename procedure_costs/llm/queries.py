"""Queries that run each corpus operator with its production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet` and `labels.parquet`, and the environment variable
TOKENIZER_DIR points to the tokenizer directory. Large outputs are reported as checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.distributed.scratch import new_scratch_path
from procedure_costs.llm.byte_bpe import encode_documents
from procedure_costs.llm.exact_duplicates import mark_exact_duplicates
from procedure_costs.llm.near_duplicates import mark_near_duplicates
from procedure_costs.llm.packing import pack_documents
from procedure_costs.llm.repeated_passages import find_repeated_passages
from procedure_costs.llm.sharding import assign_shards
from procedure_costs.llm.token_counts import count_tokens
from procedure_costs.llm.token_files import read_token_files, write_token_files
from procedure_costs.llm.token_ids import ID_BYTES
from procedure_costs.llm.toxicity.scoring import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 1
CONTEXT_LENGTH = 2048
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 24

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into power-of-two chunks of at most 2048 tokens, one sequence per chunk."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, at a similarity threshold of 0.8 over five-word shingles."""
    return mark_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated passages of 400 bytes or more."""
    return find_repeated_passages(
        read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens with a cold cache, and flag those over the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        new_scratch_path(spark),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs = read_documents(spark, data_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, build_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_documents(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back seekable token files, returning each document's start offset, token count and checksum."""
    output_dir = new_scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        output_dir,
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return encode_documents(
        read_documents(spark, data_dir),
        get_tokenizer_path(BYTE_RANKS_FILE),
        with_decoded=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` into chunks with token ids and checksums. Each chunk fills its sequence, so its offset is 0."""
    return pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID, CONTEXT_LENGTH
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_toxicity_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
