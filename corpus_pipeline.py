"""Build training sequences from raw documents: toxicity filtering, document and passage deduplication, and packing.

Each stage is a function of `(spark, docs, sf_dir)`, and all but the last preserve their input
columns. `sf_dir` contains `documents.parquet` and `labels.parquet`.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.distributed.scratch import (
    materialize,
    materialized,
    releasing_shuffles,
)
from procedure_costs.llm.exact_duplicates import drop_exact_duplicates
from procedure_costs.llm.near_duplicates import drop_near_duplicates
from procedure_costs.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_for_training,
    read_documents,
    build_toxicity_model,
)
from procedure_costs.llm.repeated_passages import remove_repeated_passages
from procedure_costs.llm.toxicity.scoring import drop_toxic_documents

# 50 words x 4 bytes (three letters and a space), so repeats over 50 words are removed even if the words are short.
MIN_REPEATED_BYTES = 200


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on `docs` and drop documents scoring 0.7 or higher. Null text is scored as empty."""
    return drop_toxic_documents(
        docs, build_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD
    )


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest doc_id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining repeated passages and recompute `n_chars`. Documents with no other content are dropped."""
    deduped_df = remove_repeated_passages(docs, MIN_REPEATED_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into power-of-two-length sequences, one per row. Null or empty text yields only the end token."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("passage_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in the shared checkpoint directory.

    Each intermediate table is deleted as soon as the next one is written.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    cleanup_stack = ExitStack()
    with releasing_shuffles(spark):
        for _, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        with cleanup_stack:
            return materialize(final_stage(spark, docs, sf_dir))
