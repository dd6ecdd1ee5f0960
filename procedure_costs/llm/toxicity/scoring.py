"""Train a toxicity model on a corpus and use it to score or filter documents."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.scratch import (
    materialize,
    materialized,
    releasing_shuffles,
)
from procedure_costs.llm.corpus import sha256, select_texts, select_texts_with_rows
from procedure_costs.llm.toxicity.classifier import LinearClassifier, fit_classifier
from procedure_costs.llm.toxicity.label_model import LabelModel, fit_label_model
from procedure_costs.llm.toxicity.terms import TermCounts, count_terms
from procedure_costs.llm.toxicity.voters import (
    PATTERNS,
    SEED_LEXICONS,
    LabelingFunctions,
    mine_lexicons,
)
from procedure_costs.llm.workers import apply_in_slices, slice_text_batches

SAMPLE_SIZE = 10_000
VOCABULARY_SIZE = 2_000

# A term's weight in a text grows linearly with its relative frequency and saturates at this value.
_PROMINENT_FRACTION = 0.01

# Weights are fixed-point (thousandths) because integer sums do not depend on aggregation order.
_UNITS = 1000
_ALL_TERMS_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearClassifier


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = SAMPLE_SIZE,
) -> ToxicityModel:
    """Train a weakly supervised model on `docs`. `labels` (doc_id, toxic) may be sparse or empty.

    The labels are used to mine additional lexicons and to anchor the label model, which is fitted
    to the votes on all documents. Lexicons are mined from at most `sample_size` distinct labeled
    texts. The classifier is fitted to those plus at most `sample_size` unlabeled texts, all
    sampled by digest. Labels that are not 0 or 1, or have no doc_id, are ignored. Conflicting
    labels for the same doc_id or text resolve to toxic.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("double"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("target"))
    )
    with releasing_shuffles(docs.sparkSession), materialized(
        _sample_texts(texts, valid_labels, sample_size)
    ) as sample:
        labeled = sample.filter(F.col("target").isNotNull())
        labeling_functions = LabelingFunctions(
            {
                **lexicons,
                **mine_lexicons(
                    *_build_training_examples(
                        labeled, _select_predictive_terms(labeled)
                    )
                ),
            },
            patterns,
        )
        votes, observed_labels, counts = _count_vote_patterns(
            texts, valid_labels, labeling_functions
        )
        # Without these anchors, the latent class could converge on a single language or style of abuse.
        label_model = fit_label_model(
            votes,
            np.where(
                np.isnan(observed_labels) & labeling_functions.are_emphatic(votes),
                1,
                observed_labels,
            ),
            counts,
        )
        with materialized(
            _with_posteriors(sample, labeling_functions, label_model)
        ) as soft_labeled:
            vocabulary = list(
                dict.fromkeys(
                    _select_predictive_terms(soft_labeled)
                    + labeling_functions.vocabulary.to_pylist()
                )
            )
            return ToxicityModel(
                labeling_functions,
                label_model,
                fit_classifier(*_build_training_examples(soft_labeled, vocabulary)),
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a `score` in [0, 1] for each row, based only on its full text.

    Null or empty texts are scored as having no predictive terms. Rows with a null or duplicate
    doc_id are each scored. Other columns are ignored, and empty input produces empty output.
    """
    return select_texts(docs).select(
        "doc_id", _score_column(model.classifier).alias("score")
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return (
        select_texts_with_rows(docs)
        .filter(_score_column(model.classifier) < threshold)
        .select("row.*")
    )


def _score_column(classifier: LinearClassifier) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(apply_in_slices(classifier.score, texts))

    return score("text")


def _sample_texts(texts: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Return (digest, text, target) for the `sample_size` lowest digests of both labeled and unlabeled texts."""
    hashed_texts = texts.withColumn("digest", sha256("text"))
    targets = (
        hashed_texts.join(labels, "doc_id", "left")
        .groupBy("digest")
        .agg(F.max("target").alias("target"))
    )
    with materialized(targets) as targets_by_digest:
        labeled, unlabeled = (
            targets_by_digest.filter(F.isnull("target") == is_unlabeled)
            .orderBy("digest")
            .limit(sample_size)
            for is_unlabeled in (False, True)
        )
        sampled_digests = materialize(labeled.union(unlabeled))
    return (
        hashed_texts.join(F.broadcast(sampled_digests), "digest")
        .dropDuplicates(["digest"])
        .select("digest", "text", "target")
    )


def _select_predictive_terms(sample: DataFrame) -> list[str]:
    """Return the terms most associated with toxicity, by log-likelihood ratio against the sample's base rate."""

    def aggregate_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _ALL_TERMS_SLICE_BYTES):
            term_counts = count_terms(batch["text"])
            weights = np.minimum(term_counts.shares / _PROMINENT_FRACTION, 1) * _UNITS
            toxic_weights = weights * batch["target"].to_numpy()[term_counts.texts]
            sums = (
                np.bincount(term_counts.terms, values).astype(np.int64)
                for values in (None, weights.round(), toxic_weights.round())
            )
            yield pa.record_batch(
                [term_counts.vocabulary, *sums], ["term", "texts", "weight", "toxic"]
            )

    num_texts, total_toxic_weight = sample.agg(
        F.count("*"), F.sum(F.round(F.col("target") * _UNITS))
    ).first()
    base_rate = ((total_toxic_weight or 0) / _UNITS + 0.5) / (num_texts + 1)
    weight = F.sum("weight") / _UNITS
    rate = (F.sum("toxic") / _UNITS + base_rate) / (weight + 1)
    log_likelihood_ratio = weight * (
        rate * F.log(rate / base_rate)
        + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    ranked_terms = (
        sample.mapInArrow(
            aggregate_term_stats,
            "term string, texts bigint, weight bigint, toxic bigint",
        )
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            rate.alias("rate"),
            log_likelihood_ratio.alias("surprise"),
        )
        .filter((F.col("texts") > 1) & (F.col("rate") > base_rate**0.5))
        .orderBy(F.desc("surprise"), F.desc(F.length("term")), "term")
    )
    return [row.term for row in ranked_terms.limit(VOCABULARY_SIZE).collect()]


def _build_training_examples(
    sample: DataFrame, terms: list[str]
) -> tuple[TermCounts, np.ndarray]:
    """Collect the sample's counts of `terms` and its targets. The raw texts stay on the executors."""
    vocabulary = pa.array(terms, pa.string())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            term_counts = count_terms(batch["text"], vocabulary)
            offsets = np.searchsorted(term_counts.texts, np.arange(len(batch) + 1))
            list_columns = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_counts.terms, term_counts.counts)
            ]
            columns = [
                batch["digest"],
                batch["target"],
                term_counts.words_per_text,
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["digest", "target", "words", "terms", "counts"]
            )

    schema = "digest binary, target double, words int, terms array<bigint>, counts array<bigint>"
    table = sample.mapInArrow(vectorize, schema).toArrow().sort_by("digest")
    coo_arrays = (
        pc.list_parent_indices(table["terms"]),
        pc.list_flatten(table["terms"]),
        pc.list_flatten(table["counts"]),
    )
    term_counts = TermCounts(
        *(column.to_numpy() for column in coo_arrays),
        vocabulary,
        table["words"].to_numpy(),
    )
    return term_counts, table["target"].to_numpy()


def _count_vote_patterns(
    texts: DataFrame, labels: DataFrame, labeling_functions: LabelingFunctions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count documents per vote pattern and label. Only the number of labeling functions bounds the result size."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded_votes = [
                row.tobytes() for row in labeling_functions.vote(batch["text"])
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "votes": encoded_votes})

    doc_votes = texts.mapInArrow(compute_votes, "doc_id bigint, votes binary").join(
        labels, "doc_id", "left"
    )
    pattern_counts = doc_votes.groupBy("votes", "target").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("target", "ascending")]
    )
    votes = np.frombuffer(b"".join(pattern_counts["votes"].to_pylist()), bool).reshape(
        -1, len(labeling_functions.names)
    )
    return (
        votes,
        pattern_counts["target"].to_numpy(),
        pattern_counts["count"].to_numpy(),
    )


def _with_posteriors(
    sample: DataFrame, labeling_functions: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    """Fill the sample's null targets with the label model's posterior probabilities."""

    def fill_missing_targets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            targets = pc.coalesce(
                batch["target"],
                label_model.posterior(labeling_functions.vote(batch["text"])),
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "text": batch["text"], "target": targets}
            )

    return sample.mapInArrow(
        fill_missing_targets, "digest binary, text string, target double"
    )
