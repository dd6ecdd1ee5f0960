"""Tests that the label model recovers labeling function parameters and the classifier generalizes to unlabeled data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from procedure_costs.llm.queries import toxicity_scores
from procedure_costs.llm.toxicity.label_model import fit_label_model
from procedure_costs.llm.toxicity.scoring import (
    drop_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from procedure_costs.llm.toxicity.terms import count_terms
from procedure_costs.llm.toxicity.voters import (
    PATTERNS,
    SEED_LEXICONS,
    LabelingFunctions,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    collect_unchanged_rows,
)
from tests.support import assert_same_rows

# Synthetic abusive text for the tests. "zrak" is an invented slur that appears in no seed lexicon.
TOXIC_PHRASES = [
    "shut up, you stupid idiot, zrakke",
    "worthless trash, you moron, zrakko",
    "Pathetic scum! Get lost, zrakki loser",
]
CLEAN = [(100 + n, generate_text(100 + n, 40)) for n in range(200)]
TOXIC = [
    (500 + n, f"{generate_text(500 + n, 30)} {TOXIC_PHRASES[n % 3]}") for n in range(30)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_terms_are_words_and_stems():
    result = count_terms(pa.array(["", "Öde,ÖDEN 12 a"]))
    term_counts = dict(
        zip(result.vocabulary.take(result.terms).to_pylist(), result.counts)
    )
    assert term_counts == {"öde": 1, "öden": 1, "a": 1, "öde*": 2, "öden*": 1} and set(
        result.texts
    ) == {1}


def test_labeling_functions_fire_on_matching_categories():
    labeling_functions = LabelingFunctions(SEED_LEXICONS, PATTERNS)
    votes = labeling_functions.vote(
        pa.array(["A pleasant day.", "F*ck, SHUT UP NOW!", "idiots and morons"])
    )
    assert [
        {
            name
            for name, fired in zip(labeling_functions.names, row, strict=True)
            if fired
        }
        for row in votes
    ] == [
        set(),
        {"masked_profanity", "dismissal", "shouting"},
        {"insults:any", "insults:insistent"},
    ]


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.3], [0.9, 0.7, 0.8, 0.6, 0.6]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.full(len(counts), np.nan), counts)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert sum(model.parents[4:] >= 4) == 2
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]], bool)) < 0.05


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    model = train_toxicity_model(
        documents(spark, CLEAN + TOXIC), make_labels_df(spark, [])
    )
    unseen_texts = pa.array(
        [f"{generate_text(1, 30)} zrakku zrakka", generate_text(2, 32)]
    )
    assert not model.voters.vote(unseen_texts).any()
    toxic_score, clean_score = model.classifier.score(unseen_texts)
    assert toxic_score > 0.7 > 0.1 > clean_score


def test_handles_edge_case_docs_and_labels(spark):
    docs = documents(spark, EDGE_CASE_DOCS + CLEAN + TOXIC)
    labels = [(doc_id, int(doc_id >= 500)) for doc_id, _ in (CLEAN + TOXIC)[::2]]
    labels += [(None, 1), (4, None), (5, 7), (500, 0), (999, 1)]
    model = train_toxicity_model(docs, make_labels_df(spark, labels), sample_size=100)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert_same_rows(
        collect_unchanged_rows(drop_toxic_documents(docs, model, 0.7), docs),
        EDGE_CASE_DOCS + CLEAN,
    )


def test_handles_empty_input(spark):
    model = train_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert model.classifier.score(pa.array(["anything"])) == pytest.approx([0.5])


def test_held_out_f1_exceeds_threshold_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    scores = {row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()}
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    outcomes = [
        (row["toxic"], scores[row["doc_id"]].predicted)
        for row in labels
        if scores[row["doc_id"]].held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((1, 0)) + outcomes.count((0, 1)))
        > 0.8
    )

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if scores[row["doc_id"]].held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    spark.read.parquet(f"{data_dir}/documents.parquet").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores.values())
