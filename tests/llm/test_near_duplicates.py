"""Tests that clusters match an all-pairs comparison and that signatures estimate the weighted similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from procedure_costs.llm import verification
from procedure_costs.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from procedure_costs.llm.probminhash import (
    OverlapBounds,
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from procedure_costs.llm.queries import near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    read_sample_rows,
    reference_shingles,
    collect_unchanged_rows,
)
from tests.support import assert_same_rows, reference_connected_components


def weights_by_hand(text):
    return {
        shingle: 1 + math.log(count)
        for shingle, count in Counter(reference_shingles(text)).items()
    }


def reference_similarity(x, y):
    weight_pair_counts = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / sum(max(x.get(j, 0) / xi, y.get(j, 0) / yi) for j in x | y)
        for (xi, yi), n in weight_pair_counts.items()
    )


def expected_clusters(rows):
    weights = {doc_id: weights_by_hand(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(weights, 2)
        if reference_similarity(weights[a], weights[b]) > 0.8 - 1e-9
    ]
    return reference_connected_components(weights, edges)


def collect_clusters(marked_df):
    clusters = defaultdict(list)
    for row in marked_df.collect():
        assert row.kept == (row.doc_id == row.class_id)
        clusters[row.class_id, row.class_size].append(row.doc_id)
    assert all(key == (min(members), len(members)) for key, members in clusters.items())
    return sorted(map(sorted, clusters.values()))


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(4))
def test_exact_similarity_bound_and_estimate_agree_on_repeated_shingles(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(
            generate_text(line, 8) for line in rng.choices(range(6), range(1, 7), k=40)
        )
        for _ in range(2)
    ]
    shingles = compute_weighted_shingles(pa.array(texts), 5)
    exact = reference_similarity(*map(weights_by_hand, texts))
    signature_a, signature_b = compute_signatures(shingles, 8_192)
    assert probability_jaccard(*shingles) == pytest.approx(exact)
    assert OverlapBounds(shingles).of(0)[1] >= exact
    assert (signature_a == signature_b).mean() == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_batch():
    shingles = compute_weighted_shingles(
        pa.array(["short", generate_text(1, 30), generate_text(2, 3_000)]), 5
    )
    assert compute_signatures(shingles, 64).tolist() == [
        compute_signatures([text], 64)[0].tolist() for text in shingles
    ]


@pytest.mark.parametrize("block_shingles", [1 << 16, 900])
def test_edit_chains_large_clusters_and_boilerplate_match_reference(
    spark, nothing_fits_broadcast, block_shingles
):
    rng = random.Random(0)
    texts = [generate_text(0, 150)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        apply_random_edits(generate_text(1, 150), rng, rng.randrange(1, 6))
        for _ in range(70)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + n, 8 + n)}" for n in range(40)
    ]
    texts += [
        generate_text(3, 84),
        generate_text(3, 104),
        generate_text(4, 83),
        generate_text(4, 104),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    marked_df = mark_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=block_shingles)
    )
    assert collect_clusters(marked_df) == expected_clusters(rows)


def test_templated_pages_avoid_pairwise_block_comparison(spark, monkeypatch):
    pages = [
        (doc_id, f"{generate_text(0, 104)} {generate_text(doc_id, 16 + doc_id % 9)}")
        for doc_id in range(1, 1_501)
    ]
    row_counts = []
    original_verify = verification._verify
    monkeypatch.setattr(
        verification,
        "_verify",
        lambda df, *args: row_counts.append(df.count()) or original_verify(df, *args),
    )
    docs = documents(spark, [*pages, (0, f"{pages[6][1]} again")])
    marked_df = mark_near_duplicates(docs, SimilarityConfig(block_shingles=2_000))
    assert [members for members in collect_clusters(marked_df) if len(members) > 1] == [
        [0, 7]
    ]
    assert sum(row_counts) < 15 * len(pages)


def test_deduplicates_edge_case_docs(spark):
    docs = documents(
        spark, EDGE_CASE_DOCS + [(10, "ONE"), (11, EDGE_CASE_DOCS[-2][1] + " and more")]
    )
    clusters_df = (
        mark_near_duplicates(docs)
        .filter("class_size > 1")
        .groupBy("class_id", "class_size")
        .count()
    )
    assert_same_rows(clusters_df, [(1, 3, 3), (4, 4, 4), (7, 2, 2), (-(2**63), 2, 2)])
    expected = set(EDGE_CASE_DOCS) - {
        EDGE_CASE_DOCS[2],
        (None, None),
        (5, ""),
        (6, " \t\r\n "),
    }
    assert_same_rows(collect_unchanged_rows(drop_near_duplicates(docs), docs), expected)


def test_handles_empty_input_and_rejects_low_recall_config(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.3)


def test_sample_clusters_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert collect_clusters(
        near_duplicate_classes(spark, data_dir)
    ) == expected_clusters(read_sample_rows(data_dir))
