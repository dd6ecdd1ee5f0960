"""Tests that sketches, samples and models stay within their documented error bounds."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from procedure_costs.columns import (
    ALLOWED,
    AMOUNT_COLUMNS,
    CODE,
    NPI,
    PAID,
    ESTIMATED_PAYMENT,
    STATE,
    SUBMITTED,
    ZIP,
)
from procedure_costs.models.peers import cluster_providers
from procedure_costs.models.prices import predict_allowed_amount
from procedure_costs.models.quotes import estimate_unpriced_quotes
from procedure_costs.operators.cleaning import filter_valid_claims
from procedure_costs.operators.quality import sample_deterministically
from procedure_costs.operators.statistics import (
    approx_charge_quantiles,
    approx_provider_counts,
)
from procedure_costs.queries.dataset import Dataset
from tests.support import assert_same_rows, make_claim, table


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.001")


def root_mean_square(errors):
    return math.sqrt((errors**2).mean())


def test_approx_provider_counts_are_accurate_and_ignore_duplicates(spark):
    claims = spark.range(90_003).selectExpr(
        f"IF(id < 3, 'rare', 'hot') AS {CODE}",
        f"id % 60000 AS {NPI}",
        f"IF(id < 50000, 'A', '') AS {STATE}",
    )
    actual = {row[:2]: row[2:] for row in approx_provider_counts(claims).collect()}
    assert actual == {
        ("rare", "A"): (3, 3),
        ("rare", None): (3, 3),
        ("hot", "A"): (49_997, pytest.approx(49_997, rel=0.05)),
        ("hot", ""): (40_003, pytest.approx(40_003, rel=0.05)),
        ("hot", None): (90_000, pytest.approx(60_000, rel=0.05)),
    }
    with_duplicates = approx_provider_counts(claims.union(claims).repartition(5))
    assert_same_rows(
        with_duplicates,
        [(*key, 2 * count, estimate) for key, (count, estimate) in actual.items()],
    )


def test_approx_quantiles_are_observed_charges_within_rank_tolerance(spark):
    num_rows = 50_021
    claims = spark.range(-1, num_rows).selectExpr(
        f"IF(id < 0, 'one', 'many') AS {CODE}",
        f"DOUBLE(id * 7919 % {num_rows}) AS {SUBMITTED}",
    )
    large_group, singleton_group = sorted(approx_charge_quantiles(claims).collect())
    assert singleton_group == ("one", 1, -7919, -7919, -7919)
    assert large_group[1:] == (
        num_rows,
        *(pytest.approx(p * num_rows, abs=0.002 * num_rows) for p in (0.5, 0.9, 0.99)),
    )


def test_sample_is_uniform_and_independent_of_partitioning(data):
    sample = sample_deterministically(data.claims).collect()
    src_orders = sorted(row.src_order for row in data.claims.collect())
    quartile_counts = np.bincount(
        [src_orders.index(row.src_order) * 4 // len(src_orders) for row in sample]
    )
    assert (
        len({row.src_order for row in sample}) == 200
        and 20 <= quartile_counts.min() <= quartile_counts.max() <= 80
    )
    assert_same_rows(sample_deterministically(data.claims.repartition(7)), sample)
    assert sample_deterministically(data.claims.limit(3)).count() == 3


def test_prediction_error_is_comparable_to_baseline_on_held_out_providers(data):
    result = predict_allowed_amount(data.clean)
    predictions = (
        result.predictions.drop(ALLOWED).join(data.clean, "src_order").toPandas()
    )
    predictions["y"] = np.log(predictions[ALLOWED])
    train_set = predictions[predictions[NPI] % 5 != 0]
    code_means = train_set.groupby(CODE).y.mean()
    zip_residuals = (
        (train_set.y - train_set[CODE].map(code_means)).groupby(train_set[ZIP]).mean()
    )
    test_set = predictions[
        predictions.held_out & predictions[CODE].isin(code_means.index)
    ]

    baseline_rmse = root_mean_square(
        test_set[CODE].map(code_means)
        + test_set[ZIP].map(zip_residuals).fillna(0)
        - test_set.y
    )
    model_rmse = root_mean_square(np.log(test_set.predicted_allowed) - test_set.y)
    assert model_rmse <= 1.1 * baseline_rmse
    assert (result.held_out_error, result.baseline_error) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_held_out_amounts_do_not_leak_into_predictions(spark):
    held_out = [
        make_claim(1, npi=5, allowed=1e300),
        make_claim(2, npi=-10, code="new", zip_code="new", state="new"),
    ]
    invalid_claims = [
        make_claim(order, allowed=allowed)
        for order, allowed in ((3, 0.0), (4, -1.0), (5, math.inf))
    ]

    def predict(rows):
        predictions = predict_allowed_amount(table(spark, "claims", rows)).predictions
        return predictions.select("src_order", "predicted_allowed")

    assert_same_rows(predict(held_out + invalid_claims), [(1, 1.0), (2, 1.0)])
    assert_same_rows(
        predict([*held_out, make_claim(6, allowed=20.0)]),
        [(1, 20.0), (2, 20.0), (6, 20.0)],
    )


def test_held_out_pair_estimates_meet_accuracy_and_interval_coverage_bounds(spark):
    rng = random.Random(6)
    cost_by_code = {f"C{i:02d}A": math.exp(rng.uniform(2, 7)) for i in range(25)}
    region_by_zip = {f"{i:03d}00": i % 4 for i in range(100, 132)}
    unbilled_zips = list(region_by_zip)[:4]

    def make_random_claim(order, zip_code, code):
        allowed = (
            cost_by_code[code]
            * 1.4 ** region_by_zip[zip_code]
            * rng.lognormvariate(0, 0.1)
        )
        amounts = {
            "submitted": allowed * rng.uniform(2, 3),
            "allowed": allowed,
            "paid": allowed * 0.8,
        }
        return make_claim(order, zip_code=zip_code, code=code, **amounts)

    pairs = [(zip_code, code) for zip_code in region_by_zip for code in cost_by_code]
    held_out = [
        pair for pair in pairs if pair[0] in unbilled_zips or rng.random() < 0.3
    ]
    train_set, test_set = (
        filter_valid_claims(
            table(
                spark,
                "claims",
                [
                    make_random_claim(order, *pair)
                    for order, pair in enumerate(split * 3)
                ],
            )
        )
        for split in ([pair for pair in pairs if pair not in held_out], held_out)
    )
    edge_cases = {
        ("10500", " c01a"): "procedure",
        ("10500", "C01B"): "similar_procedures",
        ("", ""): "none",
    }
    requests = [
        (n, datetime(2025, 3, 3), None, *pair)
        for n, pair in enumerate([*pairs, *edge_cases, (None, "C01A")])
    ]
    gazetteer = table(
        spark,
        "gazetteer",
        [
            (zip_code, 30.0 + 5 * region, -90.0)
            for zip_code, region in region_by_zip.items()
        ],
    )

    estimates = estimate_unpriced_quotes(
        table(spark, "price_requests", requests), train_set, train_set, gazetteer
    ).toPandas()
    assert (
        estimates.set_index([ZIP, CODE]).basis.to_dict()
        == dict.fromkeys(held_out, "procedure") | edge_cases
    )
    assert (estimates[ALLOWED].isna() == (estimates.basis == "none")).all()
    scored = test_set.toPandas().merge(
        estimates, on=[ZIP, CODE], suffixes=("_actual", "")
    )
    assert np.allclose(scored[PAID] + scored[ESTIMATED_PAYMENT], scored[ALLOWED])
    for column in AMOUNT_COLUMNS:
        log_errors = np.log(scored[column] / scored[f"{column}_actual"])
        assert root_mean_square(log_errors) < 0.2
        assert root_mean_square(log_errors[scored[ZIP].isin(unbilled_zips)]) < 0.2
        assert (
            0.7
            < scored[f"{column}_actual"]
            .between(scored[f"{column}_low"], scored[f"{column}_high"])
            .mean()
            < 0.9
        )


def test_fully_covered_procedure_has_zero_estimated_patient_payment(spark):
    claims = filter_valid_claims(
        table(
            spark,
            "claims",
            [make_claim(1, code="FREE", paid=60.0), make_claim(2), make_claim(3)],
        )
    )
    requests = table(
        spark, "price_requests", [(1, datetime(2025, 3, 3), None, "20002", "FREE")]
    )
    [quote] = estimate_unpriced_quotes(
        requests, claims, claims, table(spark, "gazetteer", [])
    ).collect()
    assert (quote.basis, quote[PAID], quote[ESTIMATED_PAYMENT]) == (
        "procedure",
        pytest.approx(60),
        pytest.approx(0, abs=1e-9),
    )


def test_estimates_include_claims_with_zero_insurer_payment(spark):
    paid_by_code = {"PAID": [80.0] * 200, "NEVER": [0.0] * 20, "HALF": [0.0, 80.0] * 10}
    rows = [
        make_claim(0, code=code, allowed=100.0, paid=amount)
        for code, amounts in paid_by_code.items()
        for amount in amounts
    ]
    claims = filter_valid_claims(table(spark, "claims", rows))
    requests = table(
        spark,
        "price_requests",
        [(1, datetime(2025, 3, 3), None, "20002", code) for code in paid_by_code],
    )
    estimates = estimate_unpriced_quotes(
        requests, claims, claims, table(spark, "gazetteer", [])
    )
    half_paid, never_paid, _ = estimates.orderBy(CODE).collect()
    assert (never_paid.claim_count, never_paid[ESTIMATED_PAYMENT]) == (
        20,
        pytest.approx(100),
    )
    assert (half_paid.claim_count, half_paid[ESTIMATED_PAYMENT]) == (
        20,
        pytest.approx(60),
    )
    assert (
        half_paid[f"{ESTIMATED_PAYMENT}_low"] <= 20.01
        and half_paid[f"{ESTIMATED_PAYMENT}_high"] >= 99.99
    )


def test_peer_groups_converge_and_beat_most_common_code_baseline(data):
    groups = cluster_providers(data.clean).toPandas().set_index(NPI).sort_index()
    claims = data.clean.toPandas()
    code_flags = pd.crosstab(claims[NPI], claims[CODE]).clip(upper=1)
    profiles = code_flags.div(np.sqrt(code_flags.sum(axis=1)), axis=0)

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = profiles.groupby(groups.peer_group).mean()
    distances = ((centroids**2).sum(axis=1) - 2 * profiles @ centroids.T).to_numpy()
    assigned_distances = distances[
        np.arange(len(groups)), centroids.index.get_indexer(groups.peer_group)
    ]
    top_code_flags = code_flags[
        sorted(code_flags, key=lambda code: (-code_flags[code].sum(), code))[:11]
    ]
    assert groups.code_count.equals(code_flags.sum(axis=1)) and set(
        groups.peer_group
    ) <= set(range(12))
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert compute_inertia(groups.peer_group) <= compute_inertia(
        top_code_flags.assign(other=1).idxmax(axis=1)
    )


def test_clustering_handles_identical_providers_and_empty_input(spark):
    claims = table(
        spark, "claims", [make_claim(order, npi=order % 3) for order in range(6)]
    )
    assert_same_rows(cluster_providers(claims), [(npi, 1, 0) for npi in range(3)])
    assert cluster_providers(claims.where(F.lit(False))).collect() == []
