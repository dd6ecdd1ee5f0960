"""Test queries on small synthetic tables against hand-computed results."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from procedure_costs.models.peers import compare_with_peers
from procedure_costs.operators.networks import (
    find_practice_networks,
    unify_street_spellings,
)
from procedure_costs.queries import all_queries
from procedure_costs.schemas import INPUT_SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, make_claim, table

DEFAULT_AMOUNTS = 100.0, 60.0, 45.0, 15.0


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for kind in INPUT_SCHEMAS:
            pq.write_table(
                make_arrow_table(kind, tables.get(kind, [])),
                tmp_path / f"{kind}.parquet",
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def add_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def make_claims(*claim_overrides):
    return [
        make_claim(order, **overrides)
        for order, overrides in enumerate(claim_overrides)
    ]


def make_request(request_id, zip_code, code, client=None, hour=0):
    return request_id, datetime(2025, 3, 3, hour), client, zip_code, code


@pytest.mark.parametrize("final_edges", [1_000, 0])
def test_street_spellings_merge_transitively_within_same_house_number_and_zip(
    spark, final_edges
):
    streets = [
        "1 Elm St",
        "1 Elm St",
        "1  elm st.",
        "1 Elm Str",
        "1 Elms Str",
        "2 Elm St",
        "1 Oak St",
    ]
    claims = make_claims(
        *({"street": street} for street in streets),
        {"street": "1 Elm Str", "zip_code": "20002"},
    )
    expected = [
        ("10001", street, streets.count(street), "1 Elm St", 4)
        for street in streets[1:5]
    ]
    expected += [("10001", street, 1, street, 1) for street in streets[5:]]
    expected += [("20002", "1 Elm Str", 1, "1 Elm Str", 1)]
    assert_same_rows(
        unify_street_spellings(table(spark, "claims", claims), final_edges), expected
    )


@pytest.mark.parametrize("final_edges", [1_000, 0])
def test_networks_link_providers_by_shared_non_blank_address(spark, final_edges):
    sites = [
        (7, "A"),
        (3, "A"),
        (3, "B"),
        (9, "B"),
        (9, "C"),
        (8, "C"),
        (4, "a"),
        (5, " "),
        (6, " "),
        (None, "a"),
    ]
    addresses = table(
        spark,
        "provider_addresses",
        add_row_numbers(*((*site, "Ayr", "QB", "1") for site in sites)),
    )
    expected = [(npi, 3, 4) for npi in (3, 7, 8, 9)] + [
        (npi, npi, 1) for npi in (4, 5, 6)
    ]
    assert_same_rows(find_practice_networks(addresses, final_edges), expected)


def test_peer_average_excludes_own_charges_even_for_outliers(spark):
    charges = [
        (1, "A", 10.0),
        (1, "A", 30.0),
        (2, "A", 40.0),
        (3, "A", 1e30),
        (4, "A", 7.0),
    ]
    charges += [(1, "B", 5.0), (2, "B", 0.0)]
    claims = table(
        spark,
        "claims",
        make_claims(*({"npi": n, "code": c, "submitted": s} for n, c, s in charges)),
    )
    peer_groups = spark.createDataFrame(
        [(1, 0), (2, 0), (3, 0), (4, 1)], "rndrng_npi bigint, peer_group bigint"
    )
    expected = [
        (1, 0, 1, 20.0, 5e29, 4e-29),
        (2, 0, 1, 40.0, 5e29, 8e-29),
        (3, 0, 1, 1e30, 30.0, 1e30 / 30),
    ]
    assert_same_rows(
        compare_with_peers(claims, peer_groups),
        [*expected, (4, 1, 0, None, None, None)],
    )
