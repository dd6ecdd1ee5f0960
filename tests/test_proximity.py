"""Test proximity searches against brute-force results, including dense clusters, a pole and the antimeridian."""

import math
import random
from itertools import combinations

import pytest

from procedure_costs.distributed.scratch import materialize
from procedure_costs.distributed.spatial import search_within_radius
from procedure_costs.functions import geo
from procedure_costs.operators.cleaning import filter_valid_claims
from procedure_costs.operators.proximity import (
    compute_area_average_prices,
    find_care_hubs,
    find_nearest_offers,
)
from tests.support import (
    assert_same_rows,
    make_claim,
    reference_connected_components,
    generate_stored_claims,
    count_rows_read,
    count_shuffled_rows,
    setting,
    table,
)

OFFERS_SCHEMA = (
    "rndrng_prvdr_st1 string, hcpcs_cd string, rndrng_prvdr_zip5 string, estimated_average_payment double, "
    "latitude double, longitude double"
)


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lat_term = math.sin((lat_b - lat_a) / 2) ** 2
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(lat_term + lon_term))


def generate_points(rng, count, spread_degrees):
    """Generate `count` points each around a town, a dense cluster within it, the antimeridian and the North Pole."""
    points = []
    for _ in range(count):
        dlat = rng.uniform(-spread_degrees, spread_degrees)
        dlon = rng.uniform(-spread_degrees, spread_degrees)
        points += [(45 + dlat, -68 + dlon), (45 + dlat / 200, -68 + dlon / 200)]
        points += [
            (dlat, (dlon + 360) % 360 - 180),
            (90 - abs(dlat), rng.uniform(-180, 180)),
        ]
    return points


@pytest.mark.parametrize("pairs_per_point", [1_000, 0.5])
def test_nearest_offers_match_brute_force(spark, pairs_per_point):
    rng = random.Random(4)
    centroids = {
        f"Z{number}": point for number, point in enumerate(generate_points(rng, 8, 0.6))
    }
    points = generate_points(rng, 100, 0.6)
    offers = [
        (f"{n} St", rng.choice("AAAB"), "z", 1.0, *point)
        for n, point in enumerate(points + points[1:2] * 9)
    ]
    requests = [
        (zip_code, code)
        for zip_code in [*centroids, "unknown"]
        for code in ("A", "B", "C", None)
    ]

    expected = []
    for zip_code, code in requests[:-4]:
        ranked = sorted(
            (haversine_km(centroids[zip_code], offer[4:]), offer[0])
            for offer in offers
            if offer[1] == code
        )
        nearest = [(km, street) for km, street in ranked[:3] if km <= 25]
        expected += [
            (zip_code, code, rank, street, "z", km, 1.0)
            for rank, (km, street) in enumerate(nearest, 1)
        ]

    actual = find_nearest_offers(
        spark.createDataFrame(
            requests * 2, "rndrng_prvdr_zip5 string, hcpcs_cd string"
        ),
        spark.createDataFrame(
            [*offers, ("Unplaced St", "A", "z", 1.0, None, None)], OFFERS_SCHEMA
        ),
        table(
            spark,
            "gazetteer",
            [(zip_code, *point) for zip_code, point in centroids.items()],
        ),
        pairs_per_point=pairs_per_point,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("pairs_per_point", [1_000, 0.2])
def test_area_averages_match_brute_force(spark, pairs_per_point):
    rng = random.Random(6)
    points = generate_points(rng, 25, 0.25)
    centroids = {
        f"Z{number:04d}": point for number, point in enumerate(points + points[:2])
    }
    claim_values = [
        (rng.randrange(150), rng.choice(list(centroids)), float(paid))
        for paid in range(300)
    ]

    expected = []
    for zip_code, centroid in centroids.items():
        nearby = [
            row
            for row in claim_values
            if haversine_km(centroid, centroids[row[1]]) <= 15
        ]
        npis, zips, paid = zip(*nearby) if nearby else ((), (), ())
        expected.append(
            (
                zip_code,
                len(nearby),
                len(set(npis)),
                len(set(zips)),
                sum(paid) / len(nearby) if nearby else None,
            )
        )

    claims = [
        make_claim(order, npi=npi, zip_code=zip_code, paid=paid)
        for order, (npi, zip_code, paid) in enumerate(claim_values)
    ]
    actual = compute_area_average_prices(
        spark.createDataFrame(
            [(zip_code, "X1") for zip_code in centroids],
            "rndrng_prvdr_zip5 string, hcpcs_cd string",
        ),
        filter_valid_claims(
            table(
                spark,
                "claims",
                [*claims, make_claim(-1, zip_code="Z0000", code="X2"), make_claim(-2)],
            )
        ),
        table(
            spark,
            "gazetteer",
            [(zip_code, *point) for zip_code, point in centroids.items()],
        ),
        pairs_per_point=pairs_per_point,
    )
    columns = (
        "rndrng_prvdr_zip5",
        "claim_count",
        "provider_count",
        "zip_count",
        "avg_mdcr_pymt_amt",
    )
    assert_same_rows(actual.select(*columns), expected)


def test_area_averages_shuffle_each_provider_once(spark):
    num_rows, actual = 20_000, []
    requests = spark.sql("SELECT '10001' AS rndrng_prvdr_zip5, 'X1' AS hcpcs_cd")
    valid_claims = filter_valid_claims(generate_stored_claims(spark, num_rows, 10))
    gazetteer = table(spark, "gazetteer", [("10001", 45.0, -68.0)])
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            compute_area_average_prices(requests, valid_claims, gazetteer).collect()
        ),
    )
    assert_same_rows(
        actual, [("10001", "X1", num_rows, num_rows, 1, 100.0, 60.0, 45.0, 15.0)]
    )
    assert shuffled_rows < 1.1 * num_rows


def test_area_averages_scan_claims_at_most_twice(spark):
    num_rows, actual = 20_000, []
    requests = spark.sql("SELECT '10001' AS rndrng_prvdr_zip5, 'X1' AS hcpcs_cd")
    valid_claims = filter_valid_claims(generate_stored_claims(spark, num_rows, 10))
    gazetteer = table(spark, "gazetteer", [("10001", 45.0, -68.0)])
    rows_read = count_rows_read(
        spark,
        lambda: actual.extend(
            compute_area_average_prices(requests, valid_claims, gazetteer).collect()
        ),
    )
    assert [row.claim_count for row in actual] == [num_rows]
    assert rows_read < 2.1 * num_rows


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_area_averages_handle_edge_cases(spark, broadcast_limit):
    places = [
        ("10001", 0.0, -0.0),
        ("10002", -0.0, 0.0),
        ("100031234", 0.01, 0.0),
        ("10004", None, 0.0),
    ]
    claim_values = [
        (1, "10001"),
        (1, "10001"),
        (1, "10004"),
        (2, "100031234"),
        (2, "200001234"),
        (None, "10001"),
        (3, None),
    ]
    request_rows = [
        (zip_code, code)
        for zip_code, *_ in [*places, ("200001234",), (None,)]
        for code in ("X1", "X2", None)
    ]
    requests = spark.createDataFrame(
        request_rows * 2, "rndrng_prvdr_zip5 string, hcpcs_cd string"
    )
    valid_claims = filter_valid_claims(
        table(
            spark,
            "claims",
            [
                make_claim(0, npi=npi, zip_code=zip_code)
                for npi, zip_code in claim_values
            ],
        )
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        actual = compute_area_average_prices(
            requests, valid_claims, table(spark, "gazetteer", places)
        ).collect()
    area_stats = [
        ("X1", 3, 2, 2, 100.0, 60.0, 45.0, 15.0),
        ("X2", 0, 0, 0, None, None, None, None),
    ]
    assert_same_rows(
        actual,
        [
            (zip_code, *stats)
            for zip_code in ("10001", "10002", "100031234")
            for stats in area_stats
        ],
    )


def test_area_averages_without_claims(spark):
    requests = spark.sql("SELECT '10001' AS rndrng_prvdr_zip5, 'X1' AS hcpcs_cd")
    gazetteer = table(spark, "gazetteer", [("10001", 45.0, -68.0)])
    actual = compute_area_average_prices(
        requests, filter_valid_claims(table(spark, "claims", [])), gazetteer
    )
    assert_same_rows(actual, [("10001", "X1", 0, 0, 0, None, None, None, None)])


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("32k", 0), ("-1", 1)])
def test_grid_cells_are_selected_once_per_location_across_codes(
    spark, broadcast_limit, shuffles
):
    num_rows = 20_000
    coordinates_df = spark.range(num_rows).selectExpr(
        "id DIV 4 code", "45 + id % 4 / 100 latitude", "0D longitude"
    )
    points = materialize(coordinates_df.select("code", geo.point().alias("point")))
    origins = points.withColumnRenamed("point", "origin")
    sites = materialize(points.groupBy("point").count())
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: search_within_radius(origins, points, "code", 15.0, sites=sites),
        )
    # Origins are shuffled only when the cell list they join with cannot be broadcast.
    assert shuffled_rows < (shuffles + 0.1) * num_rows


def test_dense_cluster_uses_grid_cells_instead_of_point_pairs(spark):
    def count_rows_per_origin(num_rows):
        coordinates_df = spark.range(num_rows).selectExpr(
            "id", "'A' code", "45 + rand(1) / 20 latitude", "rand(2) / 20 longitude"
        )
        points = materialize(coordinates_df.select("code", geo.point().alias("point")))
        cells, pairs = search_within_radius(
            points.withColumnRenamed("point", "origin"), points, "code", 15.0
        )
        return sum(df.count() for df in [*cells.values(), pairs]) / num_rows

    assert count_rows_per_origin(300) == count_rows_per_origin(3_000) <= 8


@pytest.mark.parametrize(("pairs_per_point", "final_edges"), [(1_000, 10_000), (0, 50)])
def test_care_hubs_match_brute_force(spark, pairs_per_point, final_edges):
    rng = random.Random(5)
    degrees_per_km = math.degrees(1 / 6371)
    points = (
        generate_points(rng, 80, 0.05)
        + [(10 + step * degrees_per_km * 0.999, 10.0) for step in range(40)] * 2
    )
    # Two dense clusters whose closest points are just beyond the 1 km linking distance.
    points += [
        (20 + side * degrees_per_km * (0.5001 + step / 1_000), 20.0)
        for side in (-1, 1)
        for step in range(60)
    ]
    npis = [rng.choice([None, *range(30)]) for _ in points]

    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_km(points[a], points[b]) <= 1
    ]
    expected = [
        (member, hub[0], len(hub), len({npis[node] for node in hub} - {None}))
        for hub in reference_connected_components(range(len(points)), edges)
        for member in hub
    ]

    addresses = [
        (number, npi, f"{number} St", None, None, "z")
        for number, npi in enumerate(npis)
    ]
    places = [(f"{number} St, z", *point) for number, point in enumerate(points)]
    actual = find_care_hubs(
        table(
            spark,
            "provider_addresses",
            [*addresses, (-1, 1, "Placed by ZIP only", None, None, "z")],
        ),
        table(spark, "gazetteer", [*places, ("z", 45.0, -68.0)]),
        pairs_per_point=pairs_per_point,
        final_edges=final_edges,
    )
    assert_same_rows(actual, expected)
