"""Test the price change preview when the delivered keys exceed the broadcast threshold."""

from pyspark.sql import functions as F

from procedure_costs.operators.deliveries import to_stored_claims, preview_price_changes
from tests.support import (
    assert_same_rows,
    make_claim,
    generate_stored_claims,
    count_shuffled_rows,
    table,
)


def test_preview_shuffles_only_claims_in_affected_groups(spark, nothing_fits_broadcast):
    num_rows, actual = 20_000, []
    stored_df = to_stored_claims(generate_stored_claims(spark, num_rows, num_rows // 2))
    code_list = table(spark, "code_list", [])
    revised_claims = [
        make_claim(7, npi=7, street="7", paid=25.0),
        *(make_claim(npi, npi=npi, street="New") for npi in (8, 10_008)),
    ]
    delivered_df = table(spark, "claims", revised_claims).withColumn(
        "file_name", F.lit("1.csv")
    )
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            preview_price_changes(stored_df, delivered_df, code_list).collect()
        ),
    )
    expected = [
        ("7", "X1", "dearer", 15.0, 25.0, 2, 2),
        ("8", "X1", "removed", 15.0, None, 2, None),
        ("New", "X1", "added", None, 15.0, None, 2),
    ]
    assert_same_rows(actual, expected)
    assert shuffled_rows < num_rows / 10
