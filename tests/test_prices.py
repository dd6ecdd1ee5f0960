"""Test claim cleaning, the price table and lookups against hand-computed results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import HotKeys
from procedure_costs.operators.cleaning import clean_claims
from procedure_costs.plans import outputs
from procedure_costs.plans.descriptions import update_stored_descriptions
from procedure_costs.plans.prices import (
    build_price_table,
    load_claim_files,
    quarantine_dropped_claims,
    store_unsorted_prices,
)
from procedure_costs.schemas import InputError
from tests.support import (
    CLAIM_HEADER,
    assert_same_rows,
    make_claim,
    make_claim_line,
    generate_stored_claims,
    count_rows_read,
    setting,
    table,
    written_plans,
)


@pytest.fixture
def code_list(spark):
    return table(
        spark,
        "code_list",
        [(1, "L1", "Listed"), (2, "L1", None), (3, None, "To be chosen")],
    )


@pytest.fixture
def claims(spark):
    rows = [
        make_claim(
            3,
            npi=12,
            name="Birch",
            zip_code="10001",
            submitted=600,
            allowed=150,
            paid=125,
        ),
        make_claim(1, npi=11, zip_code="20002", submitted=100, allowed=60, paid=45),
        make_claim(
            2,
            npi=11,
            zip_code="20002",
            patients=900,
            submitted=200,
            allowed=90,
            paid=70,
        ),
        make_claim(0, npi=13, patients=None),
        make_claim(4, npi=14, code="L1"),
    ]
    return table(spark, "claims", rows)


def test_zip_grain_prices_are_written_to_separate_table(out, claims, code_list):
    expected = [
        ("20002", "X1", 150.0, 75.0, 57.5, 17.5, 1, "1 Elm St", "Ayr", "QB", "Ash"),
        ("10001", "X1", 600.0, 150.0, 125.0, 25.0, 1, "1 Elm St", "Ayr", "QB", "Birch"),
    ]
    assert_same_rows(
        build_price_table(out, claims, code_list, grain="zip").rows, expected
    )
    assert not out.table(outputs.PRICES).exists()


def test_price_files_stay_range_partitioned_by_zip_after_description_update(
    spark, out, code_list, many_partitions
):
    claims = table(
        spark,
        "claims",
        [
            make_claim(n, street=f"{n} St", zip_code=str(n * 37 % 400))
            for n in range(400)
        ],
    )
    prices_df = build_price_table(out, claims, code_list).rows
    updated_df = update_stored_descriptions(
        out.table(outputs.PRICES), spark.sql("SELECT 'X1' hcpcs_cd, 'A' descr")
    ).rows
    for df in (prices_df, updated_df):
        zips_per_file = [
            pq.read_table(file)["rndrng_prvdr_zip5"].to_pylist()
            for file in sorted(df.inputFiles())
        ]
        assert len(zips_per_file) > 1 and sum(zips_per_file, []) == [
            f"{number:05d}" for number in range(400)
        ]


@pytest.mark.parametrize("strict_zip", [False, True])
def test_clean_claims_normalizes_and_filters_zips(spark, code_list, strict_zip):
    normalized_zips = {
        "2139": "02139",
        " 501\t": "00501",
        "123456789": "123456789",
        "K1A": "00K1A",
        "-12": "-0012",
    }
    zips = [*normalized_zips, "00000", "0", "   ", "99999", " 99999 ", "000000", None]
    claims_df = table(
        spark,
        "claims",
        [make_claim(order, zip_code=raw_zip) for order, raw_zip in enumerate(zips)],
    )
    cleaned = sorted(
        clean_claims(claims_df, code_list, strict_zip=strict_zip).collect()
    )
    assert [row.rndrng_prvdr_zip5 for row in cleaned] == [
        *normalized_zips.values(),
        *["00000"] * (0 if strict_zip else 3),
    ]


def test_code_filter_keep_mode_retains_only_listed_codes(claims, code_list):
    assert [
        row.src_order
        for row in clean_claims(claims, code_list, code_filter="keep").collect()
    ] == [4]


def test_missing_source_column_fails_before_write(out, claims, code_list):
    with pytest.raises(InputError, match="tot_srvcs"):
        build_price_table(out, claims.drop("tot_srvcs"), code_list)
    assert not out.table(outputs.PRICES).exists()


def test_dropped_claims_are_quarantined_with_all_columns(out, claims, code_list):
    expected = [
        (*make_claim(0, npi=13, patients=None), "incomplete", "tot_benes"),
        (*make_claim(4, npi=14, code="L1"), "listed_code", ""),
    ]
    assert_same_rows(quarantine_dropped_claims(out, claims, code_list).rows, expected)


def test_load_claim_files_counts_lines_per_file(spark, out):
    lines = [
        ("a", CLAIM_HEADER),
        ("a", make_claim_line()),
        ("a", ""),
        ("a", "cut,line"),
        ("b", CLAIM_HEADER),
    ]
    result = load_claim_files(
        out,
        table(spark, "claim_csv_lines", [(n, *line) for n, line in enumerate(lines)]),
    )
    assert result.report == {"files": 2, "loaded_lines": 1, "rejected_lines": 1}
    assert_same_rows(
        out.table(outputs.CLAIM_FILE_COUNTS).read(), [("a", 4, 1, 1), ("b", 1, 0, 0)]
    )
    data_files = (
        result.rows.inputFiles() + out.table(outputs.REJECTED_LINES).read().inputFiles()
    )
    assert all(outputs.PARSED_LINES in file for file in data_files)


def test_large_claims_input_is_scanned_twice_and_sorted_once(spark, out, code_list):
    num_rows, results = 20_000, []
    edge_cases = [
        make_claim(-1, npi=None, street="0"),
        make_claim(-2, street=None),
        *[make_claim(-3, npi=0, street="", paid=30)] * 2,
    ]
    claims = out.table("many").replace(
        generate_stored_claims(spark, num_rows, 2_000).union(
            table(spark, "claims", edge_cases)
        )
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "1k"
    ), written_plans() as plans:
        rows_read = count_rows_read(
            spark,
            lambda: results.append(
                store_unsorted_prices(out.table("t"), claims, code_list)
            ),
        )
    assert results[0].report == {
        "input_rows": num_rows + 4,
        "groups": 2_001,
        "multi_provider_groups": 2_000,
    }
    prices_df = results[0].rows.select(
        "rndrng_prvdr_st1", "estimated_average_payment", "provider_count"
    )
    assert_same_rows(
        prices_df,
        [("", 30.0, 1), *((str(number), 15.0, 10) for number in range(2_000))],
    )
    assert (round(rows_read / num_rows), plans[0].count("Sort [")) == (2, 1)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_with_row_count_returns_hot_keys_and_count(spark, size):
    street = F.when(F.col("id") % 5 == 0, "Campus").when(
        F.col("id") % 5 > 1, F.col("id").cast("string")
    )
    df = spark.range(size).select(street.alias("street"))
    hot_keys, row_count = HotKeys.with_row_count(df, "street")
    hot_key_hash = spark.sql("SELECT xxhash64('Campus')").first()[0]
    assert (list(hot_keys.pieces), row_count) == (
        [hot_key_hash] if size > 1 else [],
        size,
    )
