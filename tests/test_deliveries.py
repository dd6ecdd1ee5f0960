"""Tests that deliveries produce the same claims and prices regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from procedure_costs.plans import outputs
from procedure_costs.plans.deliveries import (
    apply_deliveries,
    read_new_deliveries,
    refresh_prices,
    get_or_create_claims_table,
)
from procedure_costs.plans.descriptions import update_stored_descriptions
from procedure_costs.plans.prices import build_price_table
from procedure_costs.sources.tables import Warehouse
from tests.support import (
    CLAIM_HEADER,
    assert_same_rows,
    make_claim,
    make_claim_line,
    generate_stored_claims,
    count_rows_read,
    count_shuffled_rows,
    setting,
    stopping_before,
    table,
)

CLAIMS = [
    make_claim(101, npi=1, street="Untouched"),
    make_claim(102, npi=2, street="Left behind"),
    make_claim(103, npi=3, street="Shared", name="First"),
    make_claim(104, npi=4, street="Shared", name="Second"),
    make_claim(105, npi=None, street="No key"),
]

FILES = {
    "1.csv": [
        make_claim_line(npi=2, street="Passing"),
        make_claim_line(npi=3, street="Shared", paid=25),
        make_claim_line(npi=None),
    ],
    "2.csv": [
        make_claim_line(npi=2, street="Arrived", paid=50),
        make_claim_line(npi=2, street="Arrived", paid=30),
        "cut",
    ],
}

# Expected (street, patient payment, provider count, name) after applying both files.
FINAL_PRICES = [
    ("Untouched", 15.0, 1, "Ash"),
    ("Shared", 25.0, 2, "Second"),
    ("Arrived", 20.0, 1, "Ash"),
]


@pytest.fixture
def code_list(spark):
    return table(spark, "code_list", [])


@pytest.fixture
def lines(spark):
    numbered = list(
        enumerate(
            (name, line)
            for name, lines in FILES.items()
            for line in [CLAIM_HEADER, *lines]
        )
    )
    return lambda *names: table(
        spark,
        "claim_csv_lines",
        [(n, *line) for n, line in numbered if line[0] in names],
    )


@pytest.fixture(autouse=True)
def stored_claims_and_prices(spark, out, tmp_path, code_list):
    table(spark, "claims", CLAIMS).write.parquet(str(tmp_path / "claims"))
    build_price_table(
        out, get_or_create_claims_table(out, str(tmp_path / "claims")).read(), code_list
    )


def assert_final_prices(prices):
    columns = (
        "rndrng_prvdr_st1",
        "estimated_average_payment",
        "provider_count",
        "rndrng_prvdr_last_org_name",
    )
    assert_same_rows(prices.select(*columns), FINAL_PRICES)


def test_writes_only_affected_groups_and_replay_is_idempotent(
    spark, out, lines, code_list
):
    assert apply_deliveries(out, lines(*FILES)).report == {"applied_files": 2}
    result = refresh_prices(out, code_list)
    assert_final_prices(result.rows)
    assert result.report == {"inserted": 1, "updated": 1, "deleted": 1}
    assert spark.read.parquet(out.table(outputs.PRICES).folder()).count() == 3
    assert out.table(outputs.KEYLESS_DELIVERIES).read().count() == 1
    assert out.table(outputs.REJECTED_DELIVERY_LINES).read().count() == 1

    assert apply_deliveries(out, lines(*FILES)).report == {"applied_files": 0}
    assert refresh_prices(out, code_list).report == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }


@pytest.mark.parametrize("arrival", [("1.csv", "2.csv"), ("2.csv", "1.csv")])
def test_incremental_load_is_independent_of_file_arrival_order(
    out, tmp_path, code_list, arrival
):
    landing_dir = tmp_path / "landing"
    line_numbers = []
    landing_dir.mkdir()
    for name in arrival:
        (landing_dir / f"batch [x] {name}").write_text(
            "\n".join([CLAIM_HEADER, *FILES[name]])
        )
        new_lines = read_new_deliveries(out, str(landing_dir))
        line_numbers += sorted(line.src_order for line in new_lines.collect())
        apply_deliveries(out, new_lines)
        prices = refresh_prices(out, code_list).rows
    assert_final_prices(prices)
    assert line_numbers == list(range(1, 9))
    assert read_new_deliveries(out, str(landing_dir)).isEmpty()
    applied_files = out.table(outputs.APPLIED_DELIVERIES).read().select("file_name")
    assert_same_rows(applied_files, [(f"batch [x] {name}",) for name in FILES])


def test_same_named_files_in_subfolders_use_their_own_column_order(
    out, tmp_path, code_list
):
    for day, (name, step) in enumerate([("1.csv", 1), ("2.csv", -1)]):
        folder = tmp_path / "landing" / f"day={day}"
        folder.mkdir(parents=True)
        reordered = (
            ",".join(line.split(",")[::step]) for line in [CLAIM_HEADER, *FILES[name]]
        )
        (folder / "claims.csv").write_text("\n".join(reordered))
        assert apply_deliveries(
            out, read_new_deliveries(out, str(folder.parent))
        ).report == {"applied_files": 1}
    assert_final_prices(refresh_prices(out, code_list).rows)


def test_single_row_delivery_scans_small_fraction_of_claims(spark, tmp_path, code_list):
    out = Warehouse(spark, str(tmp_path / "large"))
    num_rows = 60_000
    key = F.col("id") * 7_919 % 20_000
    overrides = {
        "src_order": F.col("id"),
        "rndrng_npi": key,
        "rndrng_prvdr_st1": F.md5(key.cast("string")),
    }
    claims = (
        table(spark, "claims", [make_claim(0)])
        .crossJoin(spark.range(num_rows))
        .withColumns(overrides)
    )
    claims.withColumn("rndrng_prvdr_zip5", key.cast("string")).drop("id").write.parquet(
        str(tmp_path / "many")
    )

    def deliver_and_refresh(npi):
        lines = [
            (2 * npi, f"{npi}.csv", CLAIM_HEADER),
            (2 * npi + 1, f"{npi}.csv", make_claim_line(npi=npi, street=npi)),
        ]
        apply_deliveries(out, table(spark, "claim_csv_lines", lines))
        assert refresh_prices(out, code_list).report == {
            "inserted": 1,
            "updated": 0,
            "deleted": 1,
        }

    with setting(spark, "parquet.page.row.count.limit", "500"):
        build_price_table(
            out,
            get_or_create_claims_table(out, str(tmp_path / "many")).read(),
            code_list,
        )
        deliver_and_refresh(5)
    assert count_rows_read(spark, lambda: deliver_and_refresh(12_345)) < num_rows / 10


def test_refresh_reuses_cleaning_rules_from_table_build(spark, out, lines):
    allowed_codes = table(spark, "code_list", [(1, "X1", None)])
    build_price_table(
        out, out.table(outputs.CLAIMS).read(), allowed_codes, code_filter="keep"
    )
    apply_deliveries(out, lines(*FILES))
    assert_final_prices(refresh_prices(out, allowed_codes).rows)


def test_retry_after_interrupted_write_causes_no_data_loss_or_duplicates(
    out, lines, code_list
):
    for output in (outputs.CLAIMS, outputs.APPLIED_DELIVERIES):
        with stopping_before(output):
            apply_deliveries(out, lines(*FILES))
    assert apply_deliveries(out, lines(*FILES)).rows.count() == 6
    with stopping_before(outputs.PRICES):
        refresh_prices(out, code_list)
    assert out.table(outputs.PRICES).versions() == [1]
    assert_final_prices(refresh_prices(out, code_list).rows)
    assert out.table(outputs.APPLIED_DELIVERIES).read().count() == 2
    assert out.table(outputs.KEYLESS_DELIVERIES).read().count() == 1


def test_refresh_handles_description_updates_between_deliveries(
    spark, out, lines, code_list
):
    merged = out.table(outputs.MERGED).replace(
        spark.sql("SELECT 'X1' AS hcpcs_cd, 'Check-up' AS descr")
    )
    update_stored_descriptions(out.table(outputs.PRICES), merged)
    apply_deliveries(out, lines(*FILES))
    update_stored_descriptions(out.table(outputs.CLAIMS), merged, "hcpcs_desc")
    prices = refresh_prices(out, code_list).rows
    assert_final_prices(prices)
    assert_same_rows(prices.select("hcpcs_description").distinct(), [("Check-up",)])


def test_large_build_and_refresh_limit_shuffled_rows(
    spark, tmp_path, code_list, nothing_fits_broadcast
):
    out = Warehouse(spark, str(tmp_path / "large"))
    num_rows = 40_000
    results = []
    street = F.when(F.col("rndrng_npi") >= 36_000, "Campus").otherwise(
        F.col("rndrng_prvdr_st1")
    )
    generate_stored_claims(spark, num_rows, 4_000).withColumn(
        "rndrng_prvdr_st1", street
    ).write.parquet(str(tmp_path / "many"))
    claims = get_or_create_claims_table(out, str(tmp_path / "many")).read()
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            count_shuffled_rows(
                spark, lambda: build_price_table(out, claims, code_list)
            )
            < 1.25 * num_rows
        )

    lines = [
        (1, "1.csv", CLAIM_HEADER),
        (2, "1.csv", make_claim_line(npi=5, street="6", name="Late", paid=35)),
    ]
    apply_deliveries(out, table(spark, "claim_csv_lines", lines))
    # The first refresh builds the practice index, which takes two shuffles of one row per provider.
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(refresh_prices(out, code_list))
        )
        < 2.25 * num_rows
    )
    assert results[0].report == {"inserted": 0, "updated": 2, "deleted": 0}
    expected = {str(i): (15.0, 9) for i in range(4_000)}
    expected |= {"5": (15.0, 8), "6": (16.0, 10), "Campus": (15.0, 4_000)}
    columns = (
        "rndrng_prvdr_st1",
        "estimated_average_payment",
        "provider_count",
        "rndrng_prvdr_last_org_name",
    )
    assert_same_rows(
        results[0].rows.select(*columns),
        [(name, *metrics, "Ash") for name, metrics in expected.items()],
    )


def deliver_file(out, file_number, csv_lines):
    lines = [
        (10_000 * file_number + i, f"{file_number}.csv", line)
        for i, line in enumerate([CLAIM_HEADER, *csv_lines])
    ]
    apply_deliveries(out, table(out.spark, "claim_csv_lines", lines))


def test_bulk_delivery_limits_table_scans(spark, tmp_path, code_list):
    out = Warehouse(spark, str(tmp_path / "large"))
    num_rows = 30_000
    results = []
    edge_cases = [
        make_claim(-1, npi=None, street="6"),
        make_claim(-2, npi=7, street=None),
        make_claim(-3, npi=5, street="5"),
    ]
    generate_stored_claims(spark, num_rows, num_rows).union(
        table(spark, "claims", edge_cases)
    ).write.parquet(str(tmp_path / "many"))
    build_price_table(
        out, get_or_create_claims_table(out, str(tmp_path / "many")).read(), code_list
    )
    address_changes = [
        make_claim_line(npi=npi, street=npi, zip_code=npi) for npi in range(10, 1_510)
    ]
    deliver_file(
        out,
        1,
        [
            *address_changes,
            *[make_claim_line(npi=5, street="6", paid=30)] * 2,
            make_claim_line(npi=7, street=None),
        ],
    )

    # Allow four scans of the claims, one of the prices, and a few of the delivery.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert (
            count_rows_read(
                spark, lambda: results.append(refresh_prices(out, code_list))
            )
            < 6.5 * num_rows
        )
    assert results[0].report == {"inserted": 0, "updated": 1_501, "deleted": 2}
    prices = results[0].rows.select(
        "rndrng_prvdr_st1", "estimated_average_payment", "provider_count"
    )
    assert_same_rows(
        prices.filter("rndrng_prvdr_st1 IN ('5', '6', '7', '8')"),
        [("6", 25.0, 2), ("8", 15.0, 1)],
    )


@pytest.mark.parametrize("indexed_before", [False, True])
def test_small_delivery_finds_claims_and_prices_from_prior_bulk_delivery(
    out, code_list, indexed_before
):
    if indexed_before:
        deliver_file(out, 1, [make_claim_line(npi=9)])
        refresh_prices(out, code_list)
    index_versions = out.table(outputs.PRACTICES).versions()
    deliver_file(
        out,
        2,
        [
            make_claim_line(npi=npi, street=npi // 2, zip_code=npi)
            for npi in range(10, 1_510)
        ],
    )
    assert refresh_prices(out, code_list).report == {
        "inserted": 750,
        "updated": 0,
        "deleted": 0,
    }
    assert out.table(outputs.PRACTICES).versions() == index_versions

    deliver_file(out, 3, [make_claim_line(npi=10, street="5", paid=25)])
    result = refresh_prices(out, code_list)
    assert result.report == {"inserted": 0, "updated": 1, "deleted": 0}
    columns = "estimated_average_payment", "provider_count", "rndrng_prvdr_zip5"
    assert_same_rows(
        result.rows.filter("rndrng_prvdr_st1 = '5'").select(*columns),
        [(25.0, 2, "00011")],
    )
