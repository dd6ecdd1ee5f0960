"""Test that the full refresh validates inputs up front, resumes after a failure and detects changed inputs."""

import pyarrow.parquet as pq
import pytest

from procedure_costs.plans import outputs
from procedure_costs.plans.prices import build_price_table
from procedure_costs.plans.refresh import INPUT_KINDS, full_refresh
from procedure_costs.schemas import InputError
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_claim,
    stopping_before,
    table,
    written_plans,
)


@pytest.fixture
def paths(tmp_path):
    """Write an empty Parquet file with the expected schema for each input and return the paths."""
    for kind in INPUT_KINDS:
        pq.write_table(make_arrow_table(kind, []), tmp_path / f"{kind}.parquet")
    return {kind: str(tmp_path / f"{kind}.parquet") for kind in INPUT_KINDS}


def test_all_invalid_inputs_are_reported_before_write(out, paths, tmp_path):
    with pytest.raises(
        InputError,
        match="code_lines input .* does not exist; gazetteer lacks .* place, latitude",
    ):
        full_refresh(
            out,
            paths
            | {"code_lines": str(tmp_path / "absent"), "gazetteer": paths["claims"]},
        )
    assert not (tmp_path / "out").exists()


def test_completed_jobs_rerun_only_when_inputs_change(out, paths):
    with stopping_before(outputs.DICTIONARY_JSON):
        full_refresh(out, paths)
    resumed = full_refresh(out, paths)
    assert resumed.report == {
        "jobs_run": ["build_code_dictionary", "geocode_providers"]
    }
    assert_same_rows(resumed.rows.drop("table_name"), [(0, 0)] * 6)
    assert full_refresh(out, paths).report == {"jobs_run": []}

    pq.write_table(make_arrow_table("claims", [make_claim(1)]), paths["claims"])
    refreshed = full_refresh(out, paths)
    assert refreshed.report == {
        "jobs_run": ["build_price_table", "reconcile_descriptions"]
    }
    assert (outputs.PRICES, 1, 0) in refreshed.rows.collect()

    pq.write_table(
        make_arrow_table("abbreviations", [(1, "w/o", "without")]),
        paths["abbreviations"],
    )
    assert full_refresh(out, paths).report == {"jobs_run": ["build_code_dictionary"]}


def test_prices_are_sorted_once_and_range_partitioned_by_zip(
    out, paths, many_partitions
):
    claims = [
        make_claim(n, street=f"{n} St", zip_code=str(n * 37 % 400)) for n in range(400)
    ]
    pq.write_table(make_arrow_table("claims", claims), paths["claims"])
    with written_plans() as plans:
        full_refresh(out, paths)
    assert sum("rangepartitioning(rndrng_prvdr_zip5" in plan for plan in plans) == 1
    files = sorted(out.table(outputs.PRICES).read().inputFiles())
    zips_per_file = [
        pq.read_table(file)["rndrng_prvdr_zip5"].to_pylist() for file in files
    ]
    assert len(files) > 1 and sum(zips_per_file, []) == [
        f"{number:05d}" for number in range(400)
    ]


def test_refresh_keeps_price_descriptions_after_overwrite_or_crash(spark, out, paths):
    pq.write_table(make_arrow_table("claims", [make_claim(1)]), paths["claims"])
    pq.write_table(
        make_arrow_table("code_catalog", [(1, "X1", "Visit", None)]),
        paths["code_catalog"],
    )
    initial_rows = full_refresh(out, paths).rows.collect()
    build_price_table(out, table(spark, "claims", []), table(spark, "code_list", []))
    assert_same_rows(full_refresh(out, paths).rows, initial_rows)

    pq.write_table(
        make_arrow_table("claims", [make_claim(1), make_claim(2, street="2 Oak St")]),
        paths["claims"],
    )
    with stopping_before(outputs.MERGED):
        full_refresh(out, paths)
    assert_same_rows(
        out.table(outputs.PRICES).read().select("hcpcs_description"), [("Visit",)]
    )
