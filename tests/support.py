"""Helpers for building small test inputs and comparing results. All names and amounts are synthetic."""

import json
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from procedure_costs import filesystem
from procedure_costs.columns import SOURCE_COLUMNS
from procedure_costs.distributed.scratch import materialize
from procedure_costs.schemas import INPUT_SCHEMAS, get_schema_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

CLAIM_HEADER = ",".join(name.title() for name in SOURCE_COLUMNS)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_claim(
    order,
    npi=1,
    name="Ash",
    street="1 Elm St",
    city="Ayr",
    state="QB",
    zip_code="10001",
    code="X1",
    description="Visit",
    patients=10,
    services=10.0,
    submitted=100.0,
    allowed=60.0,
    paid=45.0,
):
    """Build a claim row, using typical defaults for unspecified fields."""
    provider = npi, name, street, city, state, zip_code
    return (
        order,
        *provider,
        code,
        description,
        patients,
        services,
        submitted,
        allowed,
        paid,
    )


def make_claim_line(**overrides) -> str:
    """Build a claim as a CSV line with columns matching `CLAIM_HEADER`."""
    return ",".join(
        "" if value is None else str(value) for value in make_claim(0, **overrides)[1:]
    )


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[type_] for name, type_ in INPUT_SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from tuples using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), get_schema_ddl(table_name)
    )


def generate_stored_claims(spark, num_rows: int, num_streets: int) -> DataFrame:
    """Materialize a table with one default claim per provider. Provider n's street is n % `num_streets`."""
    row_id = F.col("id")
    overrides = {
        "src_order": row_id,
        "rndrng_npi": row_id,
        "rndrng_prvdr_st1": (row_id % num_streets).cast("string"),
    }
    claims_df = spark.range(num_rows).crossJoin(
        F.broadcast(table(spark, "claims", [make_claim(0)]))
    )
    return materialize(claims_df.withColumns(overrides).drop("id"))


def collect_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point differences caused by summation order."""

    def sort_rows(rows):
        def sort_key(row):
            floats = [
                math.inf if math.isnan(value) else value
                for value in row
                if isinstance(value, float)
            ]
            return [
                repr(value) for value in row if not isinstance(value, float)
            ], floats

        return sorted(collect_tuples(rows), key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            (
                pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_part_files(directory: str) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_part_files(directory: str) -> str:
    """Read and concatenate a directory's part files in filename order."""
    return "".join(
        file.read_text(encoding="utf-8") for file in list_part_files(directory)
    )


def read_json(path: str):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every table and text output written within the context."""
    plans, original_write = [], ClassicDataFrame.write

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(capture_plan))
        yield plans


def count_rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _get_executed_stages(spark, action))


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _get_executed_stages(spark, action)
    )


def _get_executed_stages(spark, action) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


@contextmanager
def setting(spark, key: str, value: str):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def stopping_before(name: str):
    """Simulate a crash of the enclosed job after output `name` is written but before it is published."""
    original_write_marker = filesystem.write_marker

    def write_marker_or_crash(spark, path, content):
        if f"/out/{name}/" in path:
            raise SimulatedCrash
        original_write_marker(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "write_marker", write_marker_or_crash)
        yield


def reference_connected_components(nodes, edges) -> list[list]:
    """Return the sorted connected components of a small graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(component)
        for node, component in component_by_node.items()
        if node == min(component)
    )
