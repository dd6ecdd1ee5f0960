"""A common reader interface for all inputs, whether stored as raw files or tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.columns import SOURCE_ORDER
from procedure_costs.distributed.ordering import with_row_number
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.csv import null_if_missing
from procedure_costs.schemas import (
    InputError,
    conform_to_schema,
    require_columns,
    get_schema_ddl,
)
from procedure_costs.sources import workbooks
from procedure_costs.sources.json_files import read_json_object
from procedure_costs.sources.tables import Table
from procedure_costs.sources.text_files import with_file_order, raw_reader, read_lines

# Maps the code list's CSV headers to column names.
CODE_LIST_HEADERS = {"HCPCS Code": "hcpcs_code", "Description": "description"}


def read_code_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained list of common procedures, with all fields as strings."""
    raw_df = raw_reader(spark).csv(
        path, header=True, escape='"', multiLine=True, encoding="UTF-8"
    )
    require_columns(raw_df, CODE_LIST_HEADERS, path)
    return with_file_order(
        raw_df,
        path,
        *(
            null_if_missing(F.col(header)).alias(name)
            for header, name in CODE_LIST_HEADERS.items()
        ),
    )


def read_abbreviations_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained JSON mapping of abbreviations to expansions."""
    return read_json_object(spark, path, "token", "expansion")


def read_catalog_xlsx(spark: SparkSession, path: str) -> DataFrame:
    """Read the current code catalog. An invalid file raises `InputError` rather than producing an empty catalog."""
    parsed_df = materialize(
        workbooks.parse_workbooks(workbooks.read_workbooks(spark, path))
    )
    first_error = workbooks.get_workbook_errors(parsed_df).first()
    if first_error:
        raise InputError(
            f"The catalog {first_error.file_name} cannot be used: {first_error.problem}"
        )
    if parsed_df.isEmpty():
        raise InputError(f"There is no XLSX catalog with rows at {path}")
    return with_row_number(
        workbooks.catalog_rows(parsed_df), ["file_name", "sheet_row"], SOURCE_ORDER
    )


_RAW_READERS = {
    "claim_csv_lines": read_lines,
    "code_lines": read_lines,
    "code_list": read_code_list_csv,
    "abbreviations": read_abbreviations_json,
    "code_catalog": read_catalog_xlsx,
    "catalog_workbooks": workbooks.read_workbooks,
}


def find_input(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Resolve an input path in `data_dir`: `<kind>.parquet`, falling back to `<kind>` with any or no extension."""
    parquet_path = f"{data_dir}/{kind}.parquet"
    if filesystem.exists(spark, parquet_path):
        return parquet_path
    matches = list(filesystem.find_descending(spark, data_dir, f"{{{kind},{kind}.*}}"))
    if len(matches) > 1:
        raise InputError(f"The {kind} input could be any of {', '.join(matches)}")
    return matches[0] if matches else parquet_path


def read_input(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read an input and conform it to the schema for `kind` in `schemas.INPUT_SCHEMAS`.

    `path` may point to Parquet files, a table published by another job, or, for kinds that
    have a raw reader, CSV, text, JSON or XLSX files.
    """
    _require_path(spark, kind, path)
    published_table = Table(spark, path)
    if published_table.exists():
        df = published_table.read()
    elif kind not in _RAW_READERS or _contains_parquet(spark, path):
        df = spark.read.parquet(path)
    else:
        df = _RAW_READERS[kind](spark, path)
    return conform_to_schema(df, kind)


def stream_input(
    spark: SparkSession, kind: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at `path`, using the declared schema for `kind`."""
    _require_path(spark, kind, path)
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or glob, so convert a single file path to a glob.
        path = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
    reader = spark.readStream.schema(get_schema_ddl(kind))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files over a week older than the newest one, which would drop a copied backlog.
    return reader.option("maxFileAge", "36500d").parquet(path)


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    reader = (
        raw_reader(spark).format("binaryFile").option("pathGlobFilter", "*.parquet")
    )
    return path.endswith(".parquet") or bool(reader.load(path).inputFiles())


def _require_path(spark: SparkSession, kind: str, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise InputError(f"The {kind} input {path} does not exist")
