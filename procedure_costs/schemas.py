"""Input table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from procedure_costs.columns import CODE, NPI, SOURCE_ORDER, SOURCE_COLUMNS, ZIP

INPUT_SCHEMAS = {
    "claims": {SOURCE_ORDER: "bigint", **SOURCE_COLUMNS},
    "claim_csv_lines": {
        SOURCE_ORDER: "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "price_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "client_id": "bigint",
        ZIP: "string",
        CODE: "string",
    },
    "provider_addresses": {
        "address_id": "bigint",
        NPI: "bigint",
        "street": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
    },
    "gazetteer": {"place": "string", "latitude": "double", "longitude": "double"},
    "code_lines": {SOURCE_ORDER: "bigint", "line_text": "string"},
    "description_replies": {
        "batch_id": "bigint",
        "requested_codes": "array<string>",
        "response_text": "string",
    },
    "code_list": {
        SOURCE_ORDER: "bigint",
        "hcpcs_code": "string",
        "description": "string",
    },
    "code_catalog": {
        SOURCE_ORDER: "bigint",
        "hcpc": "string",
        "long_description": "string",
        "short_description": "string",
    },
    "catalog_workbooks": {"file_name": "string", "workbook": "binary"},
    "abbreviations": {SOURCE_ORDER: "bigint", "token": "string", "expansion": "string"},
}


class InputError(ValueError):
    """Raised when an input is missing or does not match the expected format."""


def get_schema_ddl(kind: str) -> str:
    """Return the declared schema for the input `kind` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_SCHEMAS[kind].items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise an `InputError` listing any `required_columns` missing from `df`, ignoring case."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise InputError(
            f"{input_name} lacks the required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, kind: str) -> DataFrame:
    """Select the columns declared for the input `kind` by name and cast them to their declared types."""
    schema = INPUT_SCHEMAS[kind]
    require_columns(df, schema, kind)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
