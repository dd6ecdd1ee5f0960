"""Claim validation and filtering rules, with reports on dropped claims."""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    ALLOWED,
    CODE,
    SOURCE_ORDER,
    PAID,
    ESTIMATED_PAYMENT,
    SOURCE_COLUMNS,
    ZIP,
)
from procedure_costs.distributed.joins import balanced_join
from procedure_costs.functions.text import pad_zip, strip_white_space_fast
from procedure_costs.schemas import require_columns

# Sentinel values for an unknown ZIP. They are checked before padding, and the second has six zeros.
PLACEHOLDER_ZIPS = ("99999", "000000")
ALL_ZERO_ZIP = "00000"

CodeFilter = Literal["exclude", "keep"]
_CODE_FILTER_JOINS = {"exclude": "left_anti", "keep": "left_semi"}


def is_missing(name: str) -> Column:
    """Check whether a source column is null or NaN. Empty strings do not count as missing."""
    column = F.col(name)
    return (
        column.isNull() | column.isNaN()
        if SOURCE_COLUMNS[name] == "double"
        else column.isNull()
    )


def deduplicate_code_list(code_list: DataFrame) -> DataFrame:
    """Return one row per listed code, keeping the description from its last entry."""
    return (
        code_list.filter(F.col("hcpcs_code").isNotNull())
        .groupBy(F.col("hcpcs_code").alias(CODE))
        .agg(F.max_by("description", SOURCE_ORDER).alias("description"))
    )


def filter_valid_claims(claims: DataFrame, strict_zip: bool = False) -> DataFrame:
    """Keep complete claims with a non-placeholder ZIP, strip and pad the ZIP, and add the patient's share.

    Blank or zero ZIPs are padded to 00000 and kept unless `strict_zip` is set. Supports streaming DataFrames.
    """
    require_columns(claims, SOURCE_COLUMNS, "claims")
    valid_claims = (
        claims.filter(~_is_incomplete() & ~_has_placeholder_zip())
        .withColumn(ZIP, strip_white_space_fast(ZIP))
        .withColumns(
            {ZIP: pad_zip(F.col(ZIP)), ESTIMATED_PAYMENT: F.col(ALLOWED) - F.col(PAID)}
        )
    )
    return (
        valid_claims.filter(F.col(ZIP) != ALL_ZERO_ZIP) if strict_zip else valid_claims
    )


def clean_claims(
    claims: DataFrame,
    code_list: DataFrame,
    code_filter: CodeFilter = "exclude",
    strict_zip: bool = False,
) -> DataFrame:
    """Return valid claims, excluding listed codes by default or keeping only those with `code_filter="keep"`."""
    valid_claims = filter_valid_claims(claims, strict_zip)
    codes = code_list.select(F.col("hcpcs_code").alias(CODE))
    return balanced_join(
        valid_claims, codes, CODE, _CODE_FILTER_JOINS[code_filter]
    ).select(valid_claims.columns)


def with_drop_reason(claims: DataFrame, code_list: DataFrame) -> DataFrame:
    """Add a `reason` column with the first `clean_claims` rule that each claim fails, or null if it passes."""
    require_columns(claims, SOURCE_COLUMNS, "claims")
    listed_codes = deduplicate_code_list(code_list).select(
        CODE, F.lit(True).alias("_listed")
    )
    reason = (
        F.when(_is_incomplete(), "incomplete")
        .when(_has_placeholder_zip(), "placeholder_zip")
        .when(F.col("_listed"), "listed_code")
    )
    return balanced_join(claims, listed_codes, CODE, "left").select(
        *claims.columns, reason.alias("reason")
    )


def get_dropped_claims(claims: DataFrame, code_list: DataFrame) -> DataFrame:
    """Return the full rows that `clean_claims` drops, with their `reason` and `missing_columns`."""
    missing_columns = F.concat_ws(
        ",", *(F.when(is_missing(name), name) for name in SOURCE_COLUMNS)
    )
    dropped = with_drop_reason(claims, code_list).filter(F.col("reason").isNotNull())
    return dropped.withColumn("missing_columns", missing_columns)


def _is_incomplete() -> Column:
    return reduce(or_, map(is_missing, SOURCE_COLUMNS))


def _has_placeholder_zip() -> Column:
    return strip_white_space_fast(ZIP).isin(*PLACEHOLDER_ZIPS)
