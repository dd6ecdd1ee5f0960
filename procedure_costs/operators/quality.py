"""Data quality checks, profiling and sampling for loaded claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    CLAIM_KEY,
    CODE,
    NPI,
    SOURCE_ORDER,
    PRICE_KEY,
    SOURCE_COLUMNS,
    STREET,
)
from procedure_costs.operators.cleaning import is_missing, with_drop_reason
from procedure_costs.operators.pricing import MIN_PROVIDER_COUNT


def summarize_load(claims: DataFrame, code_list: DataFrame) -> DataFrame:
    """Return a one-row summary of the input shape, rows dropped by each rule and price group counts.

    All metrics are computed in one pass by collapsing dropped claims into a single group per reason.
    """
    is_valid = F.col("reason").isNull()
    groups = (
        with_drop_reason(claims, code_list)
        .select(
            "reason",
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in (STREET, CODE, NPI)
            ),
        )
        .groupBy("reason", *PRICE_KEY)
        .agg(F.count("*").alias("claims"), F.count_distinct(NPI).alias("providers"))
    )

    def count_claims_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("claims"))), F.lit(0))

    return groups.agg(
        count_claims_where(F.lit(True)).alias("input_rows"),
        F.lit(len(SOURCE_COLUMNS) + 1).cast("bigint").alias("column_count"),
        *(
            count_claims_where(F.col("reason") == reason).alias(f"{reason}_rows")
            for reason in ("incomplete", "placeholder_zip", "listed_code")
        ),
        count_claims_where(is_valid).alias("kept_rows"),
        F.count_if(is_valid).alias("group_count"),
        F.count_if(F.col("providers") >= MIN_PROVIDER_COUNT).alias(
            "multi_provider_groups"
        ),
    )


def profile_columns(claims: DataFrame) -> DataFrame:
    """For each source column, count missing values, rows missing only that column, and distinct values.

    Claims are unpivoted to long format, with one value column per data type, and counted in one pass.
    """
    data_types = list(dict.fromkeys(SOURCE_COLUMNS.values()))

    def build_unpivot_struct(index: int, name: str) -> Column:
        value_cols = (
            F.col(name) if type_ == SOURCE_COLUMNS[name] else F.lit(None).cast(type_)
            for type_ in data_types
        )
        return F.struct(
            F.lit(index).alias("column"),
            is_missing(name).alias("missing"),
            *(
                value_col.alias(type_)
                for value_col, type_ in zip(value_cols, data_types)
            ),
        )

    missing_count = sum(is_missing(name).cast("int") for name in SOURCE_COLUMNS)
    unpivot_expr = F.inline(
        F.array(
            *(
                build_unpivot_struct(index, name)
                for index, name in enumerate(SOURCE_COLUMNS)
            )
        )
    )
    missing = F.col("missing")
    profile = (
        claims.withColumn("one_gap", missing_count == 1)
        .select("one_gap", unpivot_expr)
        .groupBy("column", "missing", *data_types)
        .agg(
            F.count_if(missing).alias("gaps"),
            F.count_if(missing & F.col("one_gap")).alias("sole_gaps"),
        )
        .groupBy("column")
        .agg(
            F.sum("gaps").alias("missing_rows"),
            F.sum("sole_gaps").alias("sole_cause_rows"),
            F.count_if(~missing).alias("distinct_values"),
        )
    )
    column_names = claims.sparkSession.tvf.posexplode(F.lit(list(SOURCE_COLUMNS))).toDF(
        "column", "column_name"
    )
    return column_names.join(profile, "column", "left").drop("column").fillna(0)


def find_duplicate_claim_keys(claims: DataFrame) -> DataFrame:
    """Find duplicate (provider, code) keys, with the number of distinct claim versions for each."""
    versions = (
        claims.dropna(subset=CLAIM_KEY)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(SOURCE_ORDER).alias("first"),
            F.max(SOURCE_ORDER).alias("last"),
        )
    )
    return (
        versions.groupBy(*CLAIM_KEY)
        .agg(
            F.sum("copies").alias("claim_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_src_order"),
            F.max("last").alias("last_src_order"),
        )
        .filter(F.col("claim_count") > 1)
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows in source order, numbered by `sort_position`, without a full sort."""
    keyed_row = F.struct(SOURCE_ORDER, F.struct(*df.columns).alias("row"))
    first_rows = (
        df.orderBy(SOURCE_ORDER)
        .limit(num_rows)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("rows"))
    )
    position = (F.col("pos") + 1).cast("bigint").alias("sort_position")
    return first_rows.select(F.posexplode("rows")).select(position, "col.row.*")


def sample_deterministically(
    df: DataFrame, num_rows: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of exactly `num_rows` rows that depends on the seed but not on the file layout."""
    return df.orderBy(F.xxhash64(F.lit(seed), SOURCE_ORDER), SOURCE_ORDER).limit(
        num_rows
    )
