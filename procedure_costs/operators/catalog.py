"""Reconciliation of priced codes and their descriptions with the official catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procedure_costs.columns import CODE, PRICE_DESCRIPTION
from procedure_costs.distributed.joins import balanced_join, ensure_size_stats
from procedure_costs.distributed.ordering import with_row_number
from procedure_costs.operators.replies import WORD_LIMIT

BATCH_SIZE = 100

DESCRIPTION_PROMPT = (
    "Describe each of these HCPCS procedure codes for a patient. Answer with one JSON object and nothing "
    f"else, from each code, exactly as given, to a description of at most {WORD_LIMIT} words.\nCodes: "
)


def code_coverage(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each code as `covered` (in both tables), `missing` (prices only) or `unused` (catalog only)."""
    is_priced = F.col("priced")
    all_codes = prices.select(CODE, F.lit(True).alias("priced")).union(
        catalog.select("hcpc", F.lit(False))
    )
    status = (
        F.when(F.bool_and(is_priced), "missing")
        .when(F.bool_or(is_priced), "covered")
        .otherwise("unused")
    )
    return (
        all_codes.filter(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(
            status.alias("status"),
            F.count_if(is_priced).alias("price_rows"),
            F.count_if(~is_priced).alias("catalog_rows"),
        )
    )


def missing_code_batches(
    coverage: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Apply `build_code_batches` to the priced codes that are missing from the catalog."""
    return build_code_batches(coverage.filter(F.col("status") == "missing"), batch_size)


def find_undescribed_codes(prices: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the distinct priced codes that have no catalog or generated description yet."""
    return (
        prices.select(CODE)
        .distinct()
        .join(descriptions.filter(F.col("descr").isNotNull()), CODE, "left_anti")
    )


def build_code_batches(codes: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split distinct codes into sorted batches of `batch_size`, each with a prompt requesting descriptions."""
    return (
        with_row_number(codes.select(CODE), [CODE], "position")
        .groupBy(F.floor((F.col("position") - 1) / batch_size).alias("batch_no"))
        .agg(
            F.count("*").alias("code_count"),
            F.sort_array(F.collect_list(CODE)).alias("requested_codes"),
        )
        .withColumn("codes", F.array_join("requested_codes", ", "))
        .withColumn("prompt", F.concat(F.lit(DESCRIPTION_PROMPT), "codes"))
    )


def merge_descriptions(
    catalog: DataFrame, generated: DataFrame, ignore_null_codes: bool = False
) -> DataFrame:
    """Return distinct (code, `descr`) pairs, preferring the catalog's long or short description to the generated one.

    Generated codes missing from the catalog are added with SQL NOT IN semantics, so a single
    null code in the catalog blocks all additions. Set `ignore_null_codes` to add them
    regardless.
    """
    catalog_descriptions = catalog.select(
        F.col("hcpc").alias(CODE),
        _catalog_description().alias("wording"),
        F.lit(True).alias("catalogued"),
    )
    joined = catalog_descriptions.distinct().join(
        generated.select(CODE, "short_description"), CODE, "full"
    )
    if not ignore_null_codes:
        # Use a null count because Spark always broadcasts for NOT IN, regardless of table size.
        null_code_count = catalog.agg(F.count_if(F.col("hcpc").isNull())).scalar()
        joined = joined.filter(F.col("catalogued") | (null_code_count == 0))
    return joined.select(
        CODE, F.coalesce("wording", "short_description").alias("descr")
    ).distinct()


def merge_descriptions_by_edition(
    editions: DataFrame, generated: DataFrame
) -> DataFrame:
    """Merge each catalog edition with the generated descriptions, ignoring its null codes.

    `at_risk` flags the additions that a null code would have blocked in `merge_descriptions`.
    """
    files = editions.groupBy("file_name").agg(
        F.bool_or(F.col("hcpc").isNull()).alias("has_blank")
    )
    files = with_row_number(files, ["file_name"], "edition_no")
    edition_numbers = F.explode(
        F.sequence(F.lit(1).cast("bigint"), F.lit(max(files.count(), 1)))
    ).alias("edition_no")
    generated_by_edition = balanced_join(
        generated.select(CODE, "short_description", edition_numbers),
        files,
        "edition_no",
    )
    catalog_descriptions = (
        editions.filter(F.col("hcpc").isNotNull())
        .select(
            "file_name",
            F.col("hcpc").alias(CODE),
            _catalog_description().alias("wording"),
            F.lit(True).alias("catalogued"),
        )
        .distinct()
    )
    return (
        catalog_descriptions.join(generated_by_edition, ["file_name", CODE], "full")
        .select(
            "file_name",
            CODE,
            F.coalesce("wording", "short_description").alias("descr"),
            (F.col("catalogued").isNull() & F.col("has_blank")).alias("at_risk"),
        )
        .distinct()
    )


def update_descriptions(
    df: DataFrame, descriptions: DataFrame, column: str = PRICE_DESCRIPTION
) -> DataFrame:
    """Update `column` for rows whose code is in `descriptions`, adding the column if it is absent.

    Matched rows get their code's lexicographically smallest description, even if null. Other rows are unchanged.
    """
    if column.lower() not in map(str.lower, df.columns):
        df = df.withColumn(column, F.lit(None).cast("string"))
    lookup = descriptions.groupBy(CODE).agg(
        F.min("descr").alias("_description"), F.lit(True).alias("_matched")
    )
    return (
        balanced_join(df, ensure_size_stats(lookup), CODE, "left")
        .withColumn(
            column,
            F.when(F.col("_matched"), F.col("_description")).otherwise(F.col(column)),
        )
        .select(df.columns)
    )


def flag_described(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add a `matched` flag indicating whether `update_descriptions` would set the row's description."""
    codes = descriptions.select(CODE).distinct().withColumn("matched", F.lit(True))
    flagged = balanced_join(df, ensure_size_stats(codes), CODE, "left")
    return flagged.select(*df.columns, F.col("matched").isNotNull().alias("matched"))


def build_review_queue(
    coverage: DataFrame, descriptions: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return priced codes with missing or conflicting descriptions, ranked by descending price row count."""
    description_counts = descriptions.groupBy(CODE).agg(
        F.count("descr").alias("description_count")
    )
    requested_codes = (
        replies.select(F.explode("requested_codes").alias(CODE))
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    problem = (
        F.when(F.col("description_count") > 1, "conflict")
        .when(F.col("status") == "covered", "null_in_catalog")
        .when(F.col("asked"), "asked_in_vain")
        .otherwise("never_asked")
    )
    queue = (
        coverage.filter(F.col("status") != "unused")
        .join(description_counts, CODE, "left")
        .fillna({"description_count": 0})
        .filter(F.col("description_count") != 1)
        .join(requested_codes, CODE, "left")
        .select(CODE, problem.alias("problem"), "description_count", "price_rows")
    )
    return with_row_number(queue, [F.desc("price_rows"), CODE], "priority").select(
        *queue.columns, "priority"
    )


def get_edition_descriptions(editions: DataFrame) -> DataFrame:
    """Return the lexicographically smallest description for each edition and code."""
    descriptions = editions.select(
        "file_name", "hcpc", _catalog_description().alias("description")
    ).dropna()
    return descriptions.groupBy("file_name", "hcpc").agg(
        F.min("description").alias("description")
    )


def build_description_history(edition_descriptions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each code's description, with editions as `valid_from` and `valid_to`.

    Each window partition holds at most one row per edition.
    """
    edition_window = Window.partitionBy("hcpc").orderBy("file_name")
    return (
        edition_descriptions.withColumn(
            "before", F.lag("description").over(edition_window)
        )
        .filter(~F.col("description").eqNullSafe(F.col("before")))
        .select(
            "hcpc",
            F.row_number().over(edition_window).cast("bigint").alias("version_no"),
            "description",
            F.col("file_name").alias("valid_from"),
            F.lead("file_name").over(edition_window).alias("valid_to"),
        )
    )


def get_current_descriptions(history: DataFrame) -> DataFrame:
    """Return the current version of each code's description."""
    return history.filter(F.col("valid_to").isNull()).select("hcpc", "description")


def _catalog_description() -> Column:
    return F.coalesce("long_description", "short_description")
