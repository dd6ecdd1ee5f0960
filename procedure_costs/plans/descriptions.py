"""Jobs that enrich priced codes with descriptions from the catalog or a language service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    CATALOG_DESCRIPTION,
    CODE,
    DICTIONARY_DESCRIPTION,
    PRICE_DESCRIPTION,
    LOOKUP_KEY,
)
from procedure_costs.distributed.concurrency import run_concurrently
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators import catalog as catalog_ops
from procedure_costs.operators import replies as reply_ops
from procedure_costs.operators.services import DescriptionService
from procedure_costs.plans import outputs
from procedure_costs.plans.correspondence import DescriptionRequestLog
from procedure_costs.plans.outputs import JobResult, count_by_value, finish_job
from procedure_costs.sources import workbooks
from procedure_costs.sources.json_files import write_json_records
from procedure_costs.sources.tables import Table, Warehouse


def check_coverage(out: Warehouse, prices: DataFrame, catalog: DataFrame) -> JobResult:
    """Publish each code's status and report how many are covered, missing and unused."""
    coverage = out.table(outputs.CODE_COVERAGE).replace(
        catalog_ops.code_coverage(prices, catalog)
    )
    return finish_job(
        "check_coverage",
        coverage,
        **count_by_value(coverage, "status", ("covered", "missing", "unused")),
    )


def generate_descriptions(
    out: Warehouse,
    prices: DataFrame,
    catalog: DataFrame,
    service: DescriptionService,
    **limits: int,
) -> JobResult:
    """Request a description once for each code missing from the catalog; `limits` go to `DescriptionRequestLog`."""
    missing_codes = _explode_requested_codes(
        _write_missing_batches(out, catalog_ops.code_coverage(prices, catalog))
    )
    replies = DescriptionRequestLog(out, service, **limits).replies_about(missing_codes)
    outcomes = (
        reply_ops.get_latest_outcomes(replies)
        .drop("attempts")
        .join(missing_codes, CODE, "left_semi")
    )
    quarantine_result = quarantine_replies(out, reply_ops.parse_replies(replies))
    return finish_job("generate_descriptions", outcomes, **quarantine_result.report)


def complete_descriptions(
    out: Warehouse,
    prices: DataFrame,
    catalog: DataFrame,
    service: DescriptionService,
    rounds: int = 3,
    earlier_replies: DataFrame | None = None,
    **limits: int,
) -> JobResult:
    """Request and store descriptions for priced codes that lack one, making up to `rounds` attempts.

    Codes already described by the catalog, the stored generated descriptions, `earlier_replies`
    or any logged reply are skipped. The result holds the outcome for each remaining code. An
    interrupted run resumes with the same batches; after a completed run, a new one is started.
    """
    request_log = DescriptionRequestLog(out, service, **limits)
    checkpoint = out.files(outputs.COMPLETION_RUNS)
    if "first_batch" not in checkpoint.notes():
        checkpoint.note({"first_batch": request_log.next_batch_no()})
    in_this_run = F.col("batch_no") >= checkpoint.notes()["first_batch"]

    def get_successful_outcomes(replies: DataFrame) -> DataFrame:
        return reply_ops.get_latest_outcomes(replies).filter(
            F.col("status") == "described"
        )

    stored_dfs = [
        table.read() for table in [out.table(outputs.GENERATED)] if table.exists()
    ]
    earlier_dfs = (
        []
        if earlier_replies is None
        else [reply_ops.extract_generated_descriptions(earlier_replies)]
    )
    descriptions = materialize(
        reply_ops.coalesce_descriptions(
            *stored_dfs, *earlier_dfs, get_successful_outcomes(request_log.replies())
        )
    )
    priced_codes = materialize(prices.select(CODE).distinct())
    for round_no in range(rounds):
        in_this_round = in_this_run & (F.col("round") == round_no)
        if request_log.batches().filter(in_this_round).isEmpty():
            merged = catalog_ops.merge_descriptions(
                catalog, descriptions, ignore_null_codes=True
            )
            request_log.prepare(
                catalog_ops.find_undescribed_codes(priced_codes, merged), round_no
            )
        batches = request_log.batches().filter(in_this_round)
        if batches.isEmpty():
            break
        descriptions = materialize(
            reply_ops.coalesce_descriptions(
                descriptions,
                get_successful_outcomes(request_log.send(batches, retry_failed=False)),
            )
        )

    replies = request_log.send(
        request_log.batches().filter(in_this_run), retry_failed=False
    )
    outcomes = materialize(reply_ops.get_latest_outcomes(replies))
    quarantine_result = quarantine_replies(out, reply_ops.parse_replies(replies))
    generated_result = store_generated(out, descriptions)
    checkpoint.note({})
    status_counts = count_by_value(
        outcomes, "status", ("described", "left_out", "unparsable", "call_failed")
    )
    return finish_job(
        "complete_descriptions",
        outcomes,
        codes=status_counts,
        calls=quarantine_result.report,
        **generated_result.report,
    )


def quarantine_replies(out: Warehouse, parsed_replies: DataFrame) -> JobResult:
    """Write failed and unparsable replies to the quarantine table."""
    rejected = out.table(outputs.REJECTED_REPLIES).replace(
        reply_ops.filter_rejected_replies(parsed_replies)
    )
    return finish_job(
        "quarantine_replies",
        rejected,
        **count_by_value(rejected, "reason", ("call_failed", "unparsable")),
    )


def store_generated(out: Warehouse, descriptions: DataFrame) -> JobResult:
    """Publish each code's generated description, as a table and as JSON records."""
    generated = out.table(outputs.GENERATED).replace(
        descriptions.select(CODE, "short_description")
    )
    json_path = write_json_records(generated, CODE, out.files(outputs.GENERATED_JSON))
    return finish_job("store_generated", generated, generated_json=json_path)


def store_merged(
    out: Warehouse,
    catalog: DataFrame,
    generated: DataFrame,
    replace: bool = False,
    ignore_null_codes: bool = False,
) -> JobResult:
    """Publish the merged descriptions as a new table. Fail if it already exists, unless `replace` is set."""
    table = out.table(outputs.MERGED)
    merged = catalog_ops.merge_descriptions(catalog, generated, ignore_null_codes)
    return finish_job(
        "store_merged", table.replace(merged) if replace else table.create(merged)
    )


def update_stored_descriptions(
    table: Table, merged: DataFrame, column: str = PRICE_DESCRIPTION
) -> JobResult:
    """Atomically write the merged descriptions to `column` of `table`, preserving its metadata and sort order."""
    updated = catalog_ops.update_descriptions(table.read(), merged, column)
    return finish_job(
        "update_stored_descriptions",
        table.replace(updated, table.notes(), table.sorted_by()),
    )


def with_stored_descriptions(
    out: Warehouse, prices: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each description column listed in `columns` to `prices` from its published source table."""
    readers = {
        PRICE_DESCRIPTION: lambda: out.table(outputs.MERGED).read(),
        CATALOG_DESCRIPTION: lambda: catalog_ops.get_current_descriptions(
            out.table(outputs.CATALOG_HISTORY).read()
        ),
        DICTIONARY_DESCRIPTION: lambda: out.table(outputs.DICTIONARY).read(),
    }
    for column, read_source in readers.items():
        if column in columns:
            prices = catalog_ops.update_descriptions(
                prices, read_source().toDF(CODE, "descr"), column
            )
    return prices


def reconcile_descriptions(
    out: Warehouse,
    catalog: DataFrame,
    replies: DataFrame | DescriptionService,
    ignore_null_codes: bool = False,
    staged_prices: Table | None = None,
    **limits: int,
) -> JobResult:
    """Add descriptions to the stored prices, or to `staged_prices` if given, and overwrite the price table.

    `replies` is either a DataFrame of existing replies or a service to call for the missing codes,
    with `limits` passed to `DescriptionRequestLog`. Bad replies are quarantined without failing the run.
    The price table is replaced atomically as the last step, range-partitioned and sorted by ZIP and code.
    """
    price_table = out.table(outputs.PRICES)
    source_table = staged_prices or price_table
    source_prices = source_table.read()
    catalog = out.table(outputs.CATALOG).replace(catalog)

    def batch_missing_codes() -> JobResult:
        coverage_result = check_coverage(out, source_prices, catalog)
        return JobResult(
            _write_missing_batches(out, coverage_result.rows), coverage_result.report
        )

    def merge_replies(raw_replies: DataFrame) -> JobResult:
        parsed_replies = materialize(
            reply_ops.drop_full_texts(reply_ops.parse_replies(raw_replies))
        )
        quarantine_result, generated_result = run_concurrently(
            out.spark,
            lambda: quarantine_replies(out, parsed_replies),
            lambda: store_generated(
                out, reply_ops.get_latest_descriptions(parsed_replies)
            ),
        )
        store_result = store_merged(
            out,
            catalog,
            generated_result.rows,
            replace=True,
            ignore_null_codes=ignore_null_codes,
        )
        return JobResult(
            store_result.rows, quarantine_result.report | generated_result.report
        )

    if isinstance(replies, DataFrame):
        batch_result, merge_result = run_concurrently(
            out.spark, batch_missing_codes, lambda: merge_replies(replies)
        )
    else:
        batch_result = batch_missing_codes()
        request_log = DescriptionRequestLog(out, replies, **limits)
        failed_calls = request_log.replies_about(
            _explode_requested_codes(batch_result.rows)
        ).filter(F.isnull("response_text"))
        merge_result = merge_replies(request_log.replies().union(failed_calls))
    enriched_prices = price_table.replace(
        catalog_ops.update_descriptions(source_table.read(), merge_result.rows),
        source_table.notes(),
        LOOKUP_KEY,
    )
    return finish_job(
        "reconcile_descriptions",
        enriched_prices,
        **batch_result.report,
        **merge_result.report,
    )


def load_catalog_editions(out: Warehouse, files: DataFrame) -> JobResult:
    """Overwrite the catalog editions table with rows parsed from XLSX files, and quarantine unusable files."""
    parsed = materialize(workbooks.parse_workbooks(files))
    workbook_errors = out.table(outputs.UNUSABLE_WORKBOOKS).replace(
        workbooks.get_workbook_errors(parsed)
    )
    editions = out.table(outputs.CATALOG_EDITIONS).replace(
        workbooks.catalog_rows(parsed)
    )
    return finish_job(
        "load_catalog_editions", editions, unusable_files=workbook_errors.count()
    )


def merge_catalog_history(out: Warehouse, editions: DataFrame) -> JobResult:
    """Merge editions into the description history. The merge is idempotent and order-independent.

    Each edition's descriptions are stored alongside the history, since a late-arriving edition can
    split an existing version in two.
    """
    edition_descriptions = out.table(outputs.EDITION_DESCRIPTIONS)
    edition_descriptions.upsert(
        catalog_ops.get_edition_descriptions(editions), ["file_name"]
    )
    history = out.table(outputs.CATALOG_HISTORY).replace(
        catalog_ops.build_description_history(edition_descriptions.read())
    )
    return finish_job("merge_catalog_history", history)


def _write_missing_batches(out: Warehouse, coverage: DataFrame) -> DataFrame:
    return out.table(outputs.MISSING_BATCHES).replace(
        catalog_ops.missing_code_batches(coverage)
    )


def _explode_requested_codes(batches: DataFrame) -> DataFrame:
    return batches.select(F.explode("requested_codes").alias(CODE))
