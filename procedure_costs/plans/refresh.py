"""A resumable pipeline that runs all data preparation jobs in order."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.columns import (
    CATALOG_DESCRIPTION,
    DICTIONARY_DESCRIPTION,
    PRICE_DESCRIPTION,
    LOOKUP_KEY,
)
from procedure_costs.distributed.concurrency import run_concurrently
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators.cleaning import clean_claims
from procedure_costs.operators.pricing import aggregate_prices
from procedure_costs.plans import descriptions, outputs
from procedure_costs.plans.dictionary import build_code_dictionary
from procedure_costs.plans.locations import geocode_providers
from procedure_costs.plans.outputs import JobResult, finish_job
from procedure_costs.plans.prices import load_claim_files, store_unsorted_prices
from procedure_costs.schemas import InputError
from procedure_costs.sources.inputs import find_input, read_input
from procedure_costs.sources.tables import Warehouse
from procedure_costs.sources.text_files import raw_reader

_STAGED_PRICES = f"{outputs.STAGING}/{outputs.PRICES}"


@dataclass(frozen=True)
class Job:
    """A refresh step, with its input kinds and the outputs it reads or writes."""

    run: Callable[..., JobResult]
    inputs: tuple[str, ...]
    touches: tuple[str, ...]


def _stage_prices(out: Warehouse, claims: DataFrame, code_list: DataFrame) -> JobResult:
    return store_unsorted_prices(out.table(_STAGED_PRICES), claims, code_list)


def _publish_described(
    out: Warehouse, catalog: DataFrame, replies: DataFrame
) -> JobResult:
    return descriptions.reconcile_descriptions(
        out, catalog, replies, staged_prices=out.table(_STAGED_PRICES)
    )


# Jobs in execution order.
JOBS = {
    "build_price_table": Job(_stage_prices, ("claims", "code_list"), (_STAGED_PRICES,)),
    "reconcile_descriptions": Job(
        _publish_described,
        ("code_catalog", "description_replies"),
        (
            _STAGED_PRICES,
            outputs.PRICES,
            outputs.CATALOG,
            outputs.GENERATED,
            outputs.GENERATED_JSON,
            outputs.MERGED,
        ),
    ),
    "build_code_dictionary": Job(
        build_code_dictionary,
        ("code_lines", "abbreviations"),
        (outputs.DICTIONARY, outputs.DICTIONARY_JSON, outputs.CORPUS),
    ),
    "geocode_providers": Job(
        geocode_providers,
        ("provider_addresses", "gazetteer"),
        (outputs.PROVIDER_LOCATIONS,),
    ),
}
INPUT_KINDS = tuple(kind for job in JOBS.values() for kind in job.inputs)

RAW_KINDS = (
    "claim_csv_lines",
    "code_list",
    "catalog_workbooks",
    "code_lines",
    "abbreviations",
)

# Maps each table in the refresh summary to the column whose non-null values are counted.
PUBLISHED_CHECK_COLUMNS = {
    outputs.PRICES: PRICE_DESCRIPTION,
    outputs.CATALOG: "hcpc",
    outputs.GENERATED: "short_description",
    outputs.MERGED: "descr",
    outputs.DICTIONARY: "description",
    outputs.PROVIDER_LOCATIONS: "latitude",
}


def full_refresh(out: Warehouse, paths: Mapping[str, str]) -> JobResult:
    """Run every job on the inputs at `paths`, and return row counts for the published tables.

    A journal records each completed job's input file fingerprint and the versions of the outputs
    it read or wrote. A job is rerun only if one of those has changed. Prices are staged and published
    only after descriptions are added, so readers never see the table without its descriptions.
    """
    inputs = _read_inputs(out.spark, paths, INPUT_KINDS)
    jobs_run = []
    for name, job in JOBS.items():
        journal = out.files(f"{outputs.REFRESH_JOURNAL}/{name}")
        fingerprint = _fingerprint(out.spark, [paths[kind] for kind in job.inputs])
        if journal.notes() != {
            "inputs": fingerprint,
            "versions": _get_output_versions(out, job.touches),
        }:
            job.run(out, *(inputs[kind] for kind in job.inputs))
            journal.note(
                {
                    "inputs": fingerprint,
                    "versions": _get_output_versions(out, job.touches),
                }
            )
            jobs_run.append(name)
    return finish_job("full_refresh", count_published_rows(out), jobs_run=jobs_run)


def publish_from_raw_folder(out: Warehouse, folder: str) -> JobResult:
    """Rebuild the price table, with catalog and dictionary descriptions, from the `RAW_KINDS` inputs in `folder`.

    Bad claim lines and unusable workbooks are quarantined without failing the run.
    """
    paths = {kind: find_input(out.spark, folder, kind) for kind in RAW_KINDS}
    claim_lines, code_list, workbooks, code_lines, abbreviations = _read_inputs(
        out.spark, paths, RAW_KINDS
    ).values()

    def build_prices() -> JobResult:
        load_result = load_claim_files(out, claim_lines)
        return JobResult(
            materialize(aggregate_prices(clean_claims(load_result.rows, code_list))),
            load_result.report,
        )

    def update_catalog_history() -> JobResult:
        editions_result = descriptions.load_catalog_editions(out, workbooks)
        return JobResult(
            descriptions.merge_catalog_history(out, editions_result.rows).rows,
            editions_result.report,
        )

    price_result, history_result, dictionary_result = run_concurrently(
        out.spark,
        build_prices,
        update_catalog_history,
        lambda: build_code_dictionary(out, code_lines, abbreviations),
    )
    enriched_prices = descriptions.with_stored_descriptions(
        out, price_result.rows, [CATALOG_DESCRIPTION, DICTIONARY_DESCRIPTION]
    )
    stored_prices = out.table(outputs.PRICES).replace(
        enriched_prices, sorted_by=LOOKUP_KEY
    )
    return finish_job(
        "publish_from_raw_folder",
        stored_prices,
        **price_result.report,
        **history_result.report,
        **dictionary_result.report,
    )


def count_published_rows(out: Warehouse) -> DataFrame:
    """Return each published table's row count and the non-null count of its check column."""
    counts = (
        out.table(name)
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count(check_column).alias("filled_count"),
        )
        for name, check_column in PUBLISHED_CHECK_COLUMNS.items()
    )
    return reduce(DataFrame.union, counts)


def _read_inputs(
    spark: SparkSession, paths: Mapping[str, str], kinds: Iterable[str]
) -> dict[str, DataFrame]:
    """Read every input, raising a single `InputError` that lists all missing inputs and columns."""
    inputs, errors = {}, []
    for kind in kinds:
        try:
            inputs[kind] = read_input(spark, kind, paths[kind])
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))
    return inputs


def _fingerprint(spark: SparkSession, paths: list[str]) -> list:
    """Return `paths`, the file count and a hash of file names, sizes and modification times. No content is read."""
    files = raw_reader(spark).format("binaryFile").load(paths)
    return [
        *paths,
        *files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first(),
    ]


def _get_output_versions(out: Warehouse, names: Iterable[str]) -> dict[str, int]:
    return {
        name: out.files(name).version() for name in names if out.files(name).exists()
    }
