"""Output dataset names, the job result type and reporting helpers."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

PRICES = "zip_stats_df"
PRICES_BY_ZIP = "prices_by_zip"
NUMBERED_PRICES = "numbered_prices"

CLAIMS = "claims"
PRACTICES = "claim_practices"
PARSED_LINES = "parsed_claim_lines"
LOADED_CLAIMS = "loaded_claims"
CLAIM_FILE_COUNTS = "claim_file_counts"
APPLIED_DELIVERIES = "applied_deliveries"

CATALOG = "hcpcs_reference"
CATALOG_EDITIONS = "catalog_editions"
EDITION_DESCRIPTIONS = "catalog_edition_wordings"
CATALOG_HISTORY = "catalog_history"
CODE_COVERAGE = "code_coverage"
MISSING_BATCHES = "missing_code_batches"
SERVICE_REQUESTS = "service_requests"
COMPLETION_RUNS = "description_completion_runs"
SERVICE_REPLIES = "service_replies"
GENERATED = "hcpcs_generated"
GENERATED_JSON = "hcpcs_generated_json"
MERGED = "hcpcs_full"

CORPUS = "description_corpus"
DICTIONARY = "code_dictionary"
DICTIONARY_JSON = "code_dictionary_json"
PRUNED_DICTIONARY_JSON = "pruned_code_dictionary_json"

PROVIDER_LOCATIONS = "provider_locations"
PROVIDER_DIRECTORY = "provider_directory"
GEOCODER_RESPONSES = "geocoder_answers"

ANSWERS = "answers"
STREAMED_ANSWERS = "streamed_answers"
LATEST_REQUESTS = "latest_requests"
HOURLY_DEMAND = "hourly_demand"

STAGING = "staging"
REFRESH_JOURNAL = "refresh_journal"
STREAM_CHECKPOINTS = "stream_checkpoints"

REJECTED_LINES = "quarantine/claim_lines"
DROPPED_CLAIMS = "quarantine/claims"
REJECTED_DELIVERY_LINES = "quarantine/delivered_lines"
KEYLESS_DELIVERIES = "quarantine/delivered_claims"
UNUSABLE_WORKBOOKS = "quarantine/workbooks"
REJECTED_REPLIES = "quarantine/replies"

_log = logging.getLogger("procedure_costs")
_collectors: list[dict[str, dict]] = []


@dataclass(frozen=True)
class JobResult:
    """A job's main output, read back from storage, and its reported metrics."""

    rows: DataFrame
    report: dict[str, object]


def finish_job(job_name: str, rows: DataFrame, **report: object) -> JobResult:
    """Log a job's report and return it with the job's rows."""
    _log.info("%s finished: %s", job_name, report)
    for reports in _collectors:
        reports[job_name] = report
    return JobResult(rows, report)


@contextmanager
def collecting_reports() -> Iterator[dict[str, dict]]:
    """Collect the report of every job that finishes within the context, keyed by job name."""
    _collectors.append({})
    try:
        yield _collectors[-1]
    finally:
        _collectors.pop()


def count_by_value(
    df: DataFrame, column: str, values: tuple[str, ...]
) -> dict[str, int]:
    """Return the row count for each of `values` in a low-cardinality `column`."""
    counts = dict(df.groupBy(column).count().collect())
    return {value: counts.get(value, 0) for value in values}
