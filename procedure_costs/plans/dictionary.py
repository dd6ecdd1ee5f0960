"""Jobs that build a dictionary of readable descriptions from published code lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import CODE, SOURCE_ORDER
from procedure_costs.distributed.concurrency import run_concurrently
from procedure_costs.distributed.ordering import with_row_number
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators import dictionary as dictionary_ops
from procedure_costs.plans import outputs
from procedure_costs.plans.outputs import JobResult, finish_job
from procedure_costs.sources.json_files import write_json_object
from procedure_costs.sources.tables import Warehouse
from procedure_costs.sources.text_files import write_lines


def export_corpus(out: Warehouse, lines: DataFrame) -> JobResult:
    """Publish every description as a line of text, in input order, and return them with their `line_no`."""
    descriptions = dictionary_ops.split_code_lines(lines).drop(CODE)
    numbered_descriptions, corpus_path = run_concurrently(
        out.spark,
        lambda: with_row_number(descriptions, [SOURCE_ORDER], "line_no"),
        lambda: _write_corpus(out, lines),
    )
    return finish_job("export_corpus", numbered_descriptions, corpus=corpus_path)


def build_code_dictionary(
    out: Warehouse, lines: DataFrame, abbreviations: DataFrame
) -> JobResult:
    """Expand abbreviations and publish the dictionary as a table and a JSON object, plus the unexpanded corpus."""
    dictionary, corpus_path = run_concurrently(
        out.spark,
        lambda: out.table(outputs.DICTIONARY).replace(
            dictionary_ops.build_code_dictionary(lines, abbreviations)
        ),
        lambda: _write_corpus(out, lines),
    )
    json_path = write_json_object(
        dictionary, CODE, "description", out.files(outputs.DICTIONARY_JSON)
    )
    return finish_job(
        "build_code_dictionary",
        dictionary,
        dictionary_json=json_path,
        corpus=corpus_path,
    )


def prune_code_dictionary(
    out: Warehouse, dictionary: DataFrame, prices: DataFrame
) -> JobResult:
    """Publish the entries for priced codes as one JSON object, and return the pruning action for every code."""
    actions = materialize(dictionary_ops.prune_dictionary(dictionary, prices))
    retained_entries = actions.filter(F.col("action") == "keep")
    json_path = write_json_object(
        retained_entries, CODE, "description", out.files(outputs.PRUNED_DICTIONARY_JSON)
    )
    return finish_job("prune_code_dictionary", actions, dictionary_json=json_path)


def _write_corpus(out: Warehouse, lines: DataFrame) -> str:
    return write_lines(
        dictionary_ops.split_code_lines(lines),
        SOURCE_ORDER,
        "description",
        out.files(outputs.CORPUS),
    )
