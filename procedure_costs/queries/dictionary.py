"""Queries that build readable descriptions from the abbreviated code lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.columns import CODE, SOURCE_ORDER
from procedure_costs.operators import abbreviations, dictionary
from procedure_costs.plans import dictionary as jobs
from procedure_costs.queries.dataset import Dataset


def build_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure code's description with abbreviations expanded."""
    dataset = Dataset(spark, data_dir)
    return jobs.build_code_dictionary(
        dataset.out, dataset.read("code_lines"), dataset.read("abbreviations")
    ).rows


def export_description_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the code list descriptions as a corpus and return each with its line number."""
    dataset = Dataset(spark, data_dir)
    return jobs.export_corpus(dataset.out, dataset.read("code_lines")).rows


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in each code list line and count the replaced words."""
    return _expand_lines(Dataset(spark, data_dir)).select(
        SOURCE_ORDER, CODE, "expanded", "replaced_words"
    )


def expand_abbreviations_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in each line case-insensitively and trim the result."""
    return _expand_lines(Dataset(spark, data_dir), ignore_case=True, trim=True).select(
        SOURCE_ORDER, CODE, "expanded"
    )


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each word in the code lists as expandable, blocked or missing an abbreviation entry."""
    dataset = Dataset(spark, data_dir)
    return dictionary.vocabulary(
        dataset.read("code_lines"), dataset.read("abbreviations")
    )


def suggest_abbreviation_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest abbreviation expansions inferred from the full descriptions on claims."""
    dataset = Dataset(spark, data_dir)
    return dictionary.suggest_expansions(
        dataset.read("code_lines"), dataset.claims, dataset.read("abbreviations")
    )


def prune_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes to keep, remove and add to sync the dictionary with the price table."""
    dataset = Dataset(spark, data_dir)
    return jobs.prune_code_dictionary(
        dataset.out, dataset.dictionary, dataset.prices
    ).rows


def procedure_picklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient-facing picklist: each priced code with its label, availability and price range."""
    dataset = Dataset(spark, data_dir)
    return dictionary.build_procedure_picklist(
        dataset.prices, dataset.dictionary, dataset.merged
    )


def search_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five dictionary matches for each description in the code list."""
    dataset = Dataset(spark, data_dir)
    phrases_df = dataset.code_list.select(
        F.col(SOURCE_ORDER).alias("phrase_id"), F.col("description").alias("phrase")
    )
    return dictionary.search_procedures(phrases_df, dataset.dictionary)


def _expand_lines(dataset: Dataset, **options: bool) -> DataFrame:
    lines_df = dictionary.split_code_lines(dataset.read("code_lines"))
    return abbreviations.expand_abbreviations(
        lines_df, "description", SOURCE_ORDER, dataset.read("abbreviations"), **options
    )
