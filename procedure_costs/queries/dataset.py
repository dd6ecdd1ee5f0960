"""Access to a directory of input tables and the derived tables shared by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.distributed.scratch import new_scratch_path
from procedure_costs.operators.catalog import merge_descriptions
from procedure_costs.operators.cleaning import clean_claims
from procedure_costs.operators.dictionary import build_code_dictionary
from procedure_costs.operators.pricing import aggregate_prices, aggregate_street_prices
from procedure_costs.operators.replies import extract_generated_descriptions
from procedure_costs.plans import outputs
from procedure_costs.plans.prices import build_price_table, store_unsorted_prices
from procedure_costs.sources.inputs import find_input, read_input, stream_input
from procedure_costs.sources.tables import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Input and derived tables for a query. Derived tables are lazy, so Spark can prune unused columns."""

    spark: SparkSession
    folder: str

    def path(self, kind: str) -> str:
        return find_input(self.spark, self.folder, kind)

    def read(self, kind: str) -> DataFrame:
        return read_input(self.spark, kind, self.path(kind))

    def stream(self, kind: str) -> DataFrame:
        return stream_input(self.spark, kind, self.path(kind))

    @cached_property
    def out(self) -> Warehouse:
        """An initially empty scratch warehouse for this query's outputs."""
        return Warehouse(self.spark, new_scratch_path(self.spark))

    @cached_property
    def claims(self) -> DataFrame:
        return self.read("claims")

    @cached_property
    def code_list(self) -> DataFrame:
        return self.read("code_list")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("code_catalog")

    @cached_property
    def replies(self) -> DataFrame:
        return self.read("description_replies")

    @cached_property
    def gazetteer(self) -> DataFrame:
        return self.read("gazetteer")

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("price_requests")

    @cached_property
    def clean(self) -> DataFrame:
        return clean_claims(self.claims, self.code_list)

    @cached_property
    def price_table(self) -> DataFrame:
        return aggregate_prices(self.clean)

    @cached_property
    def prices(self) -> DataFrame:
        """The price table without provider counts, which most queries do not need."""
        return aggregate_street_prices(self.clean)

    @cached_property
    def merged(self) -> DataFrame:
        return merge_descriptions(
            self.catalog, extract_generated_descriptions(self.replies)
        )

    @cached_property
    def dictionary(self) -> DataFrame:
        return build_code_dictionary(
            self.read("code_lines"), self.read("abbreviations")
        )

    def publish_prices(self) -> DataFrame:
        """Write the price table to `out` and read it back."""
        return build_price_table(self.out, self.claims, self.code_list).rows

    def publish_unsorted_prices(self) -> DataFrame:
        """Like `publish_prices`, but unsorted, for full scans that do not benefit from range partitioning by ZIP."""
        return store_unsorted_prices(
            self.out.table(outputs.PRICES), self.claims, self.code_list
        ).rows
