"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.plans import outputs
from procedure_costs.queries.dataset import Dataset
from procedure_costs.streaming import claims, replies, requests
from procedure_costs.streaming.sinks import await_queries


def stream_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up prices for a stream of requests, answering each request once."""
    dataset = Dataset(spark, data_dir)
    dataset.publish_prices()
    await_queries(
        requests.answer_requests(dataset.out, dataset.stream("price_requests"))
    )
    return dataset.out.table(outputs.STREAMED_ANSWERS).read()


def stream_latest_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest request for each client."""
    dataset = Dataset(spark, data_dir)
    await_queries(
        requests.track_latest_requests(dataset.out, dataset.stream("price_requests"))
    )
    return dataset.out.table(outputs.LATEST_REQUESTS).read()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total requests and requests with no matching price, per procedure and hour."""
    dataset = Dataset(spark, data_dir)
    dataset.publish_prices()
    await_queries(
        requests.track_hourly_demand(dataset.out, dataset.stream("price_requests"))
    )
    return dataset.out.table(outputs.HOURLY_DEMAND).read()


def stream_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the price table as claim files arrive."""
    dataset = Dataset(spark, data_dir)
    await_queries(
        claims.maintain_price_table(
            dataset.out, dataset.stream("claims"), dataset.code_list
        )
    )
    return dataset.out.table(outputs.PRICES).read()


def stream_generated_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the generated descriptions as service replies arrive."""
    dataset = Dataset(spark, data_dir)
    await_queries(
        *replies.maintain_generated_descriptions(
            dataset.out, dataset.stream("description_replies")
        )
    )
    return dataset.out.table(outputs.GENERATED).read()
