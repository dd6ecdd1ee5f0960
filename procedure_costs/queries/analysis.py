"""Statistics and models over the cleaned claims."""

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.models import peers, prices, quotes
from procedure_costs.operators import statistics
from procedure_costs.operators.cleaning import filter_valid_claims
from procedure_costs.plans.outputs import finish_job
from procedure_costs.queries.dataset import Dataset


def procedure_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact range, quartiles and median of the patient's cost share per procedure."""
    return statistics.compute_price_spread(Dataset(spark, data_dir).clean)


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose submitted charge is an outlier for the procedure."""
    return statistics.find_charge_outliers(Dataset(spark, data_dir).clean)


def provider_charge_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers within each state by their ratio of submitted charges to allowed amounts."""
    return statistics.rank_providers_by_charge_ratio(Dataset(spark, data_dir).clean)


def approx_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct provider counts per procedure, by state and nationwide."""
    return statistics.approx_provider_counts(Dataset(spark, data_dir).clean)


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles for each procedure's typical and high-end submitted charge."""
    return statistics.approx_charge_quantiles(Dataset(spark, data_dir).clean)


def zip_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ZIP's price level, adjusted for procedure mix."""
    return prices.estimate_zip_price_levels(Dataset(spark, data_dir).clean)


def predict_allowed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's actual allowed amount and the amount predicted from its code and location."""
    evaluation = prices.predict_allowed_amount(Dataset(spark, data_dir).clean)
    metrics = {
        "held_out_error": evaluation.held_out_error,
        "baseline_error": evaluation.baseline_error,
    }
    return finish_job("predict_allowed_amount", evaluation.predictions, **metrics).rows


def estimate_unpriced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amounts, with prediction intervals, for requests that have no matching price."""
    data = Dataset(spark, data_dir)
    return quotes.estimate_unpriced_quotes(
        data.requests, data.prices, filter_valid_claims(data.claims), data.gazetteer
    )


def cluster_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into peer groups based on the procedures they bill."""
    return peers.cluster_providers(Dataset(spark, data_dir).clean)


def peer_charge_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's charges with the rest of its peer group for the same procedures."""
    cleaned_claims = Dataset(spark, data_dir).clean
    return peers.compare_with_peers(
        cleaned_claims, peers.cluster_providers(cleaned_claims)
    )
