"""Price estimates for quote requests that have no match in the price table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    ALLOWED,
    AMOUNT_COLUMNS,
    CODE,
    PAID,
    LOOKUP_KEY,
    ESTIMATED_PAYMENT,
    SUBMITTED,
    ZIP,
)
from procedure_costs.distributed.concurrency import run_concurrently
from procedure_costs.distributed.joins import HotKeys, balanced_join
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions import geo
from procedure_costs.functions.text import (
    pad_zip,
    strip_white_space_fast,
    upper_ascii,
    zip_prefix,
)
from procedure_costs.models import effects
from procedure_costs.models.effects import EffectsModel, Factor
from procedure_costs.operators.geocoding import with_zip_centre
from procedure_costs.operators.lookup import distinct_questions

_CODE_FACTOR = Factor("code", (CODE,))
_FAMILY_FACTOR = Factor("family", ("family",), prior_claims=20)
_NEIGHBOURHOOD_FACTOR = Factor("neighbourhood", ("neighbourhood",), prior_claims=10)
_AREA_FACTOR = Factor("area", ("area",), prior_claims=10)
_ZIP_FACTOR = Factor("zip", (ZIP,), prior_claims=2)
_LOCATION_FACTORS = (_NEIGHBOURHOOD_FACTOR, _AREA_FACTOR, _ZIP_FACTOR)

# Codes that share a prefix of this length are treated as similar procedures.
_FAMILY_PREFIX_LENGTH = 3
_NEIGHBOURHOOD_KM = 30.0

# The payment and the patient's share can each be zero, so neither can be fitted in log space. Both are
# derived from the paid fraction of the allowed amount, and their errors are scaled by that amount.
# Effects are additive in log space, so the fraction is exponentiated to cancel the log transform.
_EXP_PAID_FRACTION = "exp_paid_fraction"
_TARGET_COLUMNS = (SUBMITTED, ALLOWED, _EXP_PAID_FRACTION)
_ERROR_SCALE_COLUMNS = {
    SUBMITTED: SUBMITTED,
    ALLOWED: ALLOWED,
    PAID: ALLOWED,
    ESTIMATED_PAYMENT: ALLOWED,
}

_ERROR_BIN_WIDTH = 0.002

ErrorQuantiles = dict[tuple[str, str], list[float]]


def estimate_unpriced_quotes(
    requests: DataFrame,
    prices: DataFrame,
    claims: DataFrame,
    gazetteer: DataFrame,
    coverage: float = 0.8,
) -> DataFrame:
    """Estimate amounts, with `_low` and `_high` bounds, for requests that have no matching price.

    `claims` holds valid claims, including those for procedures on the code list. The procedure sets
    the baseline amount, which is adjusted by neighbourhood grid cell, three-digit ZIP prefix and ZIP.
    `coverage` is the fraction of actual claims that the prediction interval should contain. `basis`
    gives the source of the estimate: `procedure`, `similar_procedures` only, or `none` (null amounts).

    All claims with positive, finite submitted and allowed amounts are used, regardless of payment.
    If a procedure has both paid and unpaid claims, the intervals extend to cover both cases.
    """
    unpriced = distinct_questions(requests).join(
        prices.select(*LOOKUP_KEY).distinct(), list(LOOKUP_KEY), "left_anti"
    )
    (model, error_quantiles, paid_fractions), request_features = run_concurrently(
        claims.sparkSession,
        lambda: _train_model(claims, gazetteer, coverage),
        lambda: _with_factors(
            materialize(unpriced.withColumn("as_typed", F.struct(*LOOKUP_KEY))),
            gazetteer,
        ),
    )
    basis = F.when(_CODE_FACTOR.claims().isNotNull(), "procedure").when(
        _FAMILY_FACTOR.claims().isNotNull(), "similar_procedures"
    )
    with_fractions = balanced_join(
        model.attach(request_features),
        paid_fractions,
        CODE,
        "left",
        hot_keys=lambda: HotKeys.of(request_features, [CODE]),
    )
    estimates = with_fractions.select(
        "as_typed.*",
        "paid_fractions",
        basis.otherwise("none").alias("basis"),
        F.coalesce(_CODE_FACTOR.claims(), F.lit(0)).alias("claim_count"),
        F.when(basis.isNotNull(), _predict_amounts(model)).alias("typical"),
    )
    interval_columns = (
        column
        for amount in AMOUNT_COLUMNS
        for column in _estimate_with_interval(amount, error_quantiles)
    )
    return estimates.select(*LOOKUP_KEY, "basis", "claim_count", *interval_columns)


def _train_model(
    claims: DataFrame, gazetteer: DataFrame, coverage: float
) -> tuple[EffectsModel, ErrorQuantiles, DataFrame]:
    """Return the fitted model, its error quantiles, and each code's low and high `paid_fractions` (paid / allowed)."""
    paid_fraction = _clamp_fraction(F.col(PAID) / F.col(ALLOWED))
    positive_claims = effects.filter_positive_claims(
        claims, [SUBMITTED, ALLOWED]
    ).select(*LOOKUP_KEY, *AMOUNT_COLUMNS)
    training = materialize(_with_factors(positive_claims, gazetteer)).withColumn(
        _EXP_PAID_FRACTION, F.exp(paid_fraction)
    )
    cells = effects.aggregate_log_amounts(
        training, _TARGET_COLUMNS, [*LOOKUP_KEY, "family", "area", "neighbourhood"]
    )
    model = effects.fit_effects(
        cells,
        effects.compute_log_means(cells, _TARGET_COLUMNS),
        [_FAMILY_FACTOR, _CODE_FACTOR, *_LOCATION_FACTORS, _CODE_FACTOR],
    )
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    paid_fractions = training.groupBy(CODE).agg(
        F.percentile(F.round(paid_fraction, 2), quantile_levels).alias("paid_fractions")
    )
    return (
        model,
        _error_quantiles(model, training, quantile_levels),
        materialize(paid_fractions),
    )


def _clamp_fraction(fraction: Column) -> Column:
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))


def _with_factors(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Normalize the ZIP and code, and add the procedure family and location factor columns."""
    normalized = df.withColumns(
        {
            ZIP: pad_zip(strip_white_space_fast(ZIP)),
            CODE: upper_ascii(strip_white_space_fast(CODE)),
        }
    )
    return with_zip_centre(normalized, ZIP, gazetteer, "left").select(
        *df.columns,
        F.substring(CODE, 1, _FAMILY_PREFIX_LENGTH).alias("family"),
        zip_prefix(ZIP).alias("area"),
        F.when(
            F.col("latitude").isNotNull(), geo.grid_cell(geo.point(), _NEIGHBOURHOOD_KM)
        ).alias("neighbourhood"),
    )


def _predict_amounts(model: EffectsModel) -> Column:
    submitted, allowed = (
        effects.from_log(model.log_estimate(amount)) for amount in (SUBMITTED, ALLOWED)
    )
    paid = allowed * _clamp_fraction(model.log_estimate(_EXP_PAID_FRACTION))
    return F.struct(
        submitted.alias(SUBMITTED),
        allowed.alias(ALLOWED),
        paid.alias(PAID),
        (allowed - paid).alias(ESTIMATED_PAYMENT),
    )


def _error_quantiles(
    model: EffectsModel, training: DataFrame, quantile_levels: list[float]
) -> ErrorQuantiles:
    """Compute the lower and upper error quantiles per basis and amount, relative to the error scale column.

    Each claim biases its own code's effect towards itself, so its error is inflated to approximate
    the leave-one-out error. Codes without claims use the errors of a location-only model. Errors
    are aggregated into narrow histogram bins to limit the memory needed for the quantiles.
    """
    location_model = EffectsModel(
        model.base, {factor: model.tables[factor] for factor in _LOCATION_FACTORS}
    )
    error_multipliers = {
        "procedure": F.try_divide(_CODE_FACTOR.claims(), _CODE_FACTOR.claims() - 1),
        "similar_procedures": F.lit(1.0),
    }
    series_keys = [
        (basis, amount) for basis in error_multipliers for amount in AMOUNT_COLUMNS
    ]
    errors = (
        (F.col(amount) - F.col(basis)[amount])
        / F.col(basis)[_ERROR_SCALE_COLUMNS[amount]]
        * error_multipliers[basis]
        for basis, amount in series_keys
    )
    quantiles = (
        model.attach(training)
        .withColumns(
            {
                "procedure": _predict_amounts(model),
                "similar_procedures": _predict_amounts(location_model),
            }
        )
        .select(F.posexplode(F.array(*errors)).alias("series", "error"))
        .dropna()
        .groupBy("series", F.rint(F.asinh("error") / _ERROR_BIN_WIDTH).alias("bin"))
        .count()
        .groupBy("series")
        .agg(
            F.percentile(
                F.sinh(F.col("bin") * _ERROR_BIN_WIDTH), quantile_levels, F.col("count")
            )
        )
    )
    return dict.fromkeys(series_keys, [0.0, 0.0]) | {
        series_keys[index]: bounds for index, bounds in quantiles.collect()
    }


def _estimate_with_interval(
    amount: str, error_quantiles: ErrorQuantiles
) -> list[Column]:
    """Return an amount's estimate and interval bounds. The interval is non-negative and contains the estimate."""
    procedure_bounds, family_bounds = (
        F.lit(error_quantiles[basis, amount])
        for basis in ("procedure", "similar_procedures")
    )
    error_bounds = F.when(F.col("basis") == "procedure", procedure_bounds).otherwise(
        family_bounds
    )
    estimate = F.col("typical")[amount]
    error_scale = F.col("typical")[_ERROR_SCALE_COLUMNS[amount]]
    lower_margin = F.least(
        F.greatest(-error_bounds[0], F.lit(0.0)) * error_scale, estimate
    )
    upper_margin = F.greatest(error_bounds[1], F.lit(0.0)) * error_scale
    paid_bounds = [
        F.col("typical")[ALLOWED] * F.col("paid_fractions")[index] for index in (0, 1)
    ]
    candidate_bounds = [
        estimate,
        *{
            PAID: paid_bounds,
            ESTIMATED_PAYMENT: [
                F.col("typical")[ALLOWED] - paid for paid in paid_bounds
            ],
        }.get(amount, []),
    ]
    return [
        estimate.alias(amount),
        F.least(estimate - lower_margin, *candidate_bounds).alias(f"{amount}_low"),
        F.greatest(estimate + upper_margin, *candidate_bounds).alias(f"{amount}_high"),
    ]
