"""Estimate regional price levels and predict allowed amounts by procedure and location."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    ALLOWED,
    CITY,
    CODE,
    NPI,
    SOURCE_ORDER,
    LOOKUP_KEY,
    STATE,
    ZIP,
)
from procedure_costs.distributed.concurrency import run_concurrently
from procedure_costs.distributed.scratch import materialize
from procedure_costs.models.effects import (
    EffectsModel,
    Factor,
    fit_effects,
    from_log,
    compute_log_means,
    filter_positive_claims,
    aggregate_log_amounts,
)

_CODE_FACTOR = Factor("code", (CODE,))
_UNREGULARISED_ZIP_FACTOR = Factor("zip", (ZIP,))
_STATE_FACTOR = Factor("state", (STATE,), prior_claims=2)
_CITY_FACTOR = Factor("city", (STATE, CITY), prior_claims=2)
_ZIP_FACTOR = Factor("zip", (ZIP,), prior_claims=2)


@dataclass(frozen=True)
class Evaluation:
    """Predictions for every claim, with model and baseline root mean squared log errors on the holdout set."""

    predictions: DataFrame
    held_out_error: float | None
    baseline_error: float | None


def estimate_zip_price_levels(
    clean_claims: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate each ZIP's price level, adjusted for procedure mix. A level of 1 is typical."""
    cells = aggregate_log_amounts(
        filter_positive_claims(clean_claims, [ALLOWED]), [ALLOWED], LOOKUP_KEY
    )
    model = fit_effects(
        cells,
        {ALLOWED: 0.0},
        [_CODE_FACTOR, _UNREGULARISED_ZIP_FACTOR] * num_iterations,
    )
    return model.tables[_UNREGULARISED_ZIP_FACTOR].select(
        ZIP,
        _UNREGULARISED_ZIP_FACTOR.claims().alias("claim_count"),
        F.exp(_UNREGULARISED_ZIP_FACTOR.effect(ALLOWED)).alias("price_level"),
    )


def predict_allowed_amount(
    clean_claims: DataFrame, holdout_modulus: int = 5
) -> Evaluation:
    """Predict the allowed amount from code and location, and evaluate on held-out providers.

    ZIPs with few claims are shrunk toward their city and state. The baseline is each code's mean plus
    each ZIP's mean residual. Errors cover only held-out claims whose code was seen in training.
    """
    feature_cols = (CODE, STATE, CITY, ZIP)
    is_held_out = (F.col(NPI) % holdout_modulus == 0).alias("held_out")
    claims = materialize(
        filter_positive_claims(clean_claims, [ALLOWED]).select(
            SOURCE_ORDER, is_held_out, ALLOWED, *feature_cols
        )
    )
    train_cells = aggregate_log_amounts(
        claims.filter(~F.col("held_out")), [ALLOWED], feature_cols
    )
    intercepts = compute_log_means(train_cells, [ALLOWED])

    def fit_and_evaluate(*factors: Factor) -> tuple[EffectsModel, float | None]:
        fitted_model = fit_effects(train_cells, intercepts, factors)
        holdout_claims = fitted_model.attach(claims.filter("held_out")).filter(
            _CODE_FACTOR.claims().isNotNull()
        )
        return (
            fitted_model,
            holdout_claims.agg(
                F.sqrt(
                    F.avg((fitted_model.log_estimate(ALLOWED) - F.log(ALLOWED)) ** 2)
                )
            ).first()[0],
        )

    (model, held_out_error), (_, baseline_error) = run_concurrently(
        clean_claims.sparkSession,
        lambda: fit_and_evaluate(
            _CODE_FACTOR,
            _STATE_FACTOR,
            _CITY_FACTOR,
            _ZIP_FACTOR,
            _CODE_FACTOR,
            _ZIP_FACTOR,
        ),
        lambda: fit_and_evaluate(_CODE_FACTOR, _UNREGULARISED_ZIP_FACTOR),
    )
    predicted_allowed = from_log(model.log_estimate(ALLOWED)).alias("predicted_allowed")
    return Evaluation(
        model.attach(claims).select(
            SOURCE_ORDER, "held_out", ALLOWED, predicted_allowed
        ),
        held_out_error,
        baseline_error,
    )
