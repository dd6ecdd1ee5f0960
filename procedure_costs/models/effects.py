"""Multiplicative price model over factors such as procedure and location.

Each log amount is fitted as a sum of effects by backfitting: each factor in turn is set to the
mean residual of the others. Claims are pre-aggregated once into cells, one per combination of
factor values. Each step scans the cells with map-side aggregation and stores its result in a
separate DataFrame, so the fit scales to any number of codes or locations.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import HotKeys, balanced_join
from procedure_costs.distributed.scratch import materialize

# exp(x) neither overflows nor underflows to zero while abs(x) is within this limit.
_LOG_LIMIT = 700.0


@dataclass(frozen=True)
class Factor:
    """A categorical factor with one effect per level, a distinct combination of values in `columns`.

    Effects are shrunk toward zero by `prior_claims` pseudo-observations with zero effect, so that
    levels with few claims mostly fall back on the coarser factors.
    """

    name: str
    columns: tuple[str, ...]
    prior_claims: float = 0.0

    def effect(self, amount_col: str) -> Column:
        """Return the row's effect on the log amount, or 0 for an unseen level. Requires `EffectsModel.attach`."""
        return F.coalesce(F.col(f"{self.name}_effect")[amount_col], F.lit(0.0))

    def claims(self) -> Column:
        """Return the claim count for the row's level, or null if it is unseen. Requires `EffectsModel.attach`."""
        return F.col(f"{self.name}_effect")["claims"]


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model with a log-scale intercept per amount and an effects table per factor."""

    base: dict[str, float]
    tables: dict[Factor, DataFrame]

    def attach(
        self,
        df: DataFrame,
        get_hot_keys: Callable[[Sequence[str]], HotKeys] | None = None,
    ) -> DataFrame:
        """Left-join every factor's effects to `df`.

        The joins do not change key skew, so hot keys are detected on the input unless `get_hot_keys` supplies them.
        """
        get_hot_keys = get_hot_keys or partial(HotKeys.of, df)
        for factor, table in self.tables.items():
            df = balanced_join(
                df,
                table,
                factor.columns,
                "left",
                hot_keys=partial(get_hot_keys, factor.columns),
            )
        return df

    def log_estimate(self, amount_col: str) -> Column:
        """Return the predicted log amount. Requires `attach`."""
        return sum(
            (factor.effect(amount_col) for factor in self.tables),
            F.lit(self.base[amount_col]),
        )


def from_log(log_amount: Column) -> Column:
    """Exponentiate `log_amount`, clamping it first to keep the result finite and positive."""
    return F.exp(F.greatest(F.least(log_amount, F.lit(_LOG_LIMIT)), F.lit(-_LOG_LIMIT)))


def filter_positive_claims(claims: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Return the claims whose `amount_cols` are all finite and positive."""
    return claims.filter(
        reduce(
            and_,
            (
                (F.col(amount_col) > 0) & (F.col(amount_col) < math.inf)
                for amount_col in amount_cols
            ),
        )
    )


def aggregate_log_amounts(
    claims: DataFrame, amount_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Group by `group_cols` and compute the row count (`claims`) and the sum of each log amount."""
    log_sums = (
        F.sum(F.log(amount_col)).alias(amount_col) for amount_col in amount_cols
    )
    return materialize(
        claims.groupBy(*group_cols).agg(F.count("*").alias("claims"), *log_sums)
    )


def compute_log_means(cells: DataFrame, amount_cols: Sequence[str]) -> dict[str, float]:
    """Return the mean of each log amount over all claims, or 0 if there are no claims."""
    means = cells.agg(
        *(F.sum(amount_col) / F.sum("claims") for amount_col in amount_cols)
    ).first()
    return {amount_col: mean or 0.0 for amount_col, mean in zip(amount_cols, means)}


def fit_effects(
    cells: DataFrame, intercepts: dict[str, float], factors: Sequence[Factor]
) -> EffectsModel:
    """Fit `factors` in order, refitting a factor each time it is repeated."""
    tables = {}
    get_hot_keys = cache(partial(HotKeys.of, cells))
    for factor in factors:
        tables.pop(factor, None)
        partial_model = EffectsModel(intercepts, tables)
        tables[factor] = materialize(
            _fit_factor(
                partial_model.attach(cells, get_hot_keys), factor, partial_model
            )
        )
    return EffectsModel(intercepts, tables)


def _fit_factor(
    cells: DataFrame, factor: Factor, partial_model: EffectsModel
) -> DataFrame:
    def estimate_effect(amount_col: str) -> Column:
        residual_sum = F.sum(
            F.col(amount_col) - F.col("claims") * partial_model.log_estimate(amount_col)
        )
        return (residual_sum / (F.sum("claims") + factor.prior_claims)).alias(
            amount_col
        )

    effects = F.struct(
        F.sum("claims").alias("claims"), *map(estimate_effect, partial_model.base)
    )
    return cells.groupBy(*factor.columns).agg(effects.alias(f"{factor.name}_effect"))
