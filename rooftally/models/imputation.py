"""Impute missing measures instead of dropping their rows.

A measure's expected value is its global mean plus a series effect and a metro-month effect. The
residuals are correlated within a row: a month with a high list price tends to have a high sale
price too. Their covariance is estimated from the most complete rows and used to predict a row's
missing residuals from its observed ones.

Each row has a ``gap_<measure>`` column: the value (zero if missing) minus the current expected
value. This is the residual for an observed measure and the negated expected value for a missing
one; the ``known`` bitmask marks the observed measures. Fitting needs only keys and gap columns, and
only incomplete rows are joined with the fitted model.
"""

import operator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    expm1,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from rooftally.functions.logic import bit_mask, concat_matching_names, all_not_null
from rooftally.functions.measures import finite
from rooftally.operators.skew import LookupTable
from rooftally.schema import (
    MEASURE_COLUMNS,
    METRO_COLUMN,
    OBSERVATION_KEYS,
    SERIES_KEYS,
)
from rooftally.sources.scratch import materialize, materialize_with_metrics

# Modelled untransformed. All other measures vary multiplicatively and are modelled as log(1 + value).
SHARE_MEASURES = ("sold_above_list",)

# Zero is valid for these; in other log-transformed measures it is an error and is excluded from fitting.
ZERO_ALLOWED_MEASURES = ("homes_sold", "inventory", "months_of_supply", "median_dom")

# Added to the diagonal of the residual correlation matrix to stabilise the fit for nearly collinear measures.
RIDGE_PENALTY = 0.02

# A sum of squared residuals below this is treated as floating-point noise in a constant measure.
ZERO_VARIANCE_TOLERANCE = 1e-12

_GAP_COLUMNS = tuple(f"gap_{name}" for name in MEASURE_COLUMNS)
_ALL_OBSERVED_MASK = 2 ** len(MEASURE_COLUMNS) - 1


@dataclass(frozen=True)
class Level:
    """A grouping level whose group effect (mean residual) is added to its rows' expected values."""

    keys: tuple[str, ...]
    shrinkage: float
    """Pseudo-count of zero-residual rows that shrinks the group mean towards zero."""

    whole_rows_only: bool = False
    """Use only complete rows, so small effects share one sample across measures and their noise cancels out."""

    def totals_with(self, fine: "Level", df: DataFrame) -> dict["Level", LookupTable]:
        """Compute each measure's residual sum and count per group, for this level and a finer one.

        The finer level uses the residuals that remain after subtracting this level's effect. That
        step is linear, so both levels are computed in a single pass.
        """
        sums = (
            f"sum({indicator} * {gap}) AS sum_{gap}"
            for gap, indicator in self._counts().items()
        )
        counts = (
            f"sum({indicator}) AS count_{gap}"
            for gap, indicator in self._counts().items()
        )
        subtotals = materialize(
            df.groupBy(*fine.keys).agg(*map(expr, [*sums, *counts]))
        )
        agg_columns = subtotals.drop(*fine.keys).columns
        coarse_totals = LookupTable(
            subtotals.groupBy(*self.keys).agg(
                *(expr(f"sum({name}) AS {name}") for name in agg_columns)
            ),
            self.keys,
        )

        def adjusted_sum_sql(gap: str) -> str:
            coarse_effect = f"(part.count_{gap} * sum_{gap} - part.sum_{gap}) / (count_{gap} - 1 + {self.shrinkage}D)"
            return f"part.sum_{gap} - {coarse_effect} AS sum_{gap}"

        joined_df = coarse_totals.attach(
            subtotals.select(*fine.keys, struct(*agg_columns).alias("part"))
        )
        fine_totals = joined_df.selectExpr(
            *fine.keys,
            *map(adjusted_sum_sql, _GAP_COLUMNS),
            *(f"part.count_{gap}" for gap in _GAP_COLUMNS),
        )
        return {self: coarse_totals, fine: LookupTable(fine_totals, fine.keys)}

    def take_out(
        self, df: DataFrame, totals: LookupTable, sized_by: DataFrame
    ) -> DataFrame:
        """Subtract the group's leave-one-out mean residual from each row's gap columns.

        Including a row in its own group mean would absorb part of its observed residuals, making
        them less predictive of the missing ones.
        """
        adjusted_gaps = {}
        for gap, indicator in self._counts().items():
            mean = f"(sum_{gap} - {indicator} * {gap}) / (count_{gap} - {indicator} + {self.shrinkage}D)"
            adjusted_gaps[gap] = expr(f"{gap} - zeroifnull({mean})")
        return (
            totals.attach(df, "left", sized_by=sized_by)
            .withColumns(adjusted_gaps)
            .selectExpr(*df.columns)
        )

    def _counts(self) -> dict[str, str]:
        """Map each gap column to a SQL indicator: 1 if the row contributes to its group's totals, else 0."""
        return {
            gap: (
                f"double(known = {_ALL_OBSERVED_MASK})"
                if self.whole_rows_only
                else f"double(getbit(known, {bit}))"
            )
            for bit, gap in enumerate(_GAP_COLUMNS)
        }


# Each coarse level is the fallback where its fine level has little or no data. Both must use the same rows.
LEVELS = {
    Level(("property_type_id",), shrinkage=0.1): Level(SERIES_KEYS, shrinkage=0.1),
    Level(("period_begin",), 3.0, whole_rows_only=True): Level(
        (METRO_COLUMN, "period_begin"), 10.0, whole_rows_only=True
    ),
}


@dataclass(frozen=True)
class _ImputationModel:
    totals: dict[Level, LookupTable]
    weights: DataFrame
    """The ``weights`` matrix mapping gap columns to estimates for each ``known`` bitmask; at most 1,024 rows."""


def impute_measures(typed_df: DataFrame) -> DataFrame:
    """Impute null, NaN and infinite measures and list them in ``imputed_columns``, keeping every row.

    Observed values are unchanged. A measure that is missing from every row stays null.
    """
    finite_df = typed_df.withColumns({name: finite(name) for name in MEASURE_COLUMNS})
    df, means = materialize_with_metrics(
        finite_df, **{name: avg(_to_model_scale(name)) for name in MEASURE_COLUMNS}
    )
    gaps = {
        f"gap_{name}": zeroifnull(_to_model_scale(name)) - (means[name] or 0.0)
        for name in MEASURE_COLUMNS
    }
    centred_df = df.withColumns(
        {
            **gaps,
            "known": bit_mask(
                _to_model_scale(name).isNotNull() for name in MEASURE_COLUMNS
            ),
        }
    )
    estimated_df = _with_estimates(
        centred_df.filter(~all_not_null(*MEASURE_COLUMNS)), _fit(centred_df)
    )

    estimates = {
        name: col("estimates")[i]
        for i, name in enumerate(MEASURE_COLUMNS)
        if means[name] is not None
    }
    imputed_exprs = {
        name: coalesce(name, _from_model_scale(name, estimate))
        for name, estimate in estimates.items()
    }
    imputed_exprs["imputed_columns"] = concat_matching_names(
        {name: isnull(name) for name in estimates}
    )
    complete_df = df.filter(all_not_null(*MEASURE_COLUMNS)).withColumn(
        "imputed_columns", lit("")
    )
    return complete_df.unionByName(
        estimated_df.withColumns(imputed_exprs).select(*complete_df.columns)
    )


def _to_model_scale(name: str) -> Column:
    """Transform a measure to the model's scale, returning null if it is missing or out of range."""
    if name in SHARE_MEASURES:
        return expr(f"if({name} BETWEEN 0 AND 1, {name}, NULL)")
    return expr(
        f"if({name} {'>=' if name in ZERO_ALLOWED_MEASURES else '>'} 0, log1p({name}), NULL)"
    )


def _from_model_scale(name: str, estimate: Column) -> Column:
    return greatest(
        least(estimate, lit(1.0)) if name in SHARE_MEASURES else expm1(estimate),
        lit(0.0),
    )


def _fit(centred_df: DataFrame) -> _ImputationModel:
    residuals = centred_df.select(
        *OBSERVATION_KEYS, METRO_COLUMN, "known", *_GAP_COLUMNS
    )
    totals = {}
    for coarse, fine in LEVELS.items():
        totals |= coarse.totals_with(fine, residuals)
        for level in coarse, fine:
            residuals = level.take_out(residuals, totals[level], sized_by=centred_df)
        if fine.keys == SERIES_KEYS:
            # This join shuffles on large inputs; materialize it so the two later passes don't recompute it.
            residuals = materialize(residuals)
    return _ImputationModel(totals, _fit_weights(residuals))


def _decode_observed_mask(mask: int) -> np.ndarray:
    return np.array([bool(mask >> bit & 1) for bit in range(len(MEASURE_COLUMNS))])


def _fit_weights(residuals: DataFrame) -> DataFrame:
    pairs = list(combinations_with_replacement(range(len(MEASURE_COLUMNS)), 2))
    products = array(
        *(expr(f"sum({_GAP_COLUMNS[i]} * {_GAP_COLUMNS[j]})") for i, j in pairs)
    )
    products_by_mask = dict(residuals.groupBy("known").agg(products).collect())
    covariance = np.zeros((len(MEASURE_COLUMNS), len(MEASURE_COLUMNS)))
    if products_by_mask:
        most_complete_mask = max(sorted(products_by_mask), key=int.bit_count)
        for (i, j), product in zip(
            pairs, products_by_mask[most_complete_mask], strict=True
        ):
            covariance[i, j] = covariance[j, i] = product
        covariance *= np.outer(
            _decode_observed_mask(most_complete_mask),
            _decode_observed_mask(most_complete_mask),
        )
    weights = [
        {
            "known": mask,
            "weights": _solve_weights(covariance, _decode_observed_mask(mask)),
        }
        for mask in products_by_mask
    ]
    schema = pa.schema(
        {"known": pa.int32(), "weights": pa.list_(pa.list_(pa.float64()))}
    )
    return residuals.sparkSession.createDataFrame(pa.Table.from_pylist(weights, schema))


def _solve_weights(
    covariance: np.ndarray, is_observed: np.ndarray
) -> list[list[float]]:
    """Solve for weights that estimate a missing measure as its expected value plus a ridge fit on observed residuals."""
    is_predictor = is_observed & (np.diag(covariance) > ZERO_VARIANCE_TOLERANCE)
    predictor_cov = covariance[np.ix_(is_predictor, is_predictor)]
    weights = -np.eye(len(MEASURE_COLUMNS))
    weights[:, is_predictor] = np.linalg.solve(
        predictor_cov + RIDGE_PENALTY * np.diag(np.diag(predictor_cov)),
        covariance[is_predictor],
    ).T
    return weights.tolist()


def _with_estimates(incomplete_df: DataFrame, model: _ImputationModel) -> DataFrame:
    """Add an ``estimates`` array with one element per measure, valid only for the missing measures."""
    df = incomplete_df
    for level, totals in model.totals.items():
        df = level.take_out(df, totals, sized_by=incomplete_df)

    def estimate(weights: Column) -> Column:
        return aggregate(
            zip_with(weights, "gaps", operator.mul), lit(0.0), operator.add
        )

    with_weights_df = df.withColumn("gaps", array(*_GAP_COLUMNS)).join(
        broadcast(model.weights), "known", "left"
    )
    return with_weights_df.withColumn("estimates", transform("weights", estimate))
