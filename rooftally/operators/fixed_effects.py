"""Exact, non-iterative least squares for the fixed effects model ``value = unit effect + period effect``.

Demeaning each unit removes the unit effects. This leaves one normal equation per period, whose
coefficients are sums over the units. Those sums are aggregated in parallel, so the final linear
system has one row per period in the panel, regardless of the number of units.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from rooftally.shipping import runs_in_tasks

_TERMS_SCHEMA = (
    "panel string, period int, other int, weight double, residual double, units bigint"
)
_EFFECTS_SCHEMA = "panel string, period int, units bigint, effect double"


def estimate_period_effects(panel: DataFrame) -> DataFrame:
    """Return the ``units`` count and the ``effect`` relative to the first period, per ``panel`` and ``period``.

    The input has ``panel``, ``unit``, ``period`` and ``value``, with one row per unit and period.
    The effect is null for periods that are not connected to the first through shared units.
    """
    units = panel.groupBy("panel", "unit").agg(
        collect_list(struct("period", "value")).alias("points")
    )
    unit_series = units.select(
        "panel",
        col("points.period").alias("periods"),
        col("points.value").alias("levels"),
    )
    equations = (
        unit_series.mapInPandas(_equation_terms, _TERMS_SCHEMA)
        .groupBy("panel", "period", "other")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "residual", "units")))
    )
    return equations.groupBy("panel").applyInPandas(_solve_effects, _EFFECTS_SCHEMA)


@runs_in_tasks
def _equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for the normal equations. Diagonal entries also store the right-hand side."""
    for batch in batches:
        for panel, units in batch.groupby("panel"):
            lengths = units["periods"].map(len).to_numpy()
            unit_idx = np.repeat(np.arange(len(units)), lengths)
            periods, period_idx = np.unique(
                np.concatenate(units["periods"].tolist()), return_inverse=True
            )
            values = np.concatenate(units["levels"].tolist())
            demeaned = values - (np.bincount(unit_idx, values) / lengths)[unit_idx]

            observed = np.zeros((len(units), len(periods)))
            observed[unit_idx, period_idx] = 1
            counts = np.bincount(period_idx)
            matrix = np.diag(counts) - (observed / lengths[:, None]).T @ observed
            row, column = np.nonzero((matrix != 0) | np.eye(len(periods), dtype=bool))
            yield pd.DataFrame(
                {
                    "panel": panel,
                    "period": periods[row],
                    "other": periods[column],
                    "weight": matrix[row, column],
                    "residual": np.where(
                        row == column, np.bincount(period_idx, demeaned)[row], 0.0
                    ),
                    "units": np.where(row == column, counts[row], 0),
                }
            )


@runs_in_tasks
def _solve_effects(terms: pd.DataFrame) -> pd.DataFrame:
    diagonal = terms[terms["period"] == terms["other"]].sort_values("period")
    periods = diagonal["period"].to_numpy()
    matrix = np.zeros((len(periods), len(periods)))
    matrix[
        np.searchsorted(periods, terms["period"]),
        np.searchsorted(periods, terms["other"]),
    ] = terms["weight"]

    connected = frontier = periods == periods[0]
    while frontier.any():
        frontier = matrix[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    free_idx = np.flatnonzero(connected)[1:]
    effect = np.where(connected, 0.0, np.nan)
    effect[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], diagonal["residual"].to_numpy()[free_idx]
    )
    return diagonal[["panel", "period", "units"]].assign(effect=effect)
