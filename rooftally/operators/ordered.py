"""Exact window calculations over groups of any size.

A window sends all rows of a group to one task. That is the fastest plan for regular groups, but it
does not scale to one that holds a third of a large table. ``apply_to_ordered_groups`` runs the same
calculation in two ways: regular groups use plain windows, and hot groups are range-partitioned into
slices on the ordering column, so only one summary row per slice passes through a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from rooftally.functions.calendar import seconds_between
from rooftally.operators.skew import LookupTable, find_hot_keys
from rooftally.sources.scratch import materialize

# Maximum number of slices for hot groups. Beyond this limit, slices grow instead.
MAX_SLICES = 20_000


@dataclass(frozen=True)
class OrderedGroups:
    """Window calculations for groups that each fit in a single task."""

    keys: Sequence[str]
    order: str

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the row's whole group."""
        group_window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: value.over(group_window) for name, value in aggregates.items()}
        )

    def with_running_sums(self, rows: DataFrame, **weights: Column) -> DataFrame:
        """Add running sums within each group, including the current row. The ordering must have no ties."""
        running_window = Window.partitionBy(*self.keys).orderBy(self.order)
        return rows.withColumns(
            {
                name: F.sum(weight).over(running_window)
                for name, weight in weights.items()
            }
        )

    def with_sums_through_ties(self, rows: DataFrame, **weights: Column) -> DataFrame:
        """Like ``with_running_sums``, but allows any number of ties. Each row's sum includes all rows tied with it."""
        return self.with_running_sums(rows, **weights)

    def with_adjacent(
        self, rows: DataFrame, name: str, value: Column, *, ahead: bool = False
    ) -> DataFrame:
        """Add the lag of a non-null ``value``, or its lead if ``ahead`` is set. The ordering must have no ties."""
        offset_fn = lead if ahead else lag
        return rows.withColumn(
            name,
            offset_fn(value).over(Window.partitionBy(*self.keys).orderBy(self.order)),
        )


@dataclass(frozen=True)
class RangePartitionedGroups(OrderedGroups):
    """Window calculations for groups that are range-partitioned on the ordering column at ``cuts``."""

    cuts: Sequence[float]

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        totals = rows.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return LookupTable(totals, self.keys).attach(rows)

    def with_running_sums(self, rows: DataFrame, **weights: Column) -> DataFrame:
        sliced = materialize(self._sliced(rows))
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = (
            sliced.groupBy(*self._slice_keys())
            .agg(*_sum_weights(weights))
            .select(
                *self._slice_keys(),
                *(
                    F.sum(name).over(preceding_slices).alias(f"_before_{name}")
                    for name in weights
                ),
            )
        )
        sums = (
            (
                zeroifnull(f"_before_{name}") + F.sum(weight).over(self._in_slice())
            ).alias(name)
            for name, weight in weights.items()
        )
        return sliced.join(offsets, self._slice_keys()).select(*rows.columns, *sums)

    def with_sums_through_ties(self, rows: DataFrame, **weights: Column) -> DataFrame:
        # Tied rows cannot be split across slices, so pre-aggregate them into one row.
        tie_keys = [*self.keys, self.order]
        tie_totals = rows.groupBy(*tie_keys).agg(
            struct(*_sum_weights(weights)).alias("_tied")
        )
        sums = self.with_running_sums(
            tie_totals, **{name: col("_tied")[name] for name in weights}
        )
        return LookupTable(sums.drop("_tied"), tie_keys).attach(rows)

    def with_adjacent(
        self, rows: DataFrame, name: str, value: Column, *, ahead: bool = False
    ) -> DataFrame:
        offset_fn, boundary_fn = (lead, min_by) if ahead else (lag, max_by)
        sliced = materialize(self._sliced(rows))
        boundary_values = (
            sliced.groupBy(*self._slice_keys())
            .agg(boundary_fn(value, self.order).alias("_edge"))
            .select(
                *self._slice_keys(),
                offset_fn("_edge").over(self._across_slices()).alias("_beyond"),
            )
        )
        adjacent = coalesce(offset_fn(value).over(self._in_slice()), "_beyond")
        return sliced.join(boundary_values, self._slice_keys()).select(
            *rows.columns, adjacent.alias(name)
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol="_slice",
        )
        return bucketizer.transform(
            rows.withColumn("_position", _order_as_double(rows, self.order))
        ).drop("_position")

    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys()).orderBy(self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def _sum_weights(weights: Mapping[str, Column]) -> list[Column]:
    return [F.sum(weight).alias(name) for name, weight in weights.items()]


def _order_as_double(rows: DataFrame, order: str) -> Column:
    """Convert a numeric or timestamp_ntz ordering column to a double. The mapping is non-decreasing."""
    if isinstance(rows.schema[order].dataType, NumericType):
        return col(order).cast("double")
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), col(order))


def apply_to_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    *,
    sized_by: DataFrame,
) -> DataFrame:
    """Apply ``transform`` separately to regular and hot groups, and union the results.

    ``keys`` and ``order`` must be non-null, and ``order`` finite. ``sized_by`` is the source scan
    that ``rows`` were aggregated from: it bounds the size of each group and is cheap to sample.
    """
    hot_keys = find_hot_keys(sized_by, keys)
    if hot_keys is None:
        return transform(rows, OrderedGroups(keys, order))
    rows = materialize(rows)
    hot_rows = rows.filter(hot_keys.condition)
    num_slices = min(hot_keys.pieces, MAX_SLICES)
    positions = hot_rows.select(_order_as_double(rows, order).alias("position"))
    split_points = positions.approxQuantile(
        "position", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    regular_result = transform(
        rows.filter(~hot_keys.condition), OrderedGroups(keys, order)
    )
    return regular_result.unionByName(
        transform(
            hot_rows, RangePartitionedGroups(keys, order, sorted(set(split_points)))
        )
    )
