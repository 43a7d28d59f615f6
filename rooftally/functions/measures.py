"""Validity checks and aggregates for measures, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# Distinct-count sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite.

    Spark orders NaN above infinity, so two comparisons suffice and both are pushed down to the scan.
    """
    value = _to_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero."""
    value = _to_column(value)
    return (value > 0) & (value < math.inf)


def has_sales() -> Column:
    """Return whether ``median_sale_price`` and ``homes_sold`` are both finite and positive."""
    return is_positive("median_sale_price") & is_positive("homes_sold")


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(is_finite(value), _to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), _to_column(value))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return an aggregate expression for the weighted mean of rows with a non-null value and weight."""
    value = _to_column(value)
    weight = _to_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
