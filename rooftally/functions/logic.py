"""Combine per-column conditions into a single expression."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, when

from rooftally.functions.parsing import quoted


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def filled(*names: str) -> Column:
    """Return true if all the string columns are non-null and non-empty, and false otherwise."""
    return expr(
        " AND ".join(
            f"{quoted(name)} IS NOT NULL AND {quoted(name)} <> ''" for name in names
        )
    )


def bit_mask(conditions: Iterable[Column]) -> Column:
    """Pack up to 63 conditions into an integer bitmask, with the first in the least significant bit."""
    return sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
