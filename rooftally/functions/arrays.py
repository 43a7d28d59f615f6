"""Lookup helpers for short arrays, such as a file's column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit


def string_array(values: Iterable[str]) -> Column:
    """Return a string array literal."""
    return lit(list(values))


def index_of(items: Column | str, item: Column) -> Column:
    """Return the zero-based index of an item's first occurrence, or -1 if not found."""
    return array_position(items, item).cast("int") - 1


def lookup_by_name(name: Column, names: Column | str, values: Column | str) -> Column:
    """Return the element of ``values`` at the first index of ``name`` in ``names``, or null if not found."""
    return get(values, index_of(names, name))
