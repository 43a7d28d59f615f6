"""Clean an extract: select the 24 core columns, drop incomplete rows, strip commas from cities, add calendar columns.

Which rows are kept depends on how values are parsed, so the cleaning mode is always explicit:

``text``
    Every value is a string. Only null and empty values drop a row.
``inferred``
    Types are inferred from the data. NaN also drops a row, but only in an entirely numeric measure;
    one non-numeric value makes it a string column, where NaN is an ordinary string.
``typed``
    Types come from the warehouse schema. NaN or a malformed number always drops its row. This needs
    a single pass, and each row is validated independently.

In every mode, a malformed date becomes null and its row is kept. Rows whose city consists only of
commas are also kept.
"""

from collections.abc import Iterable, Mapping
from itertools import compress
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, lit, replace, struct

from rooftally.functions.calendar import calendar_columns
from rooftally.functions.logic import all_of, any_of, filled, concat_matching_names
from rooftally.functions.parsing import (
    EXTRACT_TYPE_PATTERNS,
    as_text,
    matches_pattern,
    is_decimal,
    is_nan_text,
    parse_column,
)
from rooftally.schema import (
    CORE_COLUMNS,
    CORE_TYPES,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    MEASURE_COLUMNS,
)

CleaningMode = Literal["text", "inferred", "typed"]

NUMERIC_COLUMNS = tuple(
    name for name in CORE_COLUMNS if name in INTEGER_COLUMNS + MEASURE_COLUMNS
)


class MissingColumnsError(ValueError):
    """Raised when an extract is missing core columns. The message lists all of them."""


def _core_text_columns(extract: DataFrame) -> list[Column]:
    source_names = {name.lower(): name for name in extract.columns}
    missing = [name for name in CORE_COLUMNS if name not in source_names]
    if missing:
        raise MissingColumnsError(
            f"the extract lacks these columns: {', '.join(missing)}"
        )
    return [as_text(source_names[name]).alias(name) for name in CORE_COLUMNS]


def select_core_text(extract: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Select the core columns as strings, matched case-insensitively, plus any columns in ``also`` that exist."""
    return extract.select(
        *_core_text_columns(extract),
        *(name for name in also if name in extract.columns),
    )


def parse_core_columns(names: Iterable[str]) -> dict[str, Column]:
    """Build ``withColumns`` expressions that parse core columns to their warehouse types, or null on failure."""
    return {name: parse_column(name, CORE_TYPES[name]) for name in names}


def select_core_typed(extract: DataFrame) -> DataFrame:
    """Select the core columns in their warehouse types. Unparseable values become null; no rows are dropped."""
    return select_core_text(extract).withColumns(parse_core_columns(CORE_COLUMNS))


def holds_number(name: str) -> Column:
    """Check whether a core string column holds a valid number of its warehouse type, excluding NaN."""
    return (
        is_decimal(name)
        if name in MEASURE_COLUMNS
        else parse_column(name, CORE_TYPES[name]).isNotNull()
    )


def is_valid_typed_row() -> Column:
    """Check whether a row of core string columns is valid in ``typed`` mode. Never returns null."""
    return filled(*CORE_COLUMNS) & all_of(map(holds_number, NUMERIC_COLUMNS))


def remove_commas(name: str) -> Column:
    """Remove all commas from a string column."""
    return replace(name, lit(","), lit(""))


def _finalize_columns(
    valid_df: DataFrame, conversions: Mapping[str, Column]
) -> DataFrame:
    return valid_df.withColumns(
        {**conversions, "city": remove_commas("city")}
    ).withColumns(calendar_columns())


def clean_as_text(extract: DataFrame) -> DataFrame:
    """Clean an extract in ``text`` mode. Only the two period dates change type."""
    return _finalize_columns(
        select_core_text(extract).filter(filled(*CORE_COLUMNS)),
        parse_core_columns(DATE_COLUMNS),
    )


def all_numeric_aggregates() -> dict[str, Column]:
    """Build one aggregate per measure that checks whether all its string values are numeric, NaN or empty."""
    return {
        name: bool_and(matches_pattern(name, f"{EXTRACT_TYPE_PATTERNS['double']}|"))
        for name in MEASURE_COLUMNS
    }


def clean_inferred(
    extract: DataFrame, numeric_measures: Iterable[str] | None = None
) -> DataFrame:
    """Clean an extract in ``inferred`` mode. If ``numeric_measures`` is omitted, an extra scan infers it.

    The result always has the warehouse types, so a malformed value cannot cause schema drift in
    the stage from one month to the next. The malformed value itself becomes null.
    """
    text_df = select_core_text(extract)
    if numeric_measures is None:
        numeric_measures = compress(
            MEASURE_COLUMNS, text_df.agg(*all_numeric_aggregates().values()).first()
        )
    has_nan = any_of(map(is_nan_text, numeric_measures))
    return _finalize_columns(
        text_df.filter(filled(*CORE_COLUMNS) & ~has_nan),
        parse_core_columns(CORE_COLUMNS),
    )


def clean_typed(extract: DataFrame) -> DataFrame:
    """Clean an extract in ``typed`` mode. Also supports streaming DataFrames."""
    valid_df = select_core_text(extract).filter(is_valid_typed_row())
    numeric_casts = {
        name: col(name).try_cast(CORE_TYPES[name]) for name in NUMERIC_COLUMNS
    }
    return _finalize_columns(
        valid_df, numeric_casts | parse_core_columns([*DATE_COLUMNS, "last_updated"])
    )


CLEANING_MODES = {
    "text": clean_as_text,
    "inferred": clean_inferred,
    "typed": clean_typed,
}


def get_rejected_rows(extract: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_typed`` drops, with ``missing_columns`` and ``malformed_columns`` added."""
    is_missing = {name: ~filled(name) for name in CORE_COLUMNS}
    is_missing |= {
        name: is_missing[name] | is_nan_text(name) for name in MEASURE_COLUMNS
    }
    is_malformed = {
        name: ~is_missing[name] & ~holds_number(name) for name in NUMERIC_COLUMNS
    }
    rejected_df = extract.select(
        struct("*").alias("raw"), *_core_text_columns(extract)
    ).filter(~is_valid_typed_row())
    reasons = concat_matching_names(is_missing).alias(
        "missing_columns"
    ), concat_matching_names(is_malformed).alias("malformed_columns")
    return rejected_df.select("raw.*", *reasons)
