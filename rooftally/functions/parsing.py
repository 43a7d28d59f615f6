"""Parse typed values from string columns.

Spark's casts are more lenient than the data formats allow: ``2024`` is accepted as a date, ``1d`` and
``Infinity`` as numbers, and a timestamp is silently truncated to a date. Each value is therefore
validated against a regex before casting. Invalid values become null, with or without ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
TRAILING_TIME_PATTERN = r"[ T]\d\d?:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"

# Formats accepted when loading a staged file into the warehouse.
STAGE_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": f"{DECIMAL_PATTERN}|NaN",
    "date": DATE_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}

# Formats accepted when cleaning an extract. These also allow padded numbers and dates followed by a time.
EXTRACT_TYPE_PATTERNS = {
    "int": f" *+{INTEGER_PATTERN} *+",
    "bigint": f" *+{INTEGER_PATTERN} *+",
    "double": f" *+(?:{DECIMAL_PATTERN}|NaN) *+",
    "date": f"{DATE_PATTERN}(?:{TRAILING_TIME_PATTERN})?",
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Format text as a SQL string literal. Dollar signs are also escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _match_sql(name: str, pattern: str) -> str:
    return rf"{quoted(name)} RLIKE r'^(?:{pattern})\z'"


def matches_pattern(name: str, pattern: str) -> Column:
    """Return whether a string column fully matches a regex pattern, or null for null input."""
    return expr(_match_sql(name, pattern))


def parse_column(
    name: str, data_type: str, patterns: Mapping[str, str] = EXTRACT_TYPE_PATTERNS
) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return col(quoted(name))
    text = f"substr({quoted(name)}, 1, 10)" if data_type == "date" else quoted(name)
    return expr(
        f"CASE WHEN {_match_sql(name, patterns[data_type])} THEN try_cast({text} AS {data_type}) END"
    )


def as_text(name: str) -> Column:
    """Cast a column of any type to string."""
    return expr(f"CAST({quoted(name)} AS string)")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, since delimited files do not distinguish the two."""
    return when(text != "", text)


def is_decimal(name: str) -> Column:
    """Return whether a string column is a decimal number, ignoring surrounding spaces. NaN does not match."""
    return matches_pattern(name, f" *+{DECIMAL_PATTERN} *+")


def is_nan_text(name: str) -> Column:
    """Return whether a string column equals ``NaN`` after trimming spaces, or false for null input."""
    return expr(f"trim({quoted(name)}) <=> 'NaN'")
