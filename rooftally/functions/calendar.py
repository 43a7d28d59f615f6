"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    hour,
    lit,
    make_dt_interval,
    split,
    to_date,
    trunc,
    year,
)

from rooftally.functions.parsing import sql_string_literal
from rooftally.schema import DATE_COLUMNS

# Full English month names.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_name_from_number(month: Column) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    # element_at would return the last element of a constant array for a null index.
    return get(split(lit(" ".join(MONTH_NAMES)), " "), month - 1)


def month_name(date: Column | str) -> Column:
    """Return the full English name of a date's month. A lookup is cheaper than formatting each date."""
    return month_name_from_number(F.month(date))


def month_start(date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so differences count calendar months and ignore days."""
    return year(date) * 12 + F.month(date) - 1


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it via the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def local_timestamp_sql(timestamp_expr: str, time_zone: str) -> str:
    """Return SQL that converts a time-zone-aware timestamp to local time in ``time_zone``."""
    utc_expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"
    return f"convert_timezone('UTC', {sql_string_literal(time_zone)}, {utc_expr})"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including fractions, between two ``timestamp_ntz`` values."""
    return (end - start).cast("interval second").cast("decimal(20, 6)").cast("double")


def calendar_columns(year_type: str = "int") -> dict[str, Column]:
    """Return year and month name expressions for both period dates, for use with ``withColumns``.

    Staged files store years as integers, while the warehouse stores them as strings.
    """
    years = {f"{name}_in_years": year(name).cast(year_type) for name in DATE_COLUMNS}
    months = {f"{name}_in_months": month_name(name) for name in DATE_COLUMNS}
    return years | months
