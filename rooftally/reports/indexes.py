"""Price indexes that control for markets entering or leaving the dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    exp,
    log,
    struct,
    unix_date,
    zeroifnull,
)

from rooftally.operators.fixed_effects import estimate_period_effects
from rooftally.reports.series import monthly_window, monthly_prices
from rooftally.schema import METRO_COLUMN, SERIES_KEYS

INDEX_BASE = 100


def chained_index(facts: DataFrame) -> DataFrame:
    """Compute a chained price index per metro area and month from series priced in consecutive months.

    A month's ``link`` is the geometric mean of those series' price ratios, or 1 if there are none.
    """
    previous_month_window = monthly_window(METRO_COLUMN, *SERIES_KEYS).rangeBetween(
        -1, -1
    )
    log_price = log("price")
    log_changes = monthly_prices(facts, within=[METRO_COLUMN]).withColumn(
        "move", log_price - F.max(log_price).over(previous_month_window)
    )
    links = log_changes.groupBy(col(METRO_COLUMN).alias("metro_code"), "month").agg(
        count("move").alias("matched_series"), zeroifnull(avg("move")).alias("log_link")
    )
    return links.select(
        "metro_code",
        "month",
        "matched_series",
        exp("log_link").alias("link"),
        (INDEX_BASE * exp(F.sum("log_link").over(monthly_window("metro_code")))).alias(
            "price_index"
        ),
    )


def constant_mix_index(facts: DataFrame) -> DataFrame:
    """Compute a price index per state and month by fitting log price = series effect + month effect.

    The index is 100 in the state's earliest month, and null for months not connected to it by overlapping series.
    """
    prices = monthly_prices(facts, within=["state_code"])
    panel = prices.select(
        col("state_code").alias("panel"),
        struct(*SERIES_KEYS).alias("unit"),
        unix_date("month").alias("period"),
        log("price").alias("value"),
    )
    return estimate_period_effects(panel).select(
        col("panel").alias("state_code"),
        date_from_unix_date("period").alias("month"),
        col("units").alias("series_count"),
        (INDEX_BASE * exp("effect")).alias("price_index"),
    )
