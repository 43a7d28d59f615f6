"""Time series metrics for each market. A market, or series, is one city and property type.

Rows are first deduplicated by series and month, with partial aggregation before the shuffle. Downstream
windows therefore process at most one row per calendar month, regardless of a series' input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    median,
    row_number,
    sequence,
    struct,
    when,
)

from rooftally.functions.calendar import month_index, month_start
from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import has_sales, is_finite, is_positive
from rooftally.operators.versions import deduplicate_by_key
from rooftally.schema import OBSERVATION_KEYS, SERIES_KEYS


def monthly_values(
    facts: DataFrame,
    is_valid: Column,
    *value_columns: Column | str,
    within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid row's values per series and ``month``, breaking ties by highest values."""
    keys = [*within, *SERIES_KEYS]
    valid_rows = facts.filter(all_not_null(*keys, "period_begin") & is_valid)
    monthly_rows = valid_rows.select(
        *keys,
        month_start("period_begin").alias("month"),
        "last_updated",
        *value_columns,
    )
    return deduplicate_by_key(monthly_rows, [*keys, "month"], ["last_updated"]).drop(
        "last_updated"
    )


def monthly_prices(facts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the sale ``price`` per series and ``month``, using ``within`` as additional grouping keys."""
    price = col("median_sale_price")
    return monthly_values(
        facts, is_positive(price), price.alias("price"), within=within
    )


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window whose range frames are measured in calendar months, so gaps never widen them."""
    return Window.partitionBy(*keys).orderBy(month_index("month"))


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """Return each series' latest row and its lag in months behind the latest period overall."""
    valid_rows = facts.filter(all_not_null(*OBSERVATION_KEYS))
    latest_month_index = valid_rows.agg(month_index(F.max("period_begin"))).scalar()
    latest_rows = deduplicate_by_key(
        valid_rows, SERIES_KEYS, ["period_begin", "last_updated"]
    )
    return latest_rows.withColumn(
        "months_behind", latest_month_index - month_index("period_begin")
    )


def forward_fill_prices(facts: DataFrame) -> DataFrame:
    """Return monthly prices with missing months forward-filled from the last known price."""
    months_to_next = lead(month_index("month")).over(
        monthly_window(*SERIES_KEYS)
    ) - month_index("month")
    prices = monthly_prices(facts).withColumn(
        "gap", coalesce(months_to_next - 1, lit(0))
    )
    return prices.withColumn("months_stale", explode(sequence(lit(0), "gap"))).select(
        *SERIES_KEYS,
        add_months("month", "months_stale").alias("month"),
        "price",
        "months_stale",
        when(col("months_stale") > 0, col("gap")).otherwise(0).alias("gap_length"),
    )


def price_changes(facts: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year price ratios using exact calendar month offsets."""

    def price_ratio(lag_months: int) -> Column:
        return col("price") / F.max("price").over(
            monthly_window(*SERIES_KEYS).rangeBetween(-lag_months, -lag_months)
        )

    return monthly_prices(facts).withColumns(
        {"month_ratio": price_ratio(1), "year_ratio": price_ratio(12)}
    )


def rolling_year(facts: DataFrame) -> DataFrame:
    """Compute rolling sales and price metrics over each month and the preceding 11 calendar months."""
    window_12m = monthly_window(*SERIES_KEYS).rangeBetween(-11, 0)
    price = col("median_sale_price")
    homes_sold = col("homes_sold")
    return monthly_values(facts, has_sales(), price, homes_sold).select(
        *SERIES_KEYS,
        "month",
        count("*").over(window_12m).cast("int").alias("months_present"),
        F.sum(homes_sold).over(window_12m).alias("homes_sold_12m"),
        (
            F.sum(price * homes_sold).over(window_12m)
            / F.sum(homes_sold).over(window_12m)
        ).alias("weighted_price_12m"),
        F.min(price).over(window_12m).alias("low_price_12m"),
        F.max(price).over(window_12m).alias("high_price_12m"),
    )


def drawdowns(facts: DataFrame) -> DataFrame:
    """Find each series' maximum drawdown and the month in which it recovered to the prior peak.

    A series that never declines has a ``trough_ratio`` of 1 and nulls for the other metrics.
    """
    peaks = monthly_prices(facts).withColumn(
        "peak", F.max(struct("price", "month")).over(monthly_window(*SERIES_KEYS))
    )
    ratio = col("price") / col("peak.price")
    drawdown = when(ratio < 1, struct(ratio.alias("ratio"), "month", "peak"))
    troughs = peaks.withColumn(
        "trough", F.min(drawdown).over(Window.partitionBy(*SERIES_KEYS))
    )
    has_recovered = (col("month") > col("trough.month")) & (
        col("price") >= col("trough.peak.price")
    )
    return troughs.groupBy(
        *SERIES_KEYS,
        col("trough.peak.month").alias("peak_month"),
        col("trough.peak.price").alias("peak_price"),
        col("trough.month").alias("trough_month"),
        coalesce("trough.ratio", lit(1.0)).alias("trough_ratio"),
    ).agg(F.min(when(has_recovered, col("month"))).alias("recovery_month"))


def above_list_spells(facts: DataFrame) -> DataFrame:
    """Find each series' streaks of consecutive months with an average sale-to-list ratio above 1."""
    is_valid = is_finite("avg_sale_to_list")
    latest_month = (
        facts.filter(all_not_null(*OBSERVATION_KEYS) & is_valid)
        .agg(month_start(F.max("period_begin")))
        .scalar()
    )
    above_list = monthly_values(facts, is_valid, "avg_sale_to_list").filter(
        col("avg_sale_to_list") > 1
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index("month") - row_number().over(monthly_window(*SERIES_KEYS))
    streaks = above_list.withColumn("spell", streak_id).groupBy(*SERIES_KEYS, "spell")
    return (
        streaks.agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("spell_months"),
            F.max("avg_sale_to_list").alias("peak_ratio"),
        )
        .drop("spell")
        .withColumn("ongoing", col("last_month") == latest_month)
    )


def find_price_outliers(
    facts: DataFrame, min_months: int = 12, mad_threshold: float = 6
) -> DataFrame:
    """Find monthly prices more than ``mad_threshold`` median absolute deviations from the series median."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    deviation = col("price") - col("series_median")
    mad = col("series_mad")
    return (
        monthly_prices(facts)
        .withColumns(
            {
                "months": count("*").over(series_window),
                "series_median": median("price").over(series_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn("series_mad", median(F.abs(deviation)).over(series_window))
        .filter((mad > 0) & (F.abs(deviation) > mad_threshold * mad))
        .withColumn("score", deviation / mad)
        .drop("months")
    )
