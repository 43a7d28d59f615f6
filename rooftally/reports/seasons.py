"""Seasonal adjustment of monthly sales, so that any two months can be compared."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, when

from rooftally.functions.calendar import month_start
from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import is_positive
from rooftally.reports.series import monthly_window


def adjusted_sales(facts: DataFrame) -> DataFrame:
    """Compute homes sold, ``trend``, ``seasonal_factor`` and ``adjusted_sales`` per state and month.

    Uses the classical ratio-to-moving-average method. The trend is a centred 12-month moving average
    and requires all 13 months in its window. A calendar month's factor is its mean sales-to-trend
    ratio, normalized so that a state's 12 factors average 1; if any is missing, all of that state's
    factors are null. Window functions run over the monthly totals, not the input rows.
    """
    totals = (
        facts.filter(
            all_not_null("state_code", "period_begin") & is_positive("homes_sold")
        )
        .groupBy("state_code", month_start("period_begin").alias("month"))
        .agg(F.sum("homes_sold").alias("homes_sold"))
    )
    # Adding the two window sums gives the first and last months half the weight of the others.
    window_13m, window_11m = (
        monthly_window("state_code").rangeBetween(-months, months) for months in (6, 5)
    )
    sales_sum = F.sum("homes_sold")
    trend = when(
        count("*").over(window_13m) == 13,
        (sales_sum.over(window_13m) + sales_sum.over(window_11m)) / 24,
    )

    state_window = Window.partitionBy("state_code")
    calendar_month_window = Window.partitionBy("state_code", month("month"))
    ratios = totals.withColumn("trend", trend).withColumns(
        {
            "ratio": avg(col("homes_sold") / col("trend")).over(calendar_month_window),
            "is_first": col("month") == F.min("month").over(calendar_month_window),
        }
    )
    deduplicated_ratio = when(col("is_first"), col("ratio"))
    factor = when(
        count(deduplicated_ratio).over(state_window) == 12,
        col("ratio") / avg(deduplicated_ratio).over(state_window),
    )
    with_factors = ratios.select(
        *totals.columns, "trend", factor.alias("seasonal_factor")
    )
    return with_factors.withColumn(
        "adjusted_sales", col("homes_sold") / col("seasonal_factor")
    )
