"""Percentiles, medians and ranks of prices within groups that may be heavily skewed in size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    when,
    year,
)

from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import has_sales, is_positive
from rooftally.operators.ordered import OrderedGroups, apply_to_ordered_groups
from rooftally.operators.versions import deduplicate_by_key
from rooftally.schema import METRO_COLUMN, OBSERVATION_KEYS

BOX_PLOT_PERCENTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}
SUMMARY_PERCENTILES = {"p05": 0.05, "p50": 0.50, "p95": 0.95, "p99": 0.99}


def _interpolated_percentile(fraction: float) -> Column:
    """Return a percentile aggregate over distinct values and their cumulative row counts (``through``)."""
    position = (col("row_count") - 1) * fraction
    lower, upper = (
        F.min(when(col("through") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def metro_percentiles(facts: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of price per square foot by metro area and year.

    Spark's ``percentile`` collects a group's values in a single task's memory. Cumulative counts over
    distinct values give the same result and can be distributed across any number of tasks.
    """
    keys = ["metro_code", "year"]
    values = facts.filter(
        all_not_null(METRO_COLUMN, "period_begin") & is_positive("median_ppsf")
    ).select(
        col(METRO_COLUMN).alias("metro_code"),
        year("period_begin").alias("year"),
        col("median_ppsf").alias("value"),
    )

    def compute_percentiles(
        value_counts: DataFrame, groups: OrderedGroups
    ) -> DataFrame:
        with_totals = groups.with_aggregates(value_counts, row_count=F.sum("count"))
        cumulative_counts = groups.with_running_sums(with_totals, through=col("count"))
        aggregates = (
            _interpolated_percentile(fraction).alias(name)
            for name, fraction in BOX_PLOT_PERCENTILES.items()
        )
        return cumulative_counts.groupBy(*keys, "row_count").agg(*aggregates)

    return apply_to_ordered_groups(
        values.groupBy(*keys, "value").count(),
        keys,
        "value",
        compute_percentiles,
        sized_by=values,
    )


def approximate_quantiles(facts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate sale price quantiles overall, per state, and per state and property type.

    Each quantile is an observed price with a rank error of at most the group size divided by ``accuracy``.
    """
    quantiles = percentile_approx(
        "median_sale_price", list(SUMMARY_PERCENTILES.values()), accuracy
    )
    aggregated = (
        facts.filter(
            all_not_null("state_code", "property_type")
            & is_positive("median_sale_price")
        )
        .rollup("state_code", "property_type")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = {
        name: col("quantiles")[i] for i, name in enumerate(SUMMARY_PERCENTILES)
    }
    return aggregated.withColumns(quantile_columns).drop("quantiles")


def premium_over_metro(facts: DataFrame) -> DataFrame:
    """Compute each city's price premium and rank within its metro area, property type and period.

    ``metro_price`` is the sales-weighted median: the lowest price at which cumulative sales
    reach at least half of the group's total.
    """
    keys = ["metro_code", "property_type_id", "period_begin"]
    sales = facts.filter(
        all_not_null(METRO_COLUMN, *OBSERVATION_KEYS) & has_sales()
    ).selectExpr(
        f"{METRO_COLUMN} AS metro_code",
        *OBSERVATION_KEYS,
        "last_updated",
        "median_sale_price AS price",
        "homes_sold",
    )

    def compare_to_metro(cities: DataFrame, groups: OrderedGroups) -> DataFrame:
        cities = groups.with_sums_through_ties(
            cities, sold_through=col("homes_sold"), peers_through=lit(1)
        )
        cities = groups.with_aggregates(
            cities, sold=F.max("sold_through"), peers=count("*")
        )
        weighted_median = F.min(
            when(2 * col("sold_through") >= col("sold"), col("price"))
        )
        return groups.with_aggregates(cities, metro_price=weighted_median).select(
            "metro_code",
            *OBSERVATION_KEYS,
            "price",
            "metro_price",
            (col("price") / col("metro_price")).alias("premium"),
            (col("peers") - col("peers_through") + 1).alias("price_rank"),
            "peers",
        )

    latest_sales = deduplicate_by_key(
        sales, ["metro_code", *OBSERVATION_KEYS], ["last_updated"]
    ).drop("last_updated")
    return apply_to_ordered_groups(
        latest_sales, keys, "price", compare_to_metro, sized_by=sales
    )
