"""Dashboard and analytics queries over the warehouse fact table.

A market is one city and property type. NaN and infinite values are treated as missing throughout.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.reports import (
    dashboard,
    distributions,
    indexes,
    quality,
    seasons,
    series,
)
from rooftally.sources.files import overwrite_parquet
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.tables import read_table


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_facts")


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unfiltered dashboard tiles: overall and by year, month, state, property type and city.

    Tiles are computed at query time, so they reflect a load as soon as it completes.
    """
    return dashboard.live_tiles(_read_facts(spark, data_dir))


def dashboard_kpi_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write KPIs for every combination of state, property type and year to ``<out_dir>/kpi_cube``.

    A dashboard can then serve any of those filters from one pre-aggregated row instead of a table scan.
    """
    output_path = f"{out_dir or new_scratch_path(spark, 'dashboard')}/kpi_cube"
    return overwrite_parquet(
        dashboard.kpi_cube(_read_facts(spark, data_dir)), output_path
    )


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, inventory, supply, price and the share sold above list per state and month, for line charts."""
    return dashboard.state_trend(_read_facts(spark, data_dir))


def seasonally_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonally adjusted monthly sales per state, to distinguish real declines from seasonal dips."""
    return seasons.adjusted_sales(_read_facts(spark, data_dir))


def top_cities_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten cities by sales-weighted price per state, property type and year."""
    return dashboard.most_expensive_cities(_read_facts(spark, data_dir))


def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot homes sold per state and year into one column per month, to show seasonal peaks."""
    return dashboard.seasonal_matrix(_read_facts(spark, data_dir))


def property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property type's share of a metro area's annual sales, with the prior year's share.

    A shift towards more expensive types raises an area's average price even if no home's price rises.
    """
    return dashboard.type_mix(_read_facts(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin sales per year and property type into price bands of 50,000, with an open-ended band from two million.

    The cumulative share shows how much of the market is within a given budget.
    """
    return dashboard.price_bands(_read_facts(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures per property type, to identify redundant measures."""
    return dashboard.correlations(_read_facts(spark, data_dir))


def metro_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of price per square foot by metro area and year, to show its spread."""
    return distributions.metro_percentiles(_read_facts(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sale price quantiles overall, per state, and per state and property type.

    They need a single pass and no sort, and are accurate enough for scales and thresholds.
    """
    return distributions.approximate_quantiles(_read_facts(spark, data_dir))


def city_premium_over_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's price relative to its metro area's sales-weighted median, and its rank in that area.

    Comparing within the same month and property type isolates the location premium.
    """
    return distributions.premium_over_metro(_read_facts(spark, data_dir))


def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per market. ``months_behind`` identifies markets that are no longer reported."""
    return series.latest_snapshot(_read_facts(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices between each market's first and last month, for tools that need a continuous series.

    Each filled row holds the last known price and how stale that price is.
    """
    return series.forward_fill_prices(_read_facts(spark, data_dir))


def price_change_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year price ratios for each market.

    The year-over-year ratio is unaffected by seasonality. A ratio is null if the earlier month has no price.
    """
    return series.price_changes(_read_facts(spark, data_dir))


def rolling_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's trailing twelve-month sales and prices, to smooth monthly volatility."""
    return series.rolling_year(_read_facts(spark, data_dir))


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's maximum price drawdown (peak-to-trough decline) and its recovery."""
    return series.drawdowns(_read_facts(spark, data_dir))


def above_list_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's streaks of months with sales above list price, to show how long bidding wars last."""
    return series.above_list_spells(_read_facts(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly prices more than six median absolute deviations from their market's median.

    These are usually data entry errors. Only markets with at least twelve months of prices are checked.
    """
    return series.find_price_outliers(_read_facts(spark, data_dir))


def implausible_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with impossible or contradictory values, such as a zero price or negative days on market.

    These values pass type checks, so neither cleaning nor loading rejects them.
    """
    return quality.find_implausible_rows(_read_facts(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per metro area, starting at 100.

    Each step compares only markets priced in both months, so adding an expensive city does not raise the index.
    """
    return indexes.chained_index(_read_facts(spark, data_dir))


def constant_mix_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index per state by least squares with market fixed effects.

    Unlike a chained index, it also uses prices on either side of a gap, and errors do not accumulate.
    """
    return indexes.constant_mix_index(_read_facts(spark, data_dir))
