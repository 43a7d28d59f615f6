"""Data quality checks for values that cast successfully but may still be wrong."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    least,
    lit,
    log1p,
    signum,
    to_date,
    try_divide,
)

from rooftally.functions.logic import any_of, concat_matching_names
from rooftally.functions.measures import finite, is_finite, positive_or_null
from rooftally.schema import MEASURE_COLUMNS, OBSERVATION_KEYS

PRICE_COLUMNS = (
    "median_sale_price",
    "median_list_price",
    "median_ppsf",
    "median_list_ppsf",
)

# Sale and list prices that differ by more than this factor suggest a missing or extra digit.
MAX_PRICE_FACTOR = 5

# Months of supply are published to one decimal place.
SUPPLY_TOLERANCE = 0.1

# Values are binned by log(1 + abs(value)) at this many bins per unit, so a bin is about 0.1% wide.
BINS_PER_LOG_UNIT = 1000


def _rule_violations() -> dict[str, Column]:
    """Return a violation predicate per rule, which evaluates to null when required values are missing."""
    sale_price = positive_or_null("median_sale_price")
    list_price = positive_or_null("median_list_price")
    implied_supply = finite("inventory") / positive_or_null("homes_sold")
    return {
        "price_not_positive": least(*map(finite, PRICE_COLUMNS)) <= 0,
        "sale_far_from_list": (sale_price > MAX_PRICE_FACTOR * list_price)
        | (list_price > MAX_PRICE_FACTOR * sale_price),
        "negative_count": least(finite("homes_sold"), finite("inventory")) < 0,
        "negative_days": finite("median_dom") < 0,
        "share_out_of_range": ~finite("sold_above_list").between(0, 1),
        "supply_mismatch": F.abs(finite("months_of_supply") - implied_supply)
        > SUPPLY_TOLERANCE,
        "period_reversed": col("period_end") < col("period_begin"),
        "published_early": to_date("last_updated") < col("period_begin"),
    }


def find_implausible_rows(facts: DataFrame) -> DataFrame:
    """Return rows with invalid or inconsistent values, along with their ``broken_rules``.

    Missing values are not violations. Each row is validated independently, so no shuffle is needed.
    """
    violations = _rule_violations()
    invalid_rows = facts.filter(any_of(violations.values()))
    return invalid_rows.select(
        *OBSERVATION_KEYS,
        "last_updated",
        concat_matching_names(violations).alias("broken_rules")
    )


def measure_drift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the distribution drift between stored and incoming values for each measure.

    Both sides are compared up to the latest stored period, where a new extract should mostly match
    the stored data. ``distance`` is the Kolmogorov-Smirnov statistic over narrow bins: 0 for identical
    distributions, and near 1 if a column changed units or was swapped with another.
    """
    latest_period = stored.agg(F.max("period_begin")).scalar()

    def unpivot_measures(df: DataFrame, side: str) -> DataFrame:
        filtered = df.filter(col("period_begin") <= latest_period).withColumn(
            "side", lit(side)
        )
        return filtered.unpivot(
            "side", list(MEASURE_COLUMNS), "measure", "value"
        ).filter(is_finite("value"))

    value_bin = signum("value") * floor(log1p(F.abs("value")) * BINS_PER_LOG_UNIT)
    bin_counts = (
        unpivot_measures(stored, "stored")
        .unionByName(unpivot_measures(incoming, "incoming"))
        .groupBy("measure", value_bin.alias("bin"))
        .agg(
            *(
                count_if(col("side") == side).alias(side)
                for side in ("stored", "incoming")
            )
        )
    )
    measure_window = Window.partitionBy("measure")
    stored_cdf, incoming_cdf = (
        try_divide(
            F.sum(side).over(measure_window.orderBy("bin")),
            F.sum(side).over(measure_window),
        )
        for side in ("stored", "incoming")
    )
    return (
        bin_counts.withColumn("gap", F.abs(stored_cdf - incoming_cdf))
        .groupBy("measure")
        .agg(
            F.sum("stored").alias("stored_values"),
            F.sum("incoming").alias("incoming_values"),
            F.max("gap").alias("distance"),
        )
    )
