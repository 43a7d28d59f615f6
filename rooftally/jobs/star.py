"""Build a star schema for reporting tools from the denormalized warehouse table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    max_by,
    month,
    struct,
    unix_date,
    when,
    year,
)

from rooftally.functions.calendar import month_name
from rooftally.functions.logic import all_not_null
from rooftally.schema import MEASURE_COLUMNS, METRO_COLUMN, OBSERVATION_KEYS
from rooftally.sources.files import overwrite_parquet

REGION_ATTRIBUTES = ("city", "state", "state_code", METRO_COLUMN)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key matches zero or multiple dimension rows."""


class StarSchema(NamedTuple):
    """The persisted fact and dimension tables."""

    facts: DataFrame
    regions: DataFrame
    calendar: DataFrame


def build_region_dimension(df: DataFrame) -> DataFrame:
    """Build the region dimension, with one row per ``table_id``.

    Each attribute takes its most frequent value in the latest period where it is non-null, with ties
    broken by the smallest value. Every step is an aggregation that shuffles far less than the previous one.
    """
    monthly_counts_df = df.groupBy(
        "table_id", *REGION_ATTRIBUTES, "period_begin"
    ).count()
    label_stats_df = monthly_counts_df.groupBy("table_id", *REGION_ATTRIBUTES).agg(
        F.min("period_begin").alias("first"),
        F.max("period_begin").alias("last"),
        max_by("count", "period_begin").alias("votes"),
        F.sum("count").alias("rows"),
    )
    value_stats_df = (
        label_stats_df.unpivot(
            ["table_id", "first", "last", "votes", "rows"],
            list(REGION_ATTRIBUTES),
            "attribute",
            "value",
        )
        .groupBy("table_id", "attribute", "value", "last")
        .agg(
            F.min("first").alias("first"),
            F.sum("votes").alias("votes"),
            F.sum("rows").alias("rows"),
        )
    )
    sort_key = struct(
        (-unix_date("last")).alias("age"), (-col("votes")).alias("rarity"), "value"
    )
    attribute_aggs = (
        F.min(when((col("attribute") == name) & all_not_null("value"), sort_key))[
            "value"
        ].alias(name)
        for name in REGION_ATTRIBUTES
    )
    is_city = col("attribute") == "city"
    return value_stats_df.groupBy("table_id").agg(
        *attribute_aggs,
        count_distinct(when(is_city, col("value"))).alias("city_spellings"),
        F.min("first").alias("first_period"),
        F.max("last").alias("last_period"),
        F.sum(when(is_city, col("rows"))).alias("fact_rows"),
    )


def build_calendar_dimension(df: DataFrame) -> DataFrame:
    """Build the calendar dimension: one row per ``period_begin`` with its year, month number and month name."""
    periods_df = df.select("period_begin").distinct()
    return periods_df.withColumns(
        {
            "year": year("period_begin"),
            "month": month("period_begin"),
            "month_name": month_name("period_begin"),
        }
    )


def validate_dimension(fact_df: DataFrame, dimension_df: DataFrame, key: str) -> None:
    """Raise ``ReferentialIntegrityError`` unless every fact key matches exactly one dimension row."""
    keys_df = fact_df.select(key, lit(0).alias("rows")).union(
        dimension_df.select(key, lit(1))
    )
    violation = (
        keys_df.groupBy(key)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") != 1)
        .first()
    )
    if violation:
        raise ReferentialIntegrityError(
            f"{key} {violation[key]} has {violation.rows} rows in its dimension"
        )


def build_star_schema(df: DataFrame, output_dir: str) -> StarSchema:
    """Write ``facts``, ``regions`` and ``calendar`` under ``output_dir`` and validate referential integrity."""
    df = df.filter(all_not_null("table_id", "period_begin"))
    star = StarSchema(
        facts=overwrite_parquet(
            df.select(*OBSERVATION_KEYS, *MEASURE_COLUMNS, "last_updated"),
            f"{output_dir}/facts",
        ),
        regions=overwrite_parquet(build_region_dimension(df), f"{output_dir}/regions"),
        calendar=overwrite_parquet(
            build_calendar_dimension(df), f"{output_dir}/calendar"
        ),
    )
    validate_dimension(star.facts, star.regions, "table_id")
    validate_dimension(star.facts, star.calendar, "period_begin")
    return star
