"""Revision analysis for published values. The input is the full publication history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from rooftally.functions.calendar import month_index
from rooftally.functions.measures import finite, is_finite, is_positive
from rooftally.operators.ordered import OrderedGroups, apply_to_ordered_groups
from rooftally.operators.versions import deduplicate_by_key, is_versioned
from rooftally.schema import OBSERVATION_KEYS


def version_history(published: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each observation's price and sales, with validity intervals.

    A new version starts whenever either value differs from the previous publication.
    """
    tracked_values = struct(
        *(finite(name).alias(name) for name in ("median_sale_price", "homes_sold"))
    )
    valid_rows = published.filter(is_versioned()).select(
        *OBSERVATION_KEYS,
        col("last_updated").alias("valid_from"),
        tracked_values.alias("values"),
    )

    def build_versions(releases: DataFrame, groups: OrderedGroups) -> DataFrame:
        with_previous = groups.with_adjacent(releases, "previous", col("values"))
        changes = with_previous.filter(~col("values").eqNullSafe(col("previous"))).drop(
            "previous"
        )
        intervals = groups.with_adjacent(
            changes, "valid_to", col("valid_from"), ahead=True
        )
        return groups.with_running_sums(intervals, version=lit(1)).select(
            *OBSERVATION_KEYS,
            col("version").cast("int"),
            "values.*",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )

    releases = deduplicate_by_key(
        valid_rows, [*OBSERVATION_KEYS, "valid_from"], ["values"]
    )
    return apply_to_ordered_groups(
        releases, OBSERVATION_KEYS, "valid_from", build_versions, sized_by=valid_rows
    )


def totals_as_published(published: DataFrame) -> DataFrame:
    """Compute homes sold per state and period as of each publication date.

    Each value is valid from its publication date until the observation's next one. Values with the same
    validity interval are pre-aggregated, so only their sums are exploded across the dates they cover.
    """
    valid_rows = published.filter(is_versioned() & is_finite("homes_sold")).select(
        *OBSERVATION_KEYS,
        to_date("last_updated").alias("since"),
        "last_updated",
        "homes_sold",
        "state_code",
    )
    # The collected array has one entry per distinct publication date.
    publication_dates = (
        valid_rows.select("since").distinct().agg(collect_list("since")).scalar()
    )
    intervals = (
        deduplicate_by_key(valid_rows, [*OBSERVATION_KEYS, "since"], ["last_updated"])
        .withColumn(
            "until",
            lead("since").over(Window.partitionBy(*OBSERVATION_KEYS).orderBy("since")),
        )
        .groupBy("state_code", "period_begin", "since", "until")
        .agg(count("*").alias("observations"), F.sum("homes_sold").alias("homes_sold"))
    )
    as_of_dates = F.filter(
        "days",
        lambda day: (day >= col("since"))
        & (col("until").isNull() | (day < col("until"))),
    )
    return (
        intervals.withColumn("days", publication_dates)
        .withColumn("as_of", explode(as_of_dates))
        .groupBy("as_of", "state_code", "period_begin")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("homes_sold").alias("homes_sold"),
        )
    )


def revisions_by_age(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Summarize the frequency and size of incoming price revisions by period age in months.

    A release is an observation at one ``last_updated``. Stored releases only supply previous prices.
    """

    def select_valid_prices(df: DataFrame, is_incoming: bool) -> DataFrame:
        valid_rows = df.filter(is_versioned() & is_positive("median_sale_price"))
        return valid_rows.select(
            *OBSERVATION_KEYS,
            "last_updated",
            "median_sale_price",
            lit(is_incoming).alias("incoming"),
        )

    def with_previous_price(releases: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.with_adjacent(releases, "previous", col("price"))

    combined = select_valid_prices(stored, False).unionByName(
        select_valid_prices(incoming, True)
    )
    releases = combined.groupBy(*OBSERVATION_KEYS, "last_updated").agg(
        F.max("median_sale_price").alias("price"), bool_or("incoming").alias("incoming")
    )
    price = col("price")
    previous_price = col("previous")
    relative_change = when(
        price != previous_price, F.abs(price - previous_price) / previous_price
    )
    return (
        apply_to_ordered_groups(
            releases,
            OBSERVATION_KEYS,
            "last_updated",
            with_previous_price,
            sized_by=combined,
        )
        .filter("incoming")
        .groupBy(
            (month_index("last_updated") - month_index("period_begin")).alias(
                "age_months"
            )
        )
        .agg(
            count("*").alias("releases"),
            count_if(previous_price.isNull()).alias("first_releases"),
            count(relative_change).alias("revisions"),
            avg(relative_change).alias("mean_change"),
            F.max(relative_change).alias("max_change"),
        )
    )
