"""Deduplication, upserts and change detection for versioned observations.

Rows compare column by column, with nulls lowest, NaN highest and strings by code point. Ties are
broken by all remaining columns, so results are deterministic regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    lit,
    struct,
    when,
)

from rooftally.functions.logic import all_of, all_not_null
from rooftally.functions.measures import finite
from rooftally.operators.skew import find_hot_keys
from rooftally.schema import CORE_COLUMNS, MEASURE_COLUMNS, OBSERVATION_KEYS

# The measures used for change detection, keyed by alias.
TRACKED_MEASURES = {
    "price": "median_sale_price",
    "homes_sold": "homes_sold",
    "inventory": "inventory",
}

# Spark's default row threshold for the in-memory window buffer. Larger window partitions each allocate their own memory pages.
WINDOW_ROWS = 4096


def is_versioned() -> Column:
    """Return a predicate for rows whose observation keys and publication timestamp are all non-null."""
    return all_not_null(*OBSERVATION_KEYS, "last_updated")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the top row per key, sorting descending by ``order_by`` and then by the remaining columns.

    Spark applies the limit in every task before the shuffle (a partial WindowGroupLimit), so even
    a key with a billion rows shuffles only one row per task. On wide rows this takes half the time
    of a max over structs.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, sort_columns))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )


def upsert_publications(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row per observation, with the ``action`` taken: inserted, updated or kept.

    An incoming row replaces the entire stored row, and only if it was published strictly later, so
    the upsert is idempotent. Rows that fail ``is_versioned`` are dropped.
    """
    stored, incoming = (
        df.filter(is_versioned()).select(*CORE_COLUMNS) for df in (stored, incoming)
    )
    latest = deduplicate_by_key(
        _union_stored_and_incoming(stored, incoming),
        OBSERVATION_KEYS,
        ["last_updated", "is_stored"],
    )
    stored_keys = (
        stored.select(*OBSERVATION_KEYS).distinct().withColumn("was_stored", lit(True))
    )
    action = (
        when(col("is_stored"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    # Both sides are already partitioned by the join keys, so the join adds no shuffle.
    return latest.join(
        stored_keys.hint("merge"), list(OBSERVATION_KEYS), "left"
    ).select(*CORE_COLUMNS, action.alias("action"))


def diff_snapshot(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the observations that are new, changed or withdrawn in a full, typed snapshot.

    The latest rows on each side are compared on ``TRACKED_MEASURES`` using null-safe equality.
    NaN and infinity are treated as null.
    """

    def select_tracked_measures(df: DataFrame) -> DataFrame:
        measures = (
            finite(name).alias(alias) for alias, name in TRACKED_MEASURES.items()
        )
        return df.filter(all_not_null(*OBSERVATION_KEYS)).select(
            *OBSERVATION_KEYS, struct("last_updated", *measures).alias("row")
        )

    is_stored, row = col("is_stored"), col("row")
    latest = (
        _union_stored_and_incoming(
            select_tracked_measures(stored), select_tracked_measures(snapshot)
        )
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            F.max(when(is_stored, row)).alias("old"),
            F.max(when(~is_stored, row)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    is_unchanged = all_of(
        old[alias].eqNullSafe(new[alias]) for alias in TRACKED_MEASURES
    )
    change_type = (
        when(old.isNull(), "new")
        .when(new.isNull(), "withdrawn")
        .when(~is_unchanged, "changed")
    )
    diff_columns = (
        col(side)[alias].alias(f"{side}_{alias}")
        for alias in TRACKED_MEASURES
        for side in ("old", "new")
    )
    return latest.select(
        *OBSERVATION_KEYS, change_type.alias("change"), *diff_columns
    ).filter(all_not_null("change"))


def find_duplicate_observations(df: DataFrame) -> DataFrame:
    """Return observations with more than one row, classified by ``kind`` of duplicate.

    The first matching kind applies: ``conflict`` if one publication has different sets of measures,
    ``revised`` if the measures changed between publications, ``resent`` if there were several
    publications, and ``copy`` otherwise.

    Rows are shuffled once, by observation key. Only hot keys with thousands of rows are spread
    across tasks and aggregated in multiple stages.
    """
    versioned = df.filter(is_versioned())
    hot_keys = find_hot_keys(versioned, OBSERVATION_KEYS, max_rows=WINDOW_ROWS)
    if hot_keys is None:
        counts = _count_duplicates(versioned)
    else:
        regular_rows = versioned.filter(~hot_keys.condition)
        hot_key_rows = versioned.filter(hot_keys.condition)
        counts = _count_duplicates(regular_rows).unionByName(
            _count_hot_key_duplicates(hot_key_rows)
        )
    # More variants than publications means that at least one publication has conflicting values.
    kind = (
        when(col("variants") > col("publications"), "conflict")
        .when(col("value_sets") > 1, "revised")
        .when(col("publications") > 1, "resent")
        .otherwise("copy")
    )
    return counts.withColumn("kind", kind).drop("variants")


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Count the rows, publications, value sets and variants of each duplicated observation.

    A variant is a distinct (publication, value set) pair. The last row's dense rank equals the
    distinct count and, unlike distinct aggregates, ranks with different orderings share one shuffle.
    Non-duplicate rows and the measure columns are dropped after the first sort.
    """
    observation_window = Window.partitionBy(*OBSERVATION_KEYS)
    ranked = df.select(
        *OBSERVATION_KEYS,
        "last_updated",
        dense_rank()
        .over(observation_window.orderBy(*MEASURE_COLUMNS))
        .alias("value_set"),
        count("*").over(observation_window).alias("row_count"),
    )
    variant_window = observation_window.orderBy("last_updated", "value_set")
    running_counts = ranked.filter(col("row_count") > 1).select(
        *OBSERVATION_KEYS,
        "row_count",
        F.row_number().over(variant_window).alias("place"),
        dense_rank().over(variant_window).cast("bigint").alias("variants"),
        dense_rank()
        .over(observation_window.orderBy("last_updated"))
        .cast("bigint")
        .alias("publications"),
        F.max("value_set").over(variant_window).cast("bigint").alias("value_sets"),
    )
    return running_counts.filter(col("place") == col("row_count")).drop("place")


def _count_hot_key_duplicates(df: DataFrame) -> DataFrame:
    """Compute the same counts as ``_count_duplicates``, spreading each key across tasks at the cost of three shuffles."""
    values = struct(*MEASURE_COLUMNS).alias("values")
    variants = df.groupBy(*OBSERVATION_KEYS, "last_updated", values).count()
    counts = variants.groupBy(*OBSERVATION_KEYS).agg(
        F.sum("count").alias("row_count"),
        count_distinct("last_updated").alias("publications"),
        count_distinct("values").alias("value_sets"),
        count("*").alias("variants"),
    )
    return counts.filter(col("row_count") > 1)
