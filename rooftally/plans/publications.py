"""Queries over the full publication history: the warehouse rows and subsequent updates."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators.versions import find_duplicate_observations
from rooftally.reports import regions, revisions
from rooftally.sources.files import overwrite_parquet
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.tables import read_table


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_facts").unionByName(
        read_table(spark, data_dir, "market_updates")
    )


def repeated_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observations that would have duplicates after an append, as copy, resent, revised or conflict.

    All duplicates inflate sums. Only conflicts cannot be resolved by keeping the latest row.
    """
    return find_duplicate_observations(_published(spark, data_dir))


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each observation's price and sales to ``<out_dir>/history``.

    The ``valid_from`` and ``valid_to`` columns support point-in-time lookups.
    """
    output_path = f"{out_dir or new_scratch_path(spark, 'revisions')}/history"
    return overwrite_parquet(
        revisions.version_history(_published(spark, data_dir)), output_path
    )


def totals_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per state and period as of each publication date.

    Explains why reports run at different times show different totals for the same month.
    """
    return revisions.totals_as_published(_published(spark, data_dir))


def revision_size_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first releases, price revisions, and mean and maximum revision size by period age in months.

    A month can be treated as final once it reaches the age at which revisions become negligible.
    """
    stored = read_table(spark, data_dir, "market_facts")
    incoming = read_table(spark, data_dir, "market_updates")
    return revisions.revisions_by_age(stored, incoming)


def approx_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city counts per month and trailing year, by state and overall.

    A state's totals fall when the publisher covers fewer cities, even if no market has changed.
    """
    return regions.estimate_city_coverage(_published(spark, data_dir))


def link_region_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all of a city's historical IDs to one canonical ``region_key``.

    Grouping by this key preserves a city's history across name and ID changes.
    """
    return regions.resolve_region_identities(_published(spark, data_dir))
