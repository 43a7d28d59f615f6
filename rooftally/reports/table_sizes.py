"""Row count summaries for auditing loads and refreshes of the warehouse table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, year, zeroifnull

from rooftally.functions.logic import all_not_null
from rooftally.schema import OBSERVATION_KEYS


def count_records(df: DataFrame) -> DataFrame:
    """Count rows, including duplicates, as ``number_of_records``. On Parquet this reads no columns."""
    return df.agg(count("*").alias("number_of_records"))


def count_loaded_rows_by_year(df: DataFrame, first_load: int = 1) -> DataFrame:
    """Count rows from the first ``load``, rows from later loads, and distinct observations per year."""
    observation_counts = df.groupBy(*OBSERVATION_KEYS).agg(
        count_if(col("load") <= first_load).alias("first"),
        count_if(col("load") > first_load).alias("later"),
    )
    return observation_counts.groupBy(year("period_begin").alias("year")).agg(
        F.sum("first").alias("first_run_rows"),
        F.sum("later").alias("second_run_rows"),
        F.sum(col("first") + col("later")).alias("number_of_records"),
        count_if(all_not_null(*OBSERVATION_KEYS)).alias("observations"),
    )


def summarize_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    """Return the row count (``rows``) and latest period (``newest``) for each key value."""
    return df.groupBy(key).agg(
        count("*").alias("rows"), F.max("period_begin").alias("newest")
    )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``summarize_by_key`` results side by side for every key in either, including null."""
    key = before.columns[0]
    combined = before.toDF(key, "rows_before", "newest_before").unionByName(
        after.toDF(key, "rows_after", "newest_after"), allowMissingColumns=True
    )
    return combined.groupBy(key).agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_before", "rows_after")
        ),
        *(F.max(name).alias(name) for name in ("newest_before", "newest_after")),
    )


def publication_counts(df: DataFrame) -> DataFrame:
    """Return the row count and the first and last period for each publication date."""
    return df.groupBy(to_date("last_updated").alias("published_on")).agg(
        count("*").alias("number_of_records"),
        F.min("period_begin").alias("first_period"),
        F.max("period_begin").alias("last_period"),
    )
