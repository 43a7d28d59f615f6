"""Streaming job that cleans raw extract rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from rooftally.functions.logic import all_not_null
from rooftally.functions.parsing import empty_as_null
from rooftally.operators.cleaning import clean_typed
from rooftally.streaming.running import for_each_batch, read_batches, write_batch

_COUNTS_SCHEMA = "state_code string, rows_seen bigint, rows_staged bigint, undated_rows bigint, newest_period date"


@dataclass(frozen=True)
class CleaningStream:
    """Appends cleaned rows to ``<home>/staged`` and tracks staged and dropped row counts."""

    spark: SparkSession
    home: str

    def follow(self, extract_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that cleans extract rows with ``clean_typed``."""
        return for_each_batch(extract_df, self._clean_batch, f"{self.home}/checkpoint")

    def counts(self) -> DataFrame:
        """Return cumulative counts of input, staged, dropped and undated staged rows, and the latest period, per state."""
        rows_seen = F.sum("rows_seen")
        rows_staged = zeroifnull(F.sum("rows_staged"))
        return (
            read_batches(self.spark, f"{self.home}/counts", _COUNTS_SCHEMA)
            .groupBy("state_code")
            .agg(
                rows_seen.alias("rows_seen"),
                rows_staged.alias("rows_staged"),
                (rows_seen - rows_staged).alias("rows_dropped"),
                zeroifnull(F.sum("undated_rows")).alias("undated_rows"),
                F.max("newest_period").alias("newest_period"),
            )
        )

    def _clean_batch(self, rows: DataFrame, batch_id: int) -> None:
        staged_df = write_batch(clean_typed(rows), f"{self.home}/staged", batch_id)
        input_counts_df = rows.groupBy(
            empty_as_null(col("state_code")).alias("state_code")
        ).agg(count("*").alias("rows_seen"))
        staged_counts_df = staged_df.groupBy("state_code").agg(
            count("*").alias("rows_staged"),
            count_if(~all_not_null("period_begin", "period_end")).alias("undated_rows"),
            F.max("period_begin").alias("newest_period"),
        )
        write_batch(
            input_counts_df.unionByName(staged_counts_df, allowMissingColumns=True),
            f"{self.home}/counts",
            batch_id,
        )
