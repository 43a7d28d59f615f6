"""Parquet tables partitioned by day or month, so each micro-batch accesses only the partitions it needs."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set

from rooftally.operators.skew import LookupTable
from rooftally.schema import to_ddl
from rooftally.sources import files
from rooftally.sources.catalog import publish_partitions

PERIOD_COLUMN = "period"


def collect_periods(rows: DataFrame) -> list[date]:
    """Collect the distinct ``period`` values to the driver. They are dates, so cardinality is bounded."""
    return rows.agg(collect_set(PERIOD_COLUMN)).first()[0]


@dataclass(frozen=True)
class PeriodTable:
    """A Parquet table with the columns in ``types``, partitioned by a non-null ``period`` date."""

    spark: SparkSession
    folder: str
    types: Mapping[str, str]

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing other partitions."""
        if periods is None:
            return files.read_parquet(
                self.spark, self.folder, to_ddl({**self.types, PERIOD_COLUMN: "date"})
            )
        return files.read_partitions(
            self.spark, self.folder, self.types, (PERIOD_COLUMN, "date"), periods
        )

    def lacking(self, batch: LookupTable, periods: Collection[date]) -> DataFrame:
        """Return the batch rows whose keys are not already stored in these periods. Stored keys must be unique.

        A small batch and its matching keys are both broadcast to avoid shuffling the stored rows.
        """
        stored_keys_df = self.read(periods).select(*batch.keys)
        excluded_keys_df = (
            broadcast(batch.attach(stored_keys_df, "left_semi"))
            if batch.fits_broadcast
            else stored_keys_df
        )
        return batch.table.join(excluded_keys_df, batch.keys, "left_anti")

    def append(self, rows: DataFrame) -> None:
        """Append rows to their period partitions."""
        self._arranged(rows).write.parquet(
            self.folder, mode="append", partitionBy=PERIOD_COLUMN
        )

    def replace(self, rows: DataFrame, *, keep_others: bool = True) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if ``keep_others`` is false."""
        files.overwrite_partitions(
            self._arranged(rows), self.folder, PERIOD_COLUMN, keep_others=keep_others
        )

    def register(self, name: str) -> None:
        """Publish the existing partitions as a catalog view without the ``period`` column."""
        partition_paths = files.glob(
            self.spark, f"{files.escape_glob(self.folder)}/{PERIOD_COLUMN}=*"
        )
        periods = (path.rpartition("=")[2] for path in partition_paths)
        publish_partitions(
            self.spark, name, self.folder, self.types, (PERIOD_COLUMN, "date"), periods
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by period to limit small files and split large periods across tasks."""
        return rows.select(*self.types, PERIOD_COLUMN).hint("rebalance", PERIOD_COLUMN)
