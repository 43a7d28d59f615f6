"""Streaming upserts that maintain the latest row per observation, and totals over those rows.

Revisions can arrive arbitrarily late, so a watermark could never expire this state. It is stored in
Parquet tables partitioned by month instead of a state store, and a batch reads and rewrites only the affected months.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from rooftally.functions.calendar import month_start
from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import has_sales, weighted_mean
from rooftally.operators.versions import deduplicate_by_key
from rooftally.schema import CORE_TYPES, OBSERVATION_KEYS, to_ddl
from rooftally.sources import files
from rooftally.sources.periods import PERIOD_COLUMN, PeriodTable, collect_periods
from rooftally.streaming.running import for_each_batch

_SALE_KEYS = ("state_code", *OBSERVATION_KEYS)
_SALE_TYPES = {
    name: CORE_TYPES[name]
    for name in (*_SALE_KEYS, "last_updated", "median_sale_price", "homes_sold")
}
_TOTAL_TYPES = {
    "state_code": "string",
    "period_begin": "date",
    "observations": "bigint",
    "homes_sold": "double",
    "weighted_price": "double",
}


class LatestRowsTable:
    """A table at ``<home>/table`` with the latest row per key by ``last_updated``, breaking ties by greatest values.

    It is registered in the catalog as ``name``, and the keys must include ``period_begin``. Merged
    partitions are written to ``<home>/merged`` first and then copied to the table, so an interrupted
    overwrite loses no data: the next merge or read completes the copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        keys: Sequence[str] = OBSERVATION_KEYS,
        types: Mapping[str, str] = CORE_TYPES,
        name: str | None = None,
    ):
        self.spark = spark
        self.home = files.qualify_path(spark, home)
        self.keys = keys
        self.name = (
            name or f"latest_{hashlib.sha256(self.home.encode()).hexdigest()[:16]}"
        )
        self.table = PeriodTable(spark, f"{self.home}/table", types)
        self._merged_folder, self._copy_marker = (
            f"{self.home}/merged",
            f"{self.home}/_copy",
        )

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Upsert each micro-batch of a stream into the table."""
        self.table.register(self.name)
        return for_each_batch(
            updates, lambda rows, _: self.merge(rows), f"{self.home}/checkpoint"
        )

    def merge(self, rows: DataFrame) -> list[date]:
        """Upsert rows and return the affected months. Rows with a null key or ``last_updated`` are ignored.

        Merges are idempotent and order-independent.
        """
        self._finish_copy()
        rows = rows.filter(all_not_null(*self.keys, "last_updated")).select(
            *self.table.types
        )
        rows = rows.withColumn(PERIOD_COLUMN, month_start("period_begin"))
        months = collect_periods(rows)
        latest_df = deduplicate_by_key(
            self.table.read(months).unionByName(rows), self.keys, ["last_updated"]
        )
        files.overwrite_parquet(latest_df, self._merged_folder)
        files.write_marker(self.spark, self._copy_marker, "due")
        self._finish_copy()
        return months

    def read(self) -> DataFrame:
        """Read the table. The returned DataFrame is only valid until the next merge."""
        self._finish_copy()
        return self.table.read().drop(PERIOD_COLUMN)

    def _finish_copy(self) -> None:
        if files.read_marker(self.spark, self._copy_marker) == "due":
            schema = to_ddl({**self.table.types, PERIOD_COLUMN: "date"})
            self.table.replace(
                files.read_parquet(self.spark, self._merged_folder, schema)
            )
            self.table.register(self.name)
            files.write_marker(self.spark, self._copy_marker, "done")


@dataclass(frozen=True)
class StateMonthTotals:
    """Sales totals per state and period in ``<home>/totals``, based on each observation's latest revision."""

    spark: SparkSession
    home: str

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Update the totals on each micro-batch. Only rows with a price and sales are included."""
        sales_df = updates.filter(has_sales()).select(*_SALE_TYPES)
        return for_each_batch(sales_df, self._add_batch, f"{self.home}/checkpoint")

    def read(self) -> DataFrame:
        """Read the stored totals."""
        return self._totals.read().drop(PERIOD_COLUMN)

    @property
    def _totals(self) -> PeriodTable:
        return PeriodTable(self.spark, f"{self.home}/totals", _TOTAL_TYPES)

    def _add_batch(self, sales_df: DataFrame, _: int) -> None:
        latest_sales = LatestRowsTable(
            self.spark, f"{self.home}/sales", _SALE_KEYS, _SALE_TYPES
        )
        # Recompute the affected months: unlike applying deltas, this is idempotent and never drifts.
        affected_df = latest_sales.table.read(latest_sales.merge(sales_df))
        self._totals.replace(
            affected_df.groupBy(PERIOD_COLUMN, "state_code", "period_begin").agg(
                count("*").alias("observations"),
                F.sum("homes_sold").alias("homes_sold"),
                weighted_mean("median_sale_price", "homes_sold").alias(
                    "weighted_price"
                ),
            )
        )
