"""Streaming monitors for large price revisions and for late or duplicate notifications.

They accept arbitrarily late data, so a state store would grow without bound. State is stored in
tables partitioned by period instead, and a micro-batch reads only the partitions for its own periods.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from rooftally.functions.calendar import hour_start, month_start, seconds_between
from rooftally.functions.measures import is_positive
from rooftally.operators.skew import LookupTable
from rooftally.operators.versions import deduplicate_by_key, is_versioned
from rooftally.schema import CORE_TYPES, OBSERVATION_KEYS, to_ddl
from rooftally.sources.files import is_complete
from rooftally.sources.periods import PERIOD_COLUMN, PeriodTable, collect_periods
from rooftally.sources.scratch import materialize
from rooftally.streaming.running import for_each_batch, read_batches, write_batch

_OBSERVATION_TYPES = {name: CORE_TYPES[name] for name in OBSERVATION_KEYS}
_STORED_TYPES = _OBSERVATION_TYPES | {
    "stored_at": "timestamp_ntz",
    "stored_price": "double",
}
_ALERT_KEY_TYPES = _OBSERVATION_TYPES | {
    "last_updated": "timestamp_ntz",
    "new_price": "double",
}
_ALERT_TYPES = _ALERT_KEY_TYPES | {"stored_price": "double", "price_ratio": "double"}

_HOUR_TYPES = {"hour_start": "timestamp_ntz", "event_name": "string"}
_EVENT_TYPES = _HOUR_TYPES | {"notice_id": "bigint"}
_COUNT_TYPES = {
    "deliveries": "bigint",
    "event_count": "bigint",
    "late_deliveries": "bigint",
}
_METRIC_TYPES = _HOUR_TYPES | _COUNT_TYPES | {"max_delay_seconds": "double"}


def _select_prices(rows: DataFrame, time_alias: str, price_alias: str) -> DataFrame:
    valid_df = rows.filter(is_versioned() & is_positive("median_sale_price"))
    prices_df = valid_df.selectExpr(
        *OBSERVATION_KEYS,
        f"last_updated AS {time_alias}",
        f"median_sale_price AS {price_alias}",
    )
    return prices_df.withColumn(PERIOD_COLUMN, month_start("period_begin"))


@dataclass(frozen=True)
class RevisionAlerts:
    """Appends to ``<home>/alerts`` when a later revision changes a price by more than ``1 / one_in`` of its value."""

    spark: SparkSession
    home: str
    one_in: int = 10

    def follow(self, updates: DataFrame, facts: DataFrame) -> DataStreamWriter:
        """Compare a stream of updates with each observation's latest valid price in the static ``facts``.

        These baseline prices are stored by month on the first run, and ``facts`` is not read again.
        Observations without a baseline never trigger an alert, and duplicate updates trigger only one.
        """
        baseline_table = PeriodTable(
            self.spark, f"{self.home}/stored_prices", _STORED_TYPES
        )
        if not is_complete(self.spark, baseline_table.folder):
            latest_df = deduplicate_by_key(
                _select_prices(facts, "stored_at", "stored_price"),
                OBSERVATION_KEYS,
                ["stored_at"],
            )
            baseline_table.replace(latest_df, keep_others=False)

        def check_batch(prices_df: DataFrame, _: int) -> None:
            batch = LookupTable(prices_df.distinct(), OBSERVATION_KEYS)
            months = collect_periods(batch.table)
            baseline_df = baseline_table.read(months).drop(PERIOD_COLUMN)
            # Broadcast a small batch. A large one may have skewed keys, so use the baseline as the lookup side.
            joined_df = (
                batch.attach(baseline_df)
                if batch.fits_broadcast
                else LookupTable(baseline_df, OBSERVATION_KEYS).attach(batch.table)
            )
            alerts = LookupTable(self._large_moves(joined_df), list(_ALERT_KEY_TYPES))
            # Append only alerts that are not stored yet, which also recovers a partially written batch.
            if alerts.row_count:
                self._alerts.append(self._alerts.lacking(alerts, months))

        return for_each_batch(
            _select_prices(updates, "last_updated", "new_price"),
            check_batch,
            f"{self.home}/checkpoint",
        )

    def read(self) -> DataFrame:
        """Read all stored alerts."""
        return self._alerts.read().drop(PERIOD_COLUMN)

    @property
    def _alerts(self) -> PeriodTable:
        return PeriodTable(self.spark, f"{self.home}/alerts", _ALERT_TYPES)

    def _large_moves(self, joined_df: DataFrame) -> DataFrame:
        new_price = col("new_price")
        stored_price = col("stored_price")
        return (
            joined_df.filter(col("last_updated") > col("stored_at"))
            .filter(self.one_in * F.abs(new_price - stored_price) > stored_price)
            .withColumn("price_ratio", new_price / stored_price)
        )


@dataclass(frozen=True)
class NotificationMonitor:
    """Stores delivery metrics per event-time hour and event name under ``home``."""

    spark: SparkSession
    home: str
    late_after_seconds: int = 3600

    def follow(self, notifications_df: DataFrame) -> DataStreamWriter:
        """Aggregate a notification stream. Each micro-batch writes its metric deltas and previously unseen events."""
        return for_each_batch(
            notifications_df, self._count_batch, f"{self.home}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return total deliveries, distinct events, late deliveries and the maximum delay per hour and event name."""
        return _aggregate_hourly_metrics(
            read_batches(self.spark, f"{self.home}/figures", to_ddl(_METRIC_TYPES))
        )

    def _count_batch(self, notifications_df: DataFrame, batch_id: int) -> None:
        delay = seconds_between(col("event_time"), col("received_at"))
        event_metrics_df = notifications_df.groupBy(
            hour_start("event_time").alias("hour_start"), "event_name", "notice_id"
        ).agg(
            count("*").alias("deliveries"),
            lit(0).alias("event_count"),
            count_if(delay > self.late_after_seconds).alias("late_deliveries"),
            F.max(delay).alias("max_delay_seconds"),
        )
        events = LookupTable(
            event_metrics_df.withColumn(PERIOD_COLUMN, col("hour_start").cast("date")),
            list(_EVENT_TYPES),
        )
        seen_events = PeriodTable(self.spark, f"{self.home}/events", _EVENT_TYPES)
        new_events_df = materialize(
            seen_events.lacking(events, collect_periods(events.table))
        )
        new_counts_df = new_events_df.select(*_HOUR_TYPES, lit(1).alias("event_count"))
        # Write the metrics first: once stored, a retry leaves them unchanged regardless of which events it sees as new.
        deltas_df = _aggregate_hourly_metrics(
            events.table.unionByName(new_counts_df, allowMissingColumns=True)
        )
        write_batch(deltas_df, f"{self.home}/figures", batch_id)
        seen_events.append(new_events_df)


def _aggregate_hourly_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy(*_HOUR_TYPES).agg(
        *(F.sum(name).alias(name) for name in _COUNT_TYPES),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
