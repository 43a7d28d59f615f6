"""Queries that read a table as a stream, process all available data, and return the stored result.

When rerun with the same ``out_dir``, each resumes from its checkpoint and processes only new files.
Results do not depend on micro-batch boundaries, and rows are never dropped for arriving late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rooftally.jobs.load import catch_up, get_latest_file_statuses, load
from rooftally.jobs.upkeep import compact
from rooftally.sources.payload_stage import PayloadStage
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.tables import read_table, stream_table
from rooftally.sources.warehouse import WarehouseTable
from rooftally.streaming.cleaning import CleaningStream
from rooftally.streaming.feeds import NotificationFeed, filter_put_notifications
from rooftally.streaming.latest import LatestRowsTable, StateMonthTotals
from rooftally.streaming.monitors import NotificationMonitor, RevisionAlerts
from rooftally.streaming.running import run_available_now

PARQUET_FILE_PATTERN = r"(?i).*\.parquet$"
LOADS_BEFORE_COMPACTION = 3


def _build_payload_stage(spark: SparkSession, data_dir: str) -> PayloadStage:
    return PayloadStage(
        read_table(spark, data_dir, "stage_records"),
        read_table(spark, data_dir, "stage_objects"),
    )


def _run_feed_to_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> NotificationFeed:
    out_dir = out_dir or new_scratch_path(spark, "notice-feed")
    feed = NotificationFeed(
        _build_payload_stage(spark, data_dir),
        WarehouseTable(spark, f"{out_dir}/table").register(),
        f"{out_dir}/feed",
    )
    run_available_now(feed.follow(stream_table(spark, data_dir, "stage_notices")))
    return feed


def auto_ingest_notified_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each staged file into ``<out_dir>/table`` exactly once, when its Put notification arrives.

    Notifications avoid listing a large bucket, but they can be late, duplicated, or refer to deleted
    files. Returns one row per notified file with its status: loaded, skipped or missing.
    """
    return _run_feed_to_completion(spark, data_dir, out_dir).history()


def catch_up_missed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Run the feed, backfill the files it missed into the same table, and report which loader attempted each file.

    Notifications can be lost, and the feed ignores uppercase extensions. ``pattern`` is a regular
    expression for the full object key, by default matching the ``.parquet`` suffix case-insensitively.
    """
    feed = _run_feed_to_completion(spark, data_dir, out_dir)
    catch_up(feed.stage, feed.table, pattern or PARQUET_FILE_PATTERN)
    attempted_files = get_latest_file_statuses(feed.table).filter(
        col("status") != "missing"
    )
    return attempted_files.select("object_key", "tried_by", "status", "rows_loaded")


def compact_feed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the notified files in several batches, compact them into a single load, and return the table.

    A feed produces many small files, which slow down every query. Compaction preserves the record
    of loaded files, so loading the same files again adds no rows.
    """
    table = WarehouseTable(
        spark, f"{out_dir or new_scratch_path(spark, 'compact')}/table"
    ).create()
    stage = _build_payload_stage(spark, data_dir)
    notified_keys = (
        filter_put_notifications(read_table(spark, data_dir, "stage_notices"))
        .select("object_key")
        .distinct()
    )
    hash_bucket = pmod(xxhash64("object_key"), lit(LOADS_BEFORE_COMPACTION))
    for batch_index in range(LOADS_BEFORE_COMPACTION):
        load(
            stage,
            table,
            keys=notified_keys.filter(hash_bucket == batch_index),
            tried_by="feed",
        )
    compact(table)
    load(stage, table, keys=notified_keys, tried_by="feed")
    return table.read()


def stream_clean_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean extract rows as they arrive and append them to ``<out_dir>/staged``.

    Loading can then start before the extract is complete. Returns cumulative counts of input,
    staged and dropped rows per state.
    """
    cleaning_stream = CleaningStream(
        spark, out_dir or new_scratch_path(spark, "cleaning-stream")
    )
    run_available_now(
        cleaning_stream.follow(stream_table(spark, data_dir, "market_extract"))
    )
    return cleaning_stream.counts()


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each observation's latest row into ``<out_dir>/table`` as publications arrive, and return the table.

    Rows are ordered by publication time, so late-arriving data never overwrites a newer value.
    """
    table = LatestRowsTable(spark, out_dir or new_scratch_path(spark, "latest"))
    run_available_now(table.follow(stream_table(spark, data_dir, "market_updates")))
    return table.read()


def stream_state_month_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain sales and price aggregates per state and period in ``<out_dir>/totals``, and return them.

    A running sum would double-count revisions, so only the latest row per observation is included.
    """
    totals = StateMonthTotals(spark, out_dir or new_scratch_path(spark, "totals"))
    run_available_now(totals.follow(stream_table(spark, data_dir, "market_updates")))
    return totals.read()


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an alert to ``<out_dir>/alerts`` when a publication changes a stored sale price by more than 10%.

    Such a revision is either an error or a restatement of reported figures. Returns all alerts.
    """
    alerts = RevisionAlerts(spark, out_dir or new_scratch_path(spark, "alerts"))
    run_available_now(
        alerts.follow(
            stream_table(spark, data_dir, "market_updates"),
            read_table(spark, data_dir, "market_facts"),
        )
    )
    return alerts.read()


def stream_notice_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report event counts, delivery counts and latency of bucket notifications by event-time hour and event name.

    Distinguishes an idle feed from one whose notifications are delayed or repeatedly redelivered.
    """
    monitor = NotificationMonitor(
        spark, out_dir or new_scratch_path(spark, "notice-monitor")
    )
    run_available_now(monitor.follow(stream_table(spark, data_dir, "stage_notices")))
    return monitor.read()
