"""Test that streams produce the same result regardless of batching, restarts and replays."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import expr

from rooftally.plans.sql import load_duckdb_sql
from rooftally.schema import CORE_TYPES
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.payload_stage import PayloadStage
from rooftally.sources.periods import PeriodTable
from rooftally.sources.tables import read_table, stream_table
from rooftally.sources.warehouse import WarehouseTable
from rooftally.streaming import cleaning, feeds, latest, monitors
from rooftally.streaming.running import run_available_now, for_each_batch
from tests.made_up import (
    EXTRACT_TYPES,
    PUBLISHED_AT,
    make_extract_row,
    make_fact,
    write_parquet,
)
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def crashing(monkeypatch):
    """Return a stream runner that fails each batch once, after processing but before the commit, then retries it."""
    attempts = Counter()

    def fail_first_attempt(df, handler, checkpoint):
        def flaky_handler(batch_df, batch_id):
            handler(batch_df, batch_id)
            attempts[batch_id] += 1
            if attempts[batch_id] == 1:
                raise OSError("stopped before the checkpoint was written")

        return for_each_batch(df, flaky_handler, checkpoint)

    def run_with_restart(stream):
        with pytest.raises(
            StreamingQueryException, match="stopped before the checkpoint"
        ):
            run_available_now(stream)
        run_available_now(stream)

    for module in (cleaning, feeds, latest, monitors):
        monkeypatch.setattr(module, "for_each_batch", fail_first_attempt)
    return run_with_restart


@pytest.fixture
def arrivals(spark, awkward_tables, tmp_path):
    """Return a generator function that writes a table in two halves and yields a streaming DataFrame after each."""

    def stream_in_halves(name):
        arrow_table = parquet.read_table(f"{awkward_tables}/{name}.parquet")
        input_dir = tmp_path / "inbox"
        (input_dir / f"{name}.parquet").mkdir(parents=True)
        for i, half in enumerate(
            (arrow_table[len(arrow_table) // 2 :], arrow_table[: len(arrow_table) // 2])
        ):
            parquet.write_table(half, input_dir / f"{name}.parquet" / f"{i}.parquet")
            yield stream_table(spark, str(input_dir), name)

    return stream_in_halves


def test_folder_feed_loads_each_file_once(spark, tmp_path, crashing):
    folder = tmp_path / "stage"
    stage = FolderStage(spark, str(folder))
    table = WarehouseTable(spark, str(tmp_path / "table"), types=CORE_TYPES)
    write_parquet(folder / "a.parquet", [make_fact(table_id=1)] * 2)
    write_parquet(
        folder / "bad.parquet",
        [{"period_end": datetime(2024, 1, 31)}],
        {"period_end": "timestamp_ntz"},
    )
    (folder / "note.txt").write_text("not data")
    crashing(feeds.watch_folder(stage, table, str(tmp_path / "checkpoint")))
    write_parquet(
        folder / "later/b c.parquet", [{"TABLE_ID": "2"}], {"TABLE_ID": "string"}
    )
    crashing(feeds.watch_folder(stage, table, str(tmp_path / "checkpoint")))
    run_available_now(
        feeds.watch_folder(stage, table, str(tmp_path / "fresh checkpoint"))
    )

    assert sorted(row.table_id for row in table.read().collect()) == [1, 1, 2]
    reasons = {
        row.reason for row in table.history().filter("status = 'skipped'").collect()
    }
    assert reasons == {"row 1: '2024-01-31 00:00:00' in period_end is no date"}


def test_feed_loads_stage_in_multiple_batches(spark, tmp_path):
    stage = FolderStage(spark, str(tmp_path / "stage"))
    table = WarehouseTable(spark, str(tmp_path / "table"))
    for i in range(3):
        write_parquet(tmp_path / f"stage/{i}.parquet", [make_fact(table_id=i)])
    run_available_now(
        feeds.watch_folder(
            stage, table, str(tmp_path / "checkpoint"), files_per_batch=2
        )
    )
    assert sorted(row.table_id for row in table.read().collect()) == [0, 1, 2]


def test_notification_feed(spark, awkward_tables, tmp_path, arrivals, crashing):
    stage = PayloadStage(
        *(
            read_table(spark, awkward_tables, name)
            for name in ("stage_records", "stage_objects")
        )
    )
    feed = feeds.NotificationFeed(
        stage, WarehouseTable(spark, str(tmp_path / "table")), str(tmp_path / "feed")
    )
    for notifications_df in arrivals("stage_notices"):
        crashing(feed.follow(notifications_df))
    assert_matches_sql(
        feed.history(), load_duckdb_sql("auto_ingest_notified_files"), awkward_tables
    )
    assert feed.table.read().count() == sum(
        row.rows_loaded for row in feed.history().collect()
    )


def test_cleaning_stream(spark, awkward_tables, tmp_path, arrivals, crashing):
    stream = cleaning.CleaningStream(spark, str(tmp_path))
    for extract_df in arrivals("market_extract"):
        crashing(stream.follow(extract_df))
    assert_matches_sql(
        stream.counts(), load_duckdb_sql("stream_clean_extract"), awkward_tables
    )
    staged_df = spark.read.parquet(str(tmp_path / "staged")).select(*CORE_TYPES)
    assert_matches_sql(
        staged_df, load_duckdb_sql("shared/clean_extract"), awkward_tables
    )


def test_notification_monitor(spark, awkward_tables, tmp_path, arrivals, crashing):
    monitor = monitors.NotificationMonitor(spark, str(tmp_path))
    for notifications_df in arrivals("stage_notices"):
        crashing(monitor.follow(notifications_df))
    assert_matches_sql(
        monitor.read(), load_duckdb_sql("stream_notice_windows"), awkward_tables
    )


def test_alerts_are_not_duplicated_after_restart(
    spark, awkward_tables, tmp_path, arrivals, crashing
):
    alerts = monitors.RevisionAlerts(spark, str(tmp_path))
    facts_df = read_table(spark, awkward_tables, "market_facts")
    for updates_df in arrivals("market_updates"):
        crashing(alerts.follow(updates_df, facts_df))
    replayed_updates = parquet.read_table(f"{awkward_tables}/market_updates.parquet")
    parquet.write_table(
        replayed_updates, tmp_path / "inbox/market_updates.parquet/resent.parquet"
    )
    crashing(alerts.follow(updates_df, facts_df))
    assert not alerts.read().isEmpty()
    assert_matches_sql(
        alerts.read(), load_duckdb_sql("stream_revision_alerts"), awkward_tables
    )


def inject_partial_write_failure(monkeypatch, method_name):
    """Patch a ``PeriodTable`` write method so its next call writes only the first row in sort order, then fails."""
    original_method = getattr(PeriodTable, method_name)

    def write_one_row_and_fail(table, df):
        original_method(table, df.orderBy(*table.types).limit(1))
        monkeypatch.setattr(PeriodTable, method_name, original_method)
        raise OSError("stopped half way")

    monkeypatch.setattr(PeriodTable, method_name, write_one_row_and_fail)


def test_batch_without_commit_marker_is_reprocessed(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox/market_extract.parquet", [make_extract_row()], EXTRACT_TYPES
    )
    write_parquet(tmp_path / "staged/batch=0/left-behind.parquet", [make_fact()])
    stream = cleaning.CleaningStream(spark, str(tmp_path))
    run_available_now(
        stream.follow(stream_table(spark, str(tmp_path / "inbox"), "market_extract"))
    )
    assert spark.read.parquet(str(tmp_path / "staged")).count() == 1


def test_retry_completes_partially_written_alerts(spark, frame, monkeypatch, tmp_path):
    updates = [
        make_fact(
            median_sale_price=price, last_updated=PUBLISHED_AT + timedelta(days=1)
        )
        for price in (5e5, 1e6)
    ]
    write_parquet(tmp_path / "inbox/market_updates.parquet", updates)
    alerts = monitors.RevisionAlerts(spark, str(tmp_path))
    stream = alerts.follow(
        stream_table(spark, str(tmp_path / "inbox"), "market_updates"),
        frame([make_fact()]),
    )
    inject_partial_write_failure(monkeypatch, "append")
    with pytest.raises(StreamingQueryException, match="half way"):
        run_available_now(stream)
    run_available_now(stream)
    assert sorted(row.price_ratio for row in alerts.read().collect()) == [2.0, 4.0]


def test_notifications_are_counted_once_after_partial_write(
    spark, awkward_tables, monkeypatch, tmp_path, arrivals
):
    monitor = monitors.NotificationMonitor(spark, str(tmp_path))
    for notifications_df in arrivals("stage_notices"):
        inject_partial_write_failure(monkeypatch, "append")
        with pytest.raises(StreamingQueryException, match="half way"):
            run_available_now(monitor.follow(notifications_df))
        run_available_now(monitor.follow(notifications_df))
    assert_matches_sql(
        monitor.read(), load_duckdb_sql("stream_notice_windows"), awkward_tables
    )


def test_stream_upserts_latest_rows(
    spark, awkward_tables, tmp_path, arrivals, crashing
):
    table = latest.LatestRowsTable(spark, str(tmp_path))
    for updates_df in arrivals("market_updates"):
        crashing(table.follow(updates_df))
    for df in table.read(), spark.table(table.name):
        assert df.dtypes == list(CORE_TYPES.items())
        assert_matches_sql(df, load_duckdb_sql("stream_upsert_latest"), awkward_tables)


def make_revision(table_id, days):
    return make_fact(
        table_id=table_id,
        homes_sold=9.0,
        last_updated=PUBLISHED_AT + timedelta(days=days),
    )


@pytest.mark.parametrize("revised", [1, 10])
def test_merge_keeps_one_row_per_observation_for_any_batch_size(
    spark, frame, tmp_path, revised
):
    table = latest.LatestRowsTable(spark, str(tmp_path))
    initial_rows = [make_fact(table_id=i) for i in range(20)]
    other_month_row = make_fact(period_begin=date(2020, 1, 1))
    table.merge(frame([*initial_rows, other_month_row]))
    unchanged_files = {
        path
        for path in spark.table(table.name).inputFiles() + table.read().inputFiles()
        if "=2020" in path
    }
    updates = [make_revision(i, days=1) for i in range(revised)]
    for _ in ("first try", "retry"):
        table.merge(frame([*updates, make_revision(19, days=-1)]))
        for df in (
            table.read(),
            spark.table(table.name),
            spark.read.parquet(str(tmp_path / "table")).drop("period"),
        ):
            assert_same_rows(
                df, frame([*updates, *initial_rows[revised:], other_month_row])
            )
    assert set() < unchanged_files < set(table.read().inputFiles())


def test_partially_overwritten_partition_is_recovered(
    spark, frame, monkeypatch, tmp_path
):
    table = latest.LatestRowsTable(spark, str(tmp_path))
    initial_rows = [make_fact(table_id=i) for i in range(5)]
    table.merge(frame(initial_rows))
    inject_partial_write_failure(monkeypatch, "replace")
    with pytest.raises(OSError, match="half way"):
        table.merge(frame([make_revision(4, days=1)]))
    latest.LatestRowsTable(spark, str(tmp_path)).merge(
        frame([make_revision(5, days=1)])
    )
    assert_same_rows(
        spark.table(table.name),
        frame([*initial_rows[:4], make_revision(4, days=1), make_revision(5, days=1)]),
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, frame, tmp_path):
    table = latest.LatestRowsTable(spark, str(tmp_path))
    revised_row = make_fact(last_updated=PUBLISHED_AT + timedelta(days=1))
    table.merge(frame([make_fact()]))
    with pytest.raises(PySparkException, match="lost"):
        table.merge(
            frame([revised_row])
            .repartition(2)
            .withColumn("city", expr("string(raise_error('lost'))"))
        )
    assert_same_rows(table.read(), frame([make_fact()]))
    table.merge(frame([revised_row]))
    assert_same_rows(table.read(), frame([revised_row]))


def test_revision_replaces_previous_value_in_totals(spark, tmp_path, crashing):
    def make_sale(table_id, days, homes_sold, price):
        updated_at = PUBLISHED_AT + timedelta(days=days)
        return make_fact(
            table_id=table_id,
            last_updated=updated_at,
            homes_sold=homes_sold,
            median_sale_price=price,
        )

    totals = latest.StateMonthTotals(spark, str(tmp_path))
    batches = [
        ([make_sale(1, 0, 1.0, 100.0), make_sale(2, 0, 3.0, 200.0)], (2, 4.0, 175.0)),
        (
            [
                make_sale(1, 30, 2.0, 100.0),
                make_sale(2, -30, 50.0, 1.0),
                make_sale(2, 60, float("nan"), 1.0),
            ],
            (2, 5.0, 160.0),
        ),
    ]
    for i, (rows, expected) in enumerate(batches):
        write_parquet(tmp_path / f"inbox/market_updates.parquet/{i}.parquet", rows)
        crashing(
            totals.follow(
                stream_table(spark, str(tmp_path / "inbox"), "market_updates")
            )
        )
        assert [tuple(row) for row in totals.read().collect()] == [
            ("NL", date(2023, 6, 1), *expected)
        ]
