"""Tests that the cost of a load or micro-batch scales with its new data, not the total staged or stored."""

from datetime import date, timedelta

import pytest
from pyarrow import parquet

from rooftally.jobs.load import load
from rooftally.sources import warehouse
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.payload_stage import PayloadStage
from rooftally.sources.tables import TABLE_TYPES, read_table, stream_table
from rooftally.sources.warehouse import WarehouseTable
from rooftally.streaming import latest, monitors
from rooftally.streaming.running import run_available_now
from tests.event_log import measured
from tests.made_up import (
    PUBLISHED_AT,
    to_arrow_table,
    make_fact,
    months_from,
    write_parquet,
)

# 40 months of 100 rows each, and a later revision of one of those rows.
MONTHS = months_from(date(2020, 1, 1), 40)
FACTS = [
    make_fact(table_id=i, period_begin=month) for month in MONTHS for i in range(100)
]
REVISION = FACTS[0] | {
    "median_sale_price": 9e5,
    "last_updated": PUBLISHED_AT + timedelta(days=9),
}


@pytest.fixture
def table(spark, tmp_path):
    return WarehouseTable(spark, str(tmp_path / "table"))


@pytest.fixture
def second_batch(spark, tmp_path):
    """Provide a function that streams a large batch, then a small one, and returns the small batch's metrics."""

    def run_batches(build_stream, table_name, initial_rows, incremental_rows):
        for i, rows in enumerate([initial_rows, incremental_rows]):
            write_parquet(
                tmp_path / f"inbox/{table_name}.parquet/{i}.parquet",
                rows,
                TABLE_TYPES[table_name],
            )
            with measured(spark) as metrics:
                run_available_now(
                    build_stream(
                        stream_table(spark, str(tmp_path / "inbox"), table_name)
                    )
                )
        assert "PartitionFilters: [isnotnull(period" in metrics.plans
        return metrics

    return run_batches


@pytest.mark.parametrize("one_schema", [False, True])
def test_folder_load_reads_only_new_file(spark, tmp_path, table, one_schema):
    stage = FolderStage(spark, str(tmp_path / "stage"), one_schema=one_schema)
    write_parquet(tmp_path / "stage/large.parquet", FACTS)
    load(stage, table)
    write_parquet(tmp_path / "stage/small.parquet", FACTS[:10])
    with measured(spark) as metrics:
        load(stage, table)
    assert table.read().count() == len(FACTS) + 10
    assert 10 <= metrics.records_read < 100


def test_payload_load_reads_only_matching_row_groups(spark, tmp_path, table):
    keys = [f"transformed-data/it's ${{{i:04}}}\\.parquet" for i in range(4000)]
    rows = [
        {"object_key": key, "row_no": 1, "payload": "{}", "file_columns": []}
        for key in keys
    ]
    for name in "stage_records", "stage_objects":
        parquet.write_table(
            to_arrow_table(rows, TABLE_TYPES[name]),
            tmp_path / f"{name}.parquet",
            row_group_size=20,
        )
    stage = PayloadStage(
        *(
            read_table(spark, str(tmp_path), name)
            for name in ("stage_records", "stage_objects")
        )
    )
    requested_keys_df = spark.createDataFrame(
        to_arrow_table(rows[70:85], {"object_key": "string"})
    )
    with measured(spark) as metrics:
        load(stage, table, keys=requested_keys_df)
    assert table.read().count() == 15
    assert metrics.records_read < 200


def test_load_reads_key_list_instead_of_full_history(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(warehouse, "LOADS_PER_KEY_LIST", 2)
    stage = FolderStage(spark, str(tmp_path / "stage"))
    for i in range(5):
        write_parquet(tmp_path / f"stage/{i}.parquet", FACTS[:1])
        assert load(stage, table).count() == 1
    loaded_keys_df = table.begin_load().held_keys()
    assert loaded_keys_df.count() == table.read().count() == table.load_count() == 5
    assert {
        "/".join(path.split("/")[-3:-1]) for path in loaded_keys_df.inputFiles()
    } == {"keys/load=4", "history/load=5"}


@pytest.mark.parametrize(
    "live_table", [latest.LatestRowsTable, latest.StateMonthTotals]
)
def test_streaming_tables_process_only_revised_month(
    spark, tmp_path, second_batch, live_table
):
    metrics = second_batch(
        live_table(spark, str(tmp_path)).follow, "market_updates", FACTS, [REVISION]
    )
    assert metrics.records_read < 400 and metrics.records_shuffled < 400


def test_alerts_read_one_month_without_shuffling_stored_rows(
    spark, tmp_path, second_batch
):
    write_parquet(tmp_path / "market_facts.parquet", FACTS)
    alerts = monitors.RevisionAlerts(spark, str(tmp_path))
    facts_df = read_table(spark, str(tmp_path), "market_facts")
    doubled_price_rows = [
        row
        | {"median_sale_price": 5e5, "last_updated": PUBLISHED_AT + timedelta(days=1)}
        for row in FACTS
    ]
    metrics = second_batch(
        lambda updates_df: alerts.follow(updates_df, facts_df),
        "market_updates",
        doubled_price_rows,
        [REVISION],
    )
    assert alerts.read().count() == len(FACTS) + 1
    assert metrics.records_read < 300 and metrics.records_shuffled < 10


def test_notification_monitor_reads_one_day_without_state_store(
    spark, tmp_path, second_batch
):
    event_times = (PUBLISHED_AT + timedelta(minutes=15 * i) for i in range(4000))
    notifications = [
        {
            "notice_id": i,
            "object_key": "key",
            "event_name": "Put",
            "event_time": event_time,
            "received_at": event_time,
        }
        for i, event_time in enumerate(event_times)
    ]
    monitor = monitors.NotificationMonitor(spark, str(tmp_path))
    metrics = second_batch(
        monitor.follow, "stage_notices", notifications, notifications[500:501]
    )
    assert tuple(
        monitor.read().selectExpr("sum(deliveries)", "sum(event_count)").first()
    ) == (4001, 4000)
    assert metrics.records_read < 200 and metrics.records_shuffled < 10
    assert not (tmp_path / "checkpoint/state").exists()
