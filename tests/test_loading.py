"""Tests for loading folders of Parquet files into the warehouse table. The corrupt files are synthetic."""

from dataclasses import replace as changed
from datetime import date, datetime
from urllib.parse import unquote

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from rooftally.functions.calendar import calendar_columns
from rooftally.jobs.load import LoadAbortedError, load, reload_timestamp_files
from rooftally.jobs.upkeep import compact
from rooftally.operators.validation import find_schema_issues, value_errors
from rooftally.schema import CORE_TYPES, WAREHOUSE_TYPES
from rooftally.sources.catalog import NameConflictError
from rooftally.sources.folder_stage import FolderStage, scan_stage
from rooftally.sources.payload_stage import PayloadStage
from rooftally.sources.stage import (
    BY_NAME,
    BY_POSITION,
    BY_PROJECTION,
    UNREADABLE_SCHEMA,
    COLUMN_COUNT_MISMATCH,
)
from rooftally.sources.tables import read_table
from rooftally.sources.warehouse import CountMismatchError, WarehouseTable
from tests.made_up import make_fact, write_parquet
from tests.support import assert_same_rows

TIMESTAMP_TYPES = WAREHOUSE_TYPES | {"period_begin": "timestamp_ntz"}


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "stage [1]"


@pytest.fixture
def stage(spark, folder):
    return FolderStage(spark, str(folder))


@pytest.fixture
def table(spark, tmp_path):
    return WarehouseTable(spark, str(tmp_path / "the table")).create()


def stage_valid_file(path, *table_ids):
    write_parquet(
        path, [make_fact(table_id=table_id) for table_id in table_ids], WAREHOUSE_TYPES
    )


def stage_with_timestamps(path, table_id):
    write_parquet(
        path,
        [make_fact(table_id=table_id) | {"period_begin": datetime(2023, 6, 1, 23, 30)}],
        TIMESTAMP_TYPES,
    )


def get_stored_ids(table):
    """Return the sorted table IDs, asserting that ``read`` and the catalog table agree."""
    table_ids = sorted(row.table_id for row in table.read().collect())
    assert table_ids == sorted(
        row.table_id for row in table.spark.table(table.name).collect()
    )
    return table_ids


def collect_by_file(df, column):
    return {
        unquote(row.object_key).rpartition("/")[2].removesuffix(".parquet"): row[column]
        for row in df.collect()
    }


def test_load_by_name_handles_mixed_schemas(folder, stage, table):
    stage_valid_file(folder / "trial upload (1) 50%+[a]{b}.parquet", 1)
    uppercase_schema = {"a.b": "int", "CITY": "string", "TABLE_ID": "int"}
    write_parquet(
        folder / "upper.parquet",
        [{"CITY": "Elm", "TABLE_ID": 2, "a.b": 1}],
        uppercase_schema,
    )
    raw_schema = {
        "table_id": "string",
        "period_begin": "string",
        "inventory": "int",
        "period_begin_in_years": "int",
    }
    write_parquet(
        folder / "deep/texts.parquet",
        [dict(zip(raw_schema, ("3", "2024-02-29", 7, 2024), strict=True))],
        raw_schema,
    )
    stage_valid_file(folder / "empty.parquet")
    for ignored_file in ("copy.parquet.tmp", "COPY.PARQUET", "copy_parquet"):
        stage_valid_file(folder / ignored_file, 99)
    (folder / "_SUCCESS").touch()

    history_df = load(stage, table)

    assert collect_by_file(history_df, "rows_loaded") == {
        "trial upload (1) 50%+[a]{b}": 1,
        "upper": 1,
        "texts": 1,
        "empty": 0,
    }
    first, second, third = table.read().orderBy("table_id").collect()
    assert {name: first[name] for name in CORE_TYPES} == make_fact()
    assert (second.city, second.state) == ("Elm", None)
    assert (third.period_begin, third.inventory, third.period_begin_in_years) == (
        date(2024, 2, 29),
        7.0,
        "2024",
    )


def test_invalid_files_are_skipped_entirely_with_reason(folder, stage, table):
    stage_valid_file(folder / "good.parquet", 1)
    stage_with_timestamps(folder / "timestamps.parquet", 2)
    write_parquet(
        folder / "text.parquet",
        [{"homes_sold": "3"}, {"homes_sold": "n/a"}],
        {"homes_sold": "string"},
    )
    write_parquet(
        folder / "overflow.parquet",
        [{"period_duration": 2**31}],
        {"period_duration": "bigint"},
    )
    write_parquet(
        folder / "twins.parquet",
        [{"city": "a", "CITY": "b"}],
        {"city": "string", "CITY": "string"},
    )
    parquet.write_table(
        pa.table({"last_updated": pa.array([1], pa.timestamp("ns"))}),
        folder / "nanos.parquet",
    )
    (folder / "tiny.parquet").write_bytes(b"x")
    (folder / "cut.parquet").write_bytes((folder / "good.parquet").read_bytes()[:-20])
    (folder / "garbled.parquet").write_bytes(
        b"PAR1" + b"\xff" * 40 + (30).to_bytes(4, "little") + b"PAR1"
    )

    assert collect_by_file(load(stage, table), "reason") == {
        "good": None,
        "timestamps": "row 1: '2023-06-01 23:30:00' in period_begin is no date",
        "text": "row 2: 'n/a' in homes_sold is no double",
        "overflow": "row 1: '2147483648' in period_duration is no int",
        "twins": f"{UNREADABLE_SCHEMA}: COLUMN_ALREADY_EXISTS",
        "nanos": f"{UNREADABLE_SCHEMA}: PARQUET_TYPE_ILLEGAL",
        **dict.fromkeys(("tiny", "cut", "garbled"), UNREADABLE_SCHEMA),
    }
    assert get_stored_ids(table) == [1]


def test_validation_flags_timestamp_files_and_reload_recovers_them(
    folder, stage, table
):
    stage_valid_file(folder / "good.parquet", 1)
    stage_with_timestamps(folder / "timestamps.parquet", 2)
    assert collect_by_file(find_schema_issues(stage.inventory()), "issue") == {
        "timestamps": "timestamp_for_date"
    }
    errors_df = stage.open(None, BY_NAME, WAREHOUSE_TYPES).gather(value_errors)
    assert collect_by_file(errors_df, "bad_value") == {
        "timestamps": "2023-06-01 23:30:00"
    }

    load(stage, table)
    reload_timestamp_files(stage, stage.inventory(), table)
    assert [
        (row.table_id, row.period_begin)
        for row in table.read().orderBy("table_id").collect()
    ] == [
        (1, date(2023, 6, 1)),
        (2, date(2023, 6, 1)),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_tz_aware_timestamps_load_independently_of_session_time_zone(
    spark, tmp_path, folder, session_zone
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    folder.mkdir()
    instant = pa.array([datetime(2023, 6, 1)], pa.timestamp("us", "UTC"))
    parquet.write_table(
        pa.table({"period_begin": instant, "last_updated": instant}),
        folder / "zoned.parquet",
    )
    for zone, local_time in ("UTC", datetime(2023, 6, 1)), (
        "America/Chicago",
        datetime(2023, 5, 31, 19),
    ):
        stage = FolderStage(session, str(folder), time_zone=zone)
        table = WarehouseTable(session, str(tmp_path / zone))
        reload_timestamp_files(stage, stage.inventory(), table)
        assert tuple(table.read().select("period_begin", "last_updated").first()) == (
            local_time.date(),
            local_time,
        )


def test_batched_load_is_atomic(folder, stage, table):
    stage = changed(stage, files_per_part=2)
    stage_valid_file(folder / "0.parquet", 0)
    load(stage, table)
    for i in range(1, 5):
        write_parquet(
            folder / f"{i}.parquet",
            [{"table_id": i}],
            {"table_id": ["int", "bigint"][i % 2]},
        )
    stage_with_timestamps(folder / "bad.parquet", 9)
    with pytest.raises(LoadAbortedError):
        load(stage, table, on_error="abort")
    with pytest.raises(CountMismatchError, match="6 rows were expected, but 5"):
        load(stage, table, replace=True, expected_rows=6)
    assert get_stored_ids(table) == [0]

    assert len(list(stage.open(None, BY_NAME, WAREHOUSE_TYPES).parts())) == 3
    assert collect_by_file(
        load(stage, table, replace=True), "rows_loaded"
    ) == dict.fromkeys("01234", 1) | {"bad": 0}
    assert get_stored_ids(table) == [0, 1, 2, 3, 4] and table.load_count() == 1


def test_payload_key_join_matches_filter_pushdown(
    spark, monkeypatch, awkward_tables, table
):
    stage = PayloadStage(
        *(
            read_table(spark, awkward_tables, name)
            for name in ("stage_records", "stage_objects")
        )
    )
    keys_df = (
        stage.keys()
        .filter("object_key LIKE '%1%'")
        .union(spark.sql("SELECT 'transformed-data/gone.parquet'"))
    )
    pushdown_results = load(stage, table, keys=keys_df, replace=True), table.read()
    monkeypatch.setattr("rooftally.sources.payload_stage.MOST_PUSHED_KEYS", 2)
    assert_same_rows(
        load(stage, table, keys=keys_df, replace=True), pushdown_results[0]
    )
    assert_same_rows(table.read(), pushdown_results[1])


def test_sql_and_describe_exclude_uncommitted_loads(spark, frame, tmp_path):
    table = WarehouseTable(spark, str(tmp_path / "it's [50%] done")).create()
    df = frame([make_fact(table_id=1), make_fact(table_id=2)]).withColumns(
        calendar_columns()
    )
    table.write(df)
    table.begin_load().write([df])
    table.begin_load(replace=True).write([df.limit(1)])
    reopened = WarehouseTable(spark.newSession(), table.location, "seen_later")
    assert (
        reopened.query("SELECT count(*) FROM seen_later").first()[0]
        == reopened.describe().first().number_of_records
        == 2
    )
    assert get_stored_ids(table) == [1, 2]
    table.write(df)
    assert get_stored_ids(table) == [1, 1, 2, 2]
    with pytest.raises(FileNotFoundError):
        WarehouseTable(spark, str(tmp_path / "mistyped"), "nothing").query(
            "SELECT * FROM nothing"
        )


def test_load_cleans_up_temporary_files(spark, tmp_path, awkward_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    table = WarehouseTable(session, str(tmp_path / "table"))
    history_df = load(
        PayloadStage(read_table(session, awkward_tables, "stage_records")), table
    )
    assert (tmp_path / "shared").exists() and not list(tmp_path.glob("shared/*/*"))
    assert (
        table.read().count() == sum(row.rows_loaded for row in history_df.collect()) > 0
    )


def test_folder_stage_accepts_single_file_path(spark, folder, table):
    stage_valid_file(folder / "a.parquet", 1)
    stage_valid_file(folder / "b.parquet", 2)
    load(FolderStage(spark, str(folder / "b.parquet")), table)
    assert get_stored_ids(table) == [2]


def test_load_by_position_ignores_names_and_checks_column_count(folder, stage, table):
    values = {
        f"_c{i}": make_fact(table_id=5).get(name)
        for i, name in enumerate(WAREHOUSE_TYPES)
    }
    write_parquet(
        folder / "nameless.parquet",
        [values],
        dict(zip(values, WAREHOUSE_TYPES.values(), strict=True)),
    )
    write_parquet(folder / "narrow.parquet", [make_fact()])
    assert collect_by_file(load(stage, table, BY_POSITION), "reason") == {
        "nameless": None,
        "narrow": COLUMN_COUNT_MISMATCH,
    }
    assert get_stored_ids(table) == [5]


def test_load_by_projection_is_case_sensitive_and_truncates_period_begin(
    folder, stage, table
):
    stage_with_timestamps(folder / "timestamps.parquet", 2)
    write_parquet(folder / "upper.parquet", [{"TABLE_ID": 3}], {"TABLE_ID": "int"})
    load(stage, table, BY_PROJECTION)
    assert {(row.table_id, row.period_begin) for row in table.read().collect()} == {
        (2, date(2023, 6, 1)),
        (None, None),
    }


def test_incremental_load_ingests_only_new_and_corrected_files(
    spark, folder, stage, table
):
    stage_valid_file(folder / "a.parquet", 1, 1)
    stage_with_timestamps(folder / "b.parquet", 2)
    load(stage, table)
    stage_valid_file(folder / "b.parquet", 2)
    stage_valid_file(folder / "c.parquet", 3)

    reopened = WarehouseTable(spark.newSession(), table.location)
    assert collect_by_file(load(stage, reopened), "status") == {
        "b": "loaded",
        "c": "loaded",
    }
    assert load(stage, reopened).isEmpty()
    assert get_stored_ids(table) == [1, 1, 2, 3]


def test_payload_load_is_idempotent(spark, awkward_tables, table):
    stage = PayloadStage(read_table(spark, awkward_tables, "stage_records"))
    history = load(stage, table).collect()
    assert all(bool(row.reason) == (row.status == "skipped") for row in history)
    load(stage, table)
    assert table.read().count() == sum(row.rows_loaded for row in history) > 0


def test_abort_policies(folder, stage, table):
    stage_valid_file(folder / "may/a.parquet", 1)
    stage_valid_file(folder / "june/b.parquet", 2)
    stage_with_timestamps(folder / "june/c.parquet", 3)
    with pytest.raises(LoadAbortedError, match="c.parquet.*period_begin is no date"):
        load(stage, table, on_error="abort")
    assert get_stored_ids(table) == []
    assert table.history().isEmpty()

    history_df = load(stage, table, on_error="abort_folder")
    assert collect_by_file(history_df, "status") == {
        "a": "loaded",
        "b": "aborted",
        "c": "skipped",
    }
    assert get_stored_ids(table) == [1]


def test_replace_requires_at_least_one_valid_row(spark, tmp_path, folder, stage, table):
    stage_valid_file(folder / "old.parquet", 1)
    load(stage, table)
    new_stage = FolderStage(spark, str(tmp_path / "newer"))
    stage_with_timestamps(tmp_path / "newer/bad.parquet", 2)
    load(new_stage, table, replace=True)
    assert get_stored_ids(table) == [1]

    stage_valid_file(tmp_path / "newer/good.parquet", 3)
    for _ in ("first run", "rerun"):
        load(new_stage, table, replace=True)
        assert get_stored_ids(table) == [3]
    assert [path.rpartition("/")[2] for path in table.superseded_folders()] == [
        "v1",
        "v2",
    ]


@pytest.mark.parametrize("replace", [False, True])
def test_failed_write_leaves_table_unchanged(spark, frame, table, replace):
    df = frame([make_fact(table_id=1), make_fact(table_id=2)]).withColumns(
        calendar_columns()
    )
    table.write(df)
    failing_df = df.repartition(2).withColumn(
        "city", expr("if(table_id = 2, raise_error('lost'), 'Elm')")
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, replace=replace)
    assert get_stored_ids(table) == [1, 2]
    assert spark.table(table.name).count() == 2


def test_load_without_commit_marker_is_overwritten_on_retry(
    tmp_path, folder, stage, table
):
    stage_valid_file(folder / "a.parquet", 1)
    stage_valid_file(tmp_path / "the table/v1/rows/load=1/left-behind.parquet", 1)
    assert get_stored_ids(table) == []
    load(stage, table)
    assert get_stored_ids(table) == [1]


def test_direct_write_does_not_mark_aborted_files_as_loaded(
    frame, folder, stage, table
):
    stage_valid_file(folder / "a.parquet", 1)
    stage_with_timestamps(folder / "b.parquet", 2)
    with pytest.raises(LoadAbortedError):
        load(stage, table, on_error="abort")
    table.write(frame([make_fact(table_id=3)]).withColumns(calendar_columns()))
    load(stage, table)
    assert get_stored_ids(table) == [1, 3]


def test_single_schema_stage_loads_incrementally_and_reports_missing_files(
    spark, folder, table
):
    stage = FolderStage(spark, str(folder), one_schema=True)
    stage_valid_file(folder / "a.parquet", 1)
    load(stage, table)
    stage_valid_file(folder / "b c.parquet", 2)
    keys_df = stage.keys().union(spark.sql("SELECT 'file:/gone.parquet'"))
    assert collect_by_file(load(stage, table, keys=keys_df), "status") == {
        "b c": "loaded",
        "gone": "missing",
    }
    assert get_stored_ids(table) == [1, 2]


def test_compaction_preserves_rows_lineage_and_load_history(folder, stage, table):
    stage_with_timestamps(folder / "bad.parquet", 9)
    for table_id in (1, 2):
        stage_valid_file(folder / f"{table_id}.parquet", table_id)
        load(stage, table)
    compact(table)
    assert len(table.read().inputFiles()) == 1
    assert collect_by_file(table.read(with_origin=True), "table_id") == {"1": 1, "2": 2}
    assert collect_by_file(load(stage, table), "status") == {"bad": "skipped"}
    assert get_stored_ids(table) == [1, 2]


def test_create_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(NameConflictError):
        WarehouseTable(spark, str(tmp_path), "precious").create()
    assert spark.table("precious").count() == 3


def test_create_registers_table_in_catalog_and_recreate_truncates_it(
    spark, tmp_path, folder, stage
):
    table = WarehouseTable(spark, str(tmp_path / "named"), "housing").create()
    stage_valid_file(folder / "a.parquet", 1, 2)
    load(stage, table)
    assert spark.sql("SELECT count(*) FROM housing").first()[0] == 2
    table.create()
    assert spark.table("housing").isEmpty()
    assert [
        tuple(row[:2]) for row in spark.sql("DESCRIBE TABLE housing").collect()
    ] == list(WAREHOUSE_TYPES.items())
    load(stage, table)
    assert get_stored_ids(table) == [1, 2]


def test_registered_stage_discovers_new_files_and_ignores_other_extensions(
    spark, folder, stage
):
    stage_valid_file(folder / "a.parquet", 1)
    stage_valid_file(folder / "a.parquet.tmp", 1)
    stage.register("landing", CORE_TYPES)
    assert scan_stage(spark, "landing").count() == 1
    stage_valid_file(folder / "later/b.parquet", 2, 3)
    assert scan_stage(spark, "landing").count() == 3
