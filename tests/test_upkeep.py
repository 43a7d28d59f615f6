"""Test file validation, catch-up loads, compaction, rollback and schema evolution. The corrupt files are synthetic."""

from datetime import timedelta

import pytest

from rooftally.functions.calendar import calendar_columns
from rooftally.functions.keys import key_matches
from rooftally.jobs.gate import validate_staged_files
from rooftally.jobs.load import catch_up, get_latest_file_statuses, load
from rooftally.jobs.upkeep import compact, take_back, add_columns_and_backfill
from rooftally.schema import WAREHOUSE_TYPES
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.warehouse import WarehouseTable
from tests.made_up import (
    EXTRACT_TYPES,
    PUBLISHED_AT,
    make_extract_row,
    make_fact,
    write_parquet,
)
from tests.test_loading import (
    collect_by_file,
    get_stored_ids,
    stage_valid_file,
    stage_with_timestamps,
)

ADDED_COLUMNS = {"extra_2": "double", "extra_32": "string"}


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "stage"


@pytest.fixture
def stage(spark, folder):
    return FolderStage(spark, str(folder), files_per_part=2)


@pytest.fixture
def table(spark, tmp_path, folder, stage):
    """Return a table populated by two loads, one with IDs 1 and 2 and the other with IDs 2 and 3."""
    table = WarehouseTable(spark, str(tmp_path / "table"))
    for name, table_ids in ("a", (1, 2)), ("b", (2, 3)):
        stage_valid_file(folder / f"{name}.parquet", *table_ids)
        load(stage, table, tried_by="feed")
    return table


def test_validation_saves_all_errors_and_rerun_overwrites_them(
    spark, tmp_path, folder, stage
):
    stage_valid_file(folder / "good.parquet", 1)
    stage_valid_file(folder / "empty.parquet")
    write_parquet(
        folder / "text.parquet",
        [{"homes_sold": "3"}] + [{"homes_sold": "-"}] * 50,
        {"homes_sold": "string"},
    )
    (folder / "cut.parquet").write_bytes(b"PAR1")
    report = validate_staged_files(stage, str(tmp_path / "report"))
    assert not report.passes
    assert sorted(tuple(row)[1:] for row in report.verdicts.collect()) == [
        ("errors", 51, 50, 2, False),
        ("ok", 0, 0, None, False),
        ("ok", 1, 0, None, False),
        ("unreadable", 0, 0, None, False),
    ]
    assert spark.read.parquet(str(tmp_path / "report/errors")).count() == 50

    report = validate_staged_files(
        stage.selecting(r".*/(good|empty)\.parquet"), str(tmp_path / "report")
    )
    assert report.passes and report.errors.isEmpty() and report.verdicts.count() == 2


def test_load_missed_files_processes_only_unattempted_matching_files(
    folder, stage, table
):
    stage_valid_file(folder / "c.PARQUET", 4)
    stage_valid_file(folder / "d.parquet", 5)
    stage_valid_file(folder / "e.parquet.tmp", 6)
    stage_with_timestamps(folder / "f.parquet", 7)
    assert catch_up(stage, table, r"(?i).*\.parquet").count() == 3
    assert catch_up(stage, table, r"(?i).*\.parquet").isEmpty()
    expected_tried_by = dict.fromkeys("ab", "feed") | dict.fromkeys(
        ["c.PARQUET", "d", "f"], "catch_up"
    )
    assert (
        collect_by_file(get_latest_file_statuses(table), "tried_by")
        == expected_tried_by
    )
    load(stage, table, tried_by="feed")
    assert get_stored_ids(table) == [1, 2, 2, 3, 4, 5]


def test_compaction_deletes_only_files_written_by_the_same_run(
    spark, tmp_path, folder, stage, table
):
    reopened_table = WarehouseTable(spark, table.location)
    stage_valid_file(folder / "c.parquet", 4)
    load(stage, reopened_table)
    for _ in ("first run", "rerun"):
        compact(reopened_table)
        assert get_stored_ids(reopened_table) == [1, 2, 2, 3, 4]
    remaining_partitions = {
        "/".join(path.parts[-4:-1])
        for path in tmp_path.glob("table/*/rows/*/*.parquet")
    }
    assert remaining_partitions == {
        "v1/rows/load=1",
        "v1/rows/load=2",
        "v3/rows/load=1",
    }


def test_rollback_preserves_identical_rows_from_other_files(spark, stage, table):
    assert take_back(table, stage.keys().filter(key_matches(".*/a.parquet"))) == 2
    assert get_stored_ids(table) == [2, 3]
    statuses_df = (
        get_latest_file_statuses(table)
        .orderBy("object_key")
        .select("status", "rows_staged", "rows_loaded")
    )
    assert list(map(tuple, statuses_df.collect())) == [
        ("taken_back", 2, 0),
        ("loaded", 2, 2),
    ]

    files_before = table.read().inputFiles()
    assert (
        take_back(
            table,
            stage.keys()
            .filter(key_matches(".*/a.parquet"))
            .union(spark.sql("SELECT 'other'")),
        )
        == 0
    )
    assert table.read().inputFiles() == files_before


@pytest.mark.parametrize("job", ["compact", "take_back", "widen"])
def test_job_failure_before_commit_leaves_table_unchanged(
    spark, frame, monkeypatch, stage, table, job
):
    def fail_commit(*_):
        raise OSError("storage is unreachable")

    run_job = {
        "compact": lambda: compact(table),
        "take_back": lambda: take_back(table, stage.keys()),
        "widen": lambda: add_columns_and_backfill(
            table, frame([make_extract_row()], EXTRACT_TYPES), ADDED_COLUMNS
        ),
    }[job]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(table, "complete", fail_commit)
        run_job()
    assert get_stored_ids(table) == [1, 2, 2, 3] and table.read().columns == list(
        WAREHOUSE_TYPES
    )
    run_job()
    assert spark.table(table.name).count() == (0 if job == "take_back" else 4)


def test_adding_columns_preserves_table_name_rows_and_load_history(
    spark, frame, stage, table
):
    later_timestamp = str(PUBLISHED_AT + timedelta(days=1))
    rows = [
        make_extract_row(table_id=1, extra_2="9", extra_32="older"),
        make_extract_row(
            table_id=1,
            extra_2="1e999",
            extra_32=" newer",
            last_updated=later_timestamp,
            city=None,
        ),
        make_extract_row(table_id=2, extra_2="NaN", extra_32="z"),
        make_extract_row(
            table_id=2,
            extra_2=" 2.5E1 ",
            extra_32="",
            period_begin="2023-06-01 10:00:00",
        ),
        make_extract_row(table_id=None, extra_2="7"),
    ]
    table.write(frame([make_fact(table_id=None)]).withColumns(calendar_columns()))
    for _ in ("first run", "rerun"):
        add_columns_and_backfill(table, frame(rows, EXTRACT_TYPES), ADDED_COLUMNS)
    reopened_table = WarehouseTable(spark.newSession(), table.location, "wide")
    stored_df = reopened_table.query("SELECT * FROM wide ORDER BY table_id")
    assert (
        stored_df.dtypes
        == spark.table(table.name).dtypes
        == list((WAREHOUSE_TYPES | ADDED_COLUMNS).items())
    )
    assert [(row.table_id, *row[-2:]) for row in stored_df.collect()] == [
        (None, None, None),
        (1, None, " newer"),
        (2, 25.0, None),
        (2, 25.0, None),
        (3, None, None),
    ]
    assert load(stage, table).isEmpty()
    with pytest.raises(ValueError, match="City"):
        add_columns_and_backfill(table, frame(rows, EXTRACT_TYPES), {"City": "string"})
