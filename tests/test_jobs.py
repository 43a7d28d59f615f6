"""Tests for the monthly run, refresh jobs and the star schema."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from rooftally.jobs import monthly, refresh
from rooftally.jobs.clean import clean_to_stage
from rooftally.jobs.star import (
    ReferentialIntegrityError,
    build_star_schema,
    validate_dimension,
)
from rooftally.plans.warehouse import monthly_run
from rooftally.schema import CORE_COLUMNS, WAREHOUSE_TYPES
from rooftally.sources.extracts import land_extract, read_extract
from rooftally.sources.files import OverwritesInputError, overwrite_parquet
from rooftally.sources.tables import TABLE_TYPES, read_table
from rooftally.sources.warehouse import WarehouseTable
from tests.made_up import (
    EXTRACT_TYPES,
    PUBLISHED_AT,
    make_extract_row,
    make_fact,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture
def extract(frame):
    return frame(
        [
            make_extract_row(table_id=1),
            make_extract_row(table_id=2),
            make_extract_row(inventory=None),
        ],
        EXTRACT_TYPES,
    )


@pytest.fixture
def table(spark, tmp_path):
    return WarehouseTable(spark, str(tmp_path / "table"))


@pytest.fixture
def run(extract, table, tmp_path):
    return partial(monthly.run_month, extract, str(tmp_path), table, retry_seconds=0)


def fail_after_step(monkeypatch, step_name, times):
    """Patch a step to run and then raise on its first `times` calls. Return a list that records each call's result."""
    original_step = getattr(monthly, step_name)
    calls = []

    def flaky_step(*args, **kwargs):
        calls.append(original_step(*args, **kwargs))
        if len(calls) <= times:
            raise OSError("storage is unreachable")
        return calls[-1]

    monkeypatch.setattr(monthly, step_name, flaky_step)
    return calls


def test_monthly_runs_append_unless_replace_is_set(run, table):
    assert (
        run("may")
        == run("may")
        == run("june")
        == monthly.RunReport(raw_rows=3, staged_rows=2, loaded_rows=2)
    )
    assert table.read().count() == 4
    run("july", replace=True)
    assert table.read().count() == 2


def test_retried_load_does_not_duplicate_rows(monkeypatch, run, table):
    load_calls = fail_after_step(monkeypatch, "load", times=1)
    assert run("may").loaded_rows == table.read().count() == 2
    assert len(load_calls) == 2


def test_run_aborts_after_second_failure_and_resumes_on_rerun(monkeypatch, run, table):
    land_calls = fail_after_step(monkeypatch, "land_extract", times=0)
    fail_after_step(monkeypatch, "clean_to_stage", times=2)
    with pytest.raises(OSError, match="unreachable"):
        run("may")
    assert table.read().isEmpty()
    assert run("may").loaded_rows == table.read().count() == 2
    assert len(land_calls) == 1


def test_run_fails_if_staged_rows_are_not_loaded(monkeypatch, run):
    monkeypatch.setattr(monthly, "load", lambda *args, **kwargs: None)
    with pytest.raises(monthly.CountMismatchError, match="2 rows were staged, but 0"):
        run("may")


@pytest.mark.parametrize("replacing", [False, True])
def test_count_mismatch_leaves_table_unchanged(
    spark, monkeypatch, run, table, replacing
):
    run("may")
    files_before = table.read().inputFiles()
    monkeypatch.setattr(
        monthly,
        "clean_to_stage",
        lambda *args, **_: replace(clean_to_stage(*args), staged_rows=3),
    )
    with pytest.raises(monthly.CountMismatchError, match="3 rows were expected, but 2"):
        run("june", replace=replacing)
    assert sorted(spark.table(table.name).inputFiles()) == sorted(files_before)
    assert table.read().count() == 2


def test_rerun_with_no_valid_rows_leaves_table_empty(spark, tmp_path):
    for name, row, expected_count in ("sound", make_extract_row(), 1), (
        "gappy",
        make_extract_row(city=None),
        0,
    ):
        tables_dir = write_tables(tmp_path / name, market_extract=[row])
        assert (
            monthly_run(spark, tables_dir, str(tmp_path / "out")).count()
            == expected_count
        )


def test_run_skips_landing_for_already_landed_extract(extract, table, tmp_path):
    land_extract(extract, str(tmp_path / "inbox"))
    assert monthly.run_month(
        str(tmp_path / "inbox"), str(tmp_path), table, "may"
    ) == monthly.RunReport(3, 2, 2)
    assert not (tmp_path / "raw").exists()


def test_refresh_overwrites_only_latest_year_partition(spark, frame, tmp_path):
    def get_other_partition_mtimes():
        paths = (
            path
            for path in tmp_path.glob("*/*.parquet")
            if "=2024" not in path.parent.name
        )
        return {path: path.stat().st_mtime_ns for path in paths}

    stored_rows = [
        make_fact(period_begin=date(2023, 5, 1)),
        make_fact(period_begin=date(2024, 1, 1)),
        make_fact(period_begin=None),
    ]
    incoming_rows = [
        make_fact(period_begin=date(2023, 6, 1), table_id=7),
        make_fact(period_begin=date(2024, 2, 1), table_id=7),
    ]
    refresh.write_by_year(frame(stored_rows), str(tmp_path))
    mtimes_before = get_other_partition_mtimes()
    assert (
        refresh.refresh_latest_year(
            frame([make_fact(period_begin=None)]), str(tmp_path)
        )
        is None
    )
    for _ in ("first run", "rerun"):
        assert refresh.refresh_latest_year(frame(incoming_rows), str(tmp_path)) == 2024

    assert len(mtimes_before) == 2
    assert get_other_partition_mtimes() == mtimes_before
    result_df = refresh.read_by_year(spark, str(tmp_path))
    assert result_df.dtypes == list(WAREHOUSE_TYPES.items())
    assert_same_rows(
        result_df.select(*CORE_COLUMNS),
        frame([stored_rows[0], stored_rows[2], incoming_rows[1]]),
    )


def test_upsert_quarantines_invalid_rows_and_is_idempotent(spark, frame, tmp_path):
    revised_row = make_fact(
        table_id=2, city=None, last_updated=PUBLISHED_AT + timedelta(days=30)
    )
    stored_df = frame(
        [make_fact(table_id=1), make_fact(table_id=2), make_fact(table_id=None)]
    )
    incoming_df = frame(
        [make_fact(table_id=1, city="Tied"), revised_row, make_fact(last_updated=None)]
    )
    merged_df = refresh.upsert(
        stored_df, incoming_df, str(tmp_path / "once"), str(tmp_path / "aside")
    )

    outcomes = {(row.table_id, row.city, row.action) for row in merged_df.collect()}
    assert outcomes == {(1, "Oakby", "kept"), (2, None, "updated")}
    assert sorted(
        row.source for row in spark.read.parquet(str(tmp_path / "aside")).collect()
    ) == ["incoming", "stored"]
    rerun_df = refresh.upsert(
        merged_df, incoming_df, str(tmp_path / "twice"), str(tmp_path / "aside")
    )
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))


def test_jobs_refuse_to_overwrite_their_own_input(
    spark, frame, extract, table, tmp_path
):
    base_dir = str(tmp_path / "home 100%")
    stored_df = overwrite_parquet(frame([make_fact()]), f"{base_dir}/merged")
    land_extract(extract, f"{base_dir}/raw")
    with pytest.raises(OverwritesInputError):
        refresh.upsert(stored_df, frame([]), f"{base_dir}/merged", f"{base_dir}/aside")
    with pytest.raises(OverwritesInputError):
        clean_to_stage(spark, f"{base_dir}/raw", base_dir)
    with pytest.raises(OverwritesInputError):
        monthly.run_month(
            read_extract(spark, f"{base_dir}/raw"),
            base_dir,
            table,
            "may",
            retry_seconds=0,
        )
    assert (stored_df.count(), read_extract(spark, f"{base_dir}/raw").count()) == (1, 3)


def test_backfill_replaces_table_and_reports_invalid_files(frame, table):
    header = "\t".join(CORE_COLUMNS)
    data_line = "\t".join(map(str, make_extract_row().values()))
    headers_by_file = {
        "a": header,
        "b": header,
        "c": header.replace("inventory", "stock").replace("city", "town"),
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_header in headers_by_file.items()
        for line_no, text in enumerate([file_header, data_line], start=1)
    ]
    for _ in ("first run", "rerun"):
        invalid_files_df = refresh.backfill(
            frame(rows, TABLE_TYPES["extract_lines"]), table
        )
    assert [tuple(row) for row in invalid_files_df.collect()] == [
        ("c", "city,inventory")
    ]
    assert [
        (row.object_key, row.row_no) for row in table.read(with_origin=True).collect()
    ] == [("b", 2)]


def test_star_schema_preserves_facts_and_detects_invalid_dimension(
    spark, awkward_tables, tmp_path
):
    facts_df = read_table(spark, awkward_tables, "market_facts")
    star = build_star_schema(facts_df, str(tmp_path))
    joined_df = star.facts.join(star.regions, "table_id").join(
        star.calendar, "period_begin"
    )
    assert (
        joined_df.count()
        == facts_df.dropna(subset=["table_id", "period_begin"]).count()
    )
    assert tuple(star.calendar.filter("period_begin = '2023-06-01'").first()) == (
        date(2023, 6, 1),
        2023,
        6,
        "June",
    )
    for invalid_dim_df in (
        star.regions.filter("table_id <> 1"),
        star.regions.union(star.regions.filter("table_id = 1")),
    ):
        with pytest.raises(ReferentialIntegrityError, match="table_id 1 "):
            validate_dimension(star.facts, invalid_dim_df, "table_id")
