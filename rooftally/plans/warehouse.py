"""Queries that load, refresh and inspect the warehouse table. Extracts are cleaned in typed mode."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rooftally.functions.calendar import calendar_columns
from rooftally.jobs import refresh
from rooftally.jobs.load import load
from rooftally.jobs.monthly import run_month
from rooftally.jobs.star import build_star_schema
from rooftally.jobs.upkeep import add_columns_and_backfill
from rooftally.operators.cleaning import clean_typed, select_core_typed
from rooftally.operators.sampling import stratified_sample
from rooftally.operators.versions import diff_snapshot
from rooftally.reports.table_sizes import (
    count_loaded_rows_by_year,
    compare_summaries,
    summarize_by_key,
    count_records,
)
from rooftally.schema import WAREHOUSE_TYPES
from rooftally.sources.files import overwrite_parquet
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.scratch import materialize, new_scratch_path
from rooftally.sources.tables import read_table
from rooftally.sources.warehouse import WarehouseTable

PREVIEW_ROWS = 10
ADDED_COLUMNS = {"extra_2": "double", "extra_32": "string"}


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Land, clean and load the extract into a newly created table, and return the table.

    A failed step is retried once, and the run fails unless every staged row is loaded. Pass the
    same ``out_dir`` and ``run_id`` to resume an interrupted run.
    """
    out_dir = out_dir or new_scratch_path(spark, "monthly")
    extract = read_table(spark, data_dir, "market_extract", all_columns=True)
    table = WarehouseTable(spark, f"{out_dir}/table").register()
    run_month(extract, out_dir, table, run_id or uuid.uuid4().hex, replace=True)
    return table.read()


def monthly_rerun_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a second month's extract to the first, and return the table's row counts by year.

    Every extract contains the full history under new file names, so appending duplicates old months:
    the record count grows while ``observations`` barely changes. Reloading the same files is a no-op.
    """
    out_dir = out_dir or new_scratch_path(spark, "append")
    staged_path = f"{out_dir}/staged"
    table = WarehouseTable(spark, f"{out_dir}/table").create()
    refresh.stage_and_load(
        read_table(spark, data_dir, "market_facts"), staged_path, table
    )
    refresh.stage_and_load(
        clean_typed(read_table(spark, data_dir, "market_extract")), staged_path, table
    )
    load(FolderStage(spark, staged_path, one_schema=True), table)
    return count_loaded_rows_by_year(table.read(with_origin=True))


def monthly_rerun_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the table with the cleaned extract, and compare per-state summaries before and after.

    Unlike appending, this is idempotent. The existing data is preserved if the run fails or if
    cleaning drops every row.
    """
    out_dir = out_dir or new_scratch_path(spark, "replace")
    table = WarehouseTable(spark, f"{out_dir}/table")
    table.write(
        read_table(spark, data_dir, "market_facts").withColumns(calendar_columns()),
        replace=True,
    )
    summary_before = summarize_by_key(table.read(), "state_code")
    cleaned = clean_typed(read_table(spark, data_dir, "market_extract"))
    refresh.stage_and_load(cleaned, f"{out_dir}/staged", table, replace=True)
    return compare_summaries(
        summary_before, summarize_by_key(table.read(), "state_code")
    )


def refresh_latest_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the table by year, overwrite only the extract's latest year, and compare row counts.

    Most changes affect recent months, so this is far cheaper than a full refresh. Revisions
    to older years are not picked up.
    """
    table_path = f"{out_dir or new_scratch_path(spark, 'by-year')}/table"
    year = F.year("period_begin").alias("year")
    refresh.write_by_year(read_table(spark, data_dir, "market_facts"), table_path)
    summary_before = materialize(
        summarize_by_key(refresh.read_by_year(spark, table_path), year)
    )
    refreshed_year = refresh.refresh_latest_year(
        clean_typed(read_table(spark, data_dir, "market_extract")), table_path
    )
    return compare_summaries(
        summary_before, summarize_by_key(refresh.read_by_year(spark, table_path), year)
    ).select(
        "year",
        coalesce(col("year") == refreshed_year, lit(False)).alias("refreshed"),
        "rows_before",
        "rows_after",
        col("newest_after").alias("last_period"),
    )


def upsert_market_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert later publications into the stored rows, so that sums count each observation once.

    The latest row per observation is written to ``<out_dir>/merged``, marked inserted, updated or kept.
    Rows missing a key or a publication timestamp are written to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_scratch_path(spark, "upsert")
    stored = read_table(spark, data_dir, "market_facts")
    incoming = read_table(spark, data_dir, "market_updates")
    return refresh.upsert(
        stored, incoming, f"{out_dir}/merged", f"{out_dir}/quarantine"
    )


def backfill_extract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a lost or corrupted table from the archived extract files.

    Return the latest fully parseable line per observation, with its source file name and line
    number. Files whose header lacks a core column are listed in ``<out_dir>/files_lacking_columns``.
    """
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    table = WarehouseTable(spark, f"{out_dir}/table")
    invalid_files = refresh.backfill(
        read_table(spark, data_dir, "extract_lines"), table
    )
    overwrite_parquet(invalid_files, f"{out_dir}/files_lacking_columns")
    return table.read(with_origin=True).selectExpr(
        *table.types, "object_key AS file_name", "row_no AS line_no"
    )


def widen_warehouse_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the warehouse table, add two extract columns to its schema, and return it.

    Cleaning keeps only the core columns. When another one is needed, existing rows are backfilled
    from the latest extract, avoiding a reload that would change their other values.
    """
    table = WarehouseTable(
        spark,
        f"{out_dir or new_scratch_path(spark, 'widen')}/table",
        types=WAREHOUSE_TYPES,
    )
    table.write(
        read_table(spark, data_dir, "market_facts").withColumns(calendar_columns()),
        replace=True,
    )
    add_columns_and_backfill(
        table,
        read_table(spark, data_dir, "market_extract", all_columns=True),
        ADDED_COLUMNS,
    )
    return table.read()


def extract_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that the latest extract inserts, updates or deletes, with old and new values.

    Most of an extract is already in the warehouse. Only this delta needs to be loaded or reviewed.
    """
    snapshot = select_core_typed(read_table(spark, data_dir, "market_extract"))
    return diff_snapshot(read_table(spark, data_dir, "market_facts"), snapshot)


def reset_and_describe_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reset the table after a test load, reload it, and describe its columns and counts.

    The description comes from the catalog and the data files, so it verifies that the reset
    preserved the schema and removed the test rows.
    """
    table = WarehouseTable(
        spark, f"{out_dir or new_scratch_path(spark, 'reset')}/table"
    )
    for source in ("market_updates", "market_facts"):
        table.create().write(
            read_table(spark, data_dir, source).withColumns(calendar_columns())
        )
    return table.describe()


def preview_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary warehouse rows with their calendar columns, to spot-check a load."""
    return (
        read_table(spark, data_dir, "market_facts")
        .withColumns(calendar_columns("string"))
        .limit(PREVIEW_ROWS)
    )


def count_warehouse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows, for reconciliation against the staged row count."""
    return count_records(read_table(spark, data_dir, "market_facts"))


def stratified_test_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a 1% sample (at least one row) of each state and property type to ``<out_dir>/trial_stage``.

    This provides a small batch for testing a stage or a feed. Sampling is deterministic.
    """
    sample = stratified_sample(
        read_table(spark, data_dir, "market_facts"),
        ["state_code", "property_type"],
        one_in=100,
    )
    return overwrite_parquet(
        sample, f"{out_dir or new_scratch_path(spark, 'sample')}/trial_stage"
    )


def build_reporting_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write region and calendar dimensions and a narrow fact table, and return the region dimension.

    This lets reporting tools show one current name per city, even if its spelling changed over time.
    """
    return build_star_schema(
        read_table(spark, data_dir, "market_facts"),
        out_dir or new_scratch_path(spark, "star"),
    ).regions
