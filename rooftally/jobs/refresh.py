"""Incremental refresh and backfill jobs that load a newer extract or publication into an existing warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rooftally.functions.calendar import calendar_columns
from rooftally.jobs.load import load
from rooftally.operators.cleaning import parse_core_columns, remove_commas
from rooftally.operators.lines import parse_file_headers, parse_lines
from rooftally.operators.versions import (
    deduplicate_by_key,
    is_versioned,
    upsert_publications,
)
from rooftally.schema import CORE_COLUMNS, OBSERVATION_KEYS, WAREHOUSE_TYPES, to_ddl
from rooftally.sources.files import escape_glob, overwrite_parquet, overwrite_partitions
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.scratch import materialize
from rooftally.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

YEAR_FOLDER = "period_begin_in_years"


def stage_and_load(
    df: DataFrame, staging_path: str, table: WarehouseTable, *, replace: bool = False
) -> DataFrame:
    """Overwrite the stage with typed rows and load it into the table. An empty stage never replaces existing data."""
    overwrite_parquet(df.withColumns(calendar_columns()), staging_path)
    return load(
        FolderStage(df.sparkSession, staging_path, one_schema=True),
        table,
        on_error="abort",
        replace=replace,
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    merged_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write the latest record for each observation and quarantine rows that cannot be versioned."""
    combined_df = existing_df.withColumn("source", lit("stored")).unionByName(
        incoming_df.withColumn("source", lit("incoming")), allowMissingColumns=True
    )
    overwrite_parquet(
        combined_df.filter(~is_versioned()).select(*CORE_COLUMNS, "source"),
        quarantine_path,
    )
    return overwrite_parquet(upsert_publications(existing_df, incoming_df), merged_path)


def backfill(lines_df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Overwrite the table with the latest fully parseable archived line for each observation.

    The source file and line number are recorded as lineage. Returns the files that were skipped
    because their header lacks a core column, along with their ``missing_columns``.
    """
    headers = parse_file_headers(lines_df)
    # Materialize before filtering; otherwise predicate pushdown would repeat the parsing for each column.
    typed_df = materialize(
        parse_lines(lines_df, headers).withColumns(parse_core_columns(CORE_COLUMNS))
    )
    latest_df = deduplicate_by_key(
        typed_df.dropna(), OBSERVATION_KEYS, ["last_updated", "file_name", "line_no"]
    )
    output_df = latest_df.withColumns(
        {"city": remove_commas("city"), **calendar_columns()}
    )
    table.write(
        output_df.withColumnsRenamed({"file_name": "object_key", "line_no": "row_no"}),
        replace=True,
    )
    return headers.table.filter(col("missing_columns") != "").select(
        "file_name", "missing_columns"
    )


def write_by_year(df: DataFrame, table_path: str) -> None:
    """Write typed rows as a warehouse table partitioned by the year of ``period_begin``."""
    overwrite_partitions(
        df.withColumns(calendar_columns("string")),
        table_path,
        YEAR_FOLDER,
        keep_others=False,
    )


def read_by_year(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table written by ``write_by_year``, with columns in warehouse schema order."""
    return (
        spark.read.schema(to_ddl(WAREHOUSE_TYPES))
        .parquet(escape_glob(table_path))
        .select(*WAREHOUSE_TYPES)
    )


def refresh_latest_year(cleaned_df: DataFrame, table_path: str) -> int | None:
    """Overwrite the partition for the latest year in the input. Return that year, or None if there is none."""
    (year,) = cleaned_df.agg(F.year(F.max("period_begin"))).first()
    if year is not None:
        year_df = cleaned_df.filter(F.year("period_begin") == year).withColumns(
            calendar_columns("string")
        )
        overwrite_partitions(year_df, table_path, YEAR_FOLDER)
        log.info("refreshed %s in %s", year, table_path)
    return year
