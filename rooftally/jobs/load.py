"""Load staged files into the warehouse table.

Each file is loaded atomically and is never silently skipped: every attempted file gets a row in the
table's load history, including the reason if it was not loaded.
"""

import logging
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    format_string,
    lit,
    lower,
    size,
    when,
    zeroifnull,
)

from rooftally.functions.keys import folder
from rooftally.operators.skew import LookupTable
from rooftally.operators.versions import deduplicate_by_key
from rooftally.schema import DATE_COLUMNS
from rooftally.sources.files import empty_dataframe
from rooftally.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)
from rooftally.sources.stage import (
    BY_NAME,
    MISSING_FILE,
    ALL_COLUMNS,
    StagedBatch,
    ColumnMatching,
    Stage,
)
from rooftally.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

OnError = Literal["skip_file", "abort_folder", "abort"]
ON_ERROR = get_args(OnError)


class LoadAbortedError(RuntimeError):
    """Raised when a load with the ``abort`` policy encounters a bad file. The table is left unchanged."""


def load(
    stage: Stage,
    table: WarehouseTable,
    matching: ColumnMatching = BY_NAME,
    *,
    keys: DataFrame | None = None,
    on_error: OnError = "skip_file",
    replace: bool = False,
    expected_rows: int | None = None,
    tried_by: str = "load",
) -> DataFrame:
    """Load all staged files, or those with the given distinct keys, and return this load's history.

    Files that are already loaded are ignored, so the load is idempotent. With ``replace``, the
    files overwrite the whole table, unless they yield no rows.

    A file is bad if it is unreadable or any of its values fails type conversion. ``on_error`` then
    rejects that file (``skip_file``), every file in its folder (``abort_folder``), or the whole load
    (``abort``, which raises ``LoadAbortedError``). A row count that differs from ``expected_rows`` raises
    ``CountMismatchError`` and leaves the table unchanged. ``tried_by`` identifies the job in the history.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    pending_load = table.begin_load(replace=replace)
    observation = Observation()
    with short_lived_scratch(table.spark):
        if (existing_keys := pending_load.held_keys()) is not None:
            keys = _exclude_existing_keys(
                stage.keys() if keys is None else keys, existing_keys
            )
        batch = stage.open(keys, matching, table.types)
        file_statuses = _build_file_history(batch, on_error).withColumn(
            "tried_by", lit(tried_by)
        )
        count_exprs = count("*").alias("files"), count_if(~_is_loaded()).alias(
            "refused"
        )
        history = pending_load.record(
            file_statuses.observe(
                observation, *count_exprs, F.sum("rows_loaded").alias("rows")
            )
        )

        metrics, rejected_files, parts = (
            observation.get,
            history.filter(~_is_loaded()),
            batch.parts(),
        )
        if not metrics["files"]:
            return empty_dataframe(table.spark, history.schema)
        if metrics["refused"] and on_error == "abort":
            first_rejected = rejected_files.orderBy("object_key").first()
            raise LoadAbortedError(
                f"{metrics['refused']} bad file(s), first {first_rejected.object_key}: {first_rejected.reason}"
            )
        if metrics["refused"]:
            log.warning(
                "%s leaves out %s of %s files; see its history",
                table.name,
                metrics["refused"],
                metrics["files"],
            )
            rejected_lookup = LookupTable(
                rejected_files.select("object_key"), ["object_key"]
            )
            parts = (rejected_lookup.attach(records, "left_anti") for records in parts)
        if metrics["rows"] or expected_rows or not replace:
            pending_load.write(parts).commit(expected_rows)
            return history
    log.warning("%s keeps its content, because no staged row can be loaded", table.name)
    return materialize(history)


def catch_up(
    stage: Stage,
    table: WarehouseTable,
    key_regex: str,
    matching: ColumnMatching = BY_NAME,
) -> DataFrame:
    """Load files that fully match ``key_regex`` and that no earlier load found, and return this load's history.

    Use this to recover from lost file notifications. Skipped and rolled-back files are not retried.
    """
    selected_stage = stage.selecting(key_regex)
    missed_keys = selected_stage.keys().join(
        table.history().filter(col("status") != "missing"), "object_key", "left_anti"
    )
    with short_lived_scratch(table.spark):
        return load(
            selected_stage,
            table,
            matching,
            keys=materialize(missed_keys),
            tried_by="catch_up",
        )


def reload_timestamp_files(
    stage: Stage, inventory: DataFrame, table: WarehouseTable
) -> DataFrame:
    """Load the files in ``inventory`` that have timestamp period columns, truncating those to dates.

    A regular load skips these files because dropping the time component could mask a data error.
    """

    def is_timestamp_period(column: Column) -> Column:
        return lower(column["col_name"]).isin(*DATE_COLUMNS) & (
            column["col_type"] == "timestamp"
        )

    keys = inventory.filter(exists("file_columns", is_timestamp_period)).select(
        "object_key"
    )
    return load(
        stage, table, ColumnMatching("name", cut_timestamps=DATE_COLUMNS), keys=keys
    )


def get_latest_file_statuses(table: WarehouseTable) -> DataFrame:
    """Return the latest load history record for each file."""
    return deduplicate_by_key(table.history(), ["object_key"], ["load"]).drop("load")


def summarize_folder_statuses(history: DataFrame) -> DataFrame:
    """Aggregate the history of an ``abort_folder`` load by folder."""
    is_bad = col("status").isin("skipped", "missing")
    return history.groupBy(folder().alias("folder")).agg(
        when(bool_or(is_bad), "aborted").otherwise("loaded").alias("status"),
        count("*").alias("file_count"),
        count_if(is_bad).alias("bad_files"),
        F.min(when(is_bad, col("object_key"))).alias("first_bad_file"),
        F.sum("rows_staged").alias("rows_staged"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )


def _is_loaded() -> Column:
    return col("status") == "loaded"


def _exclude_existing_keys(keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the keys that are not yet loaded. Existing keys are sorted, so a range filter skips reading most of them."""
    keys, key_range = materialize_with_metrics(
        keys.select("object_key"), first=F.min("object_key"), last=F.max("object_key")
    )
    existing_in_range = existing_keys.filter(
        col("object_key").between(key_range["first"], key_range["last"])
    )
    return keys.join(existing_in_range, "object_key", "left_anti")


def _format_row_error(row_no: Column, error: Column) -> Column:
    bad_value_message = format_string(
        "'%s' in %s is no %s",
        error["bad_value"],
        error["column_name"],
        error["expected_type"],
    )
    message = when(
        error["column_name"] == ALL_COLUMNS, "the record is no JSON object"
    ).otherwise(bad_value_message)
    return concat(lit("row "), row_no.cast("string"), lit(": "), message)


def _get_counts_and_first_errors(records: DataFrame) -> DataFrame:
    """Return a ``count`` row per file, plus a row for its ``first`` error, if any. Only invalid records are sorted."""
    invalid_records = records.filter(size("faults") > 0)
    first_errors = invalid_records.groupBy("object_key").agg(
        expr("min(struct(row_no, get(faults, 0) AS fault)) AS first")
    )
    return (
        records.groupBy("object_key")
        .count()
        .unionByName(first_errors, allowMissingColumns=True)
    )


def _build_file_history(batch: StagedBatch, on_error: OnError) -> DataFrame:
    """Build one load history row per file, reading only the data columns that can fail conversion."""
    combined_df = batch.gather(_get_counts_and_first_errors).unionByName(
        batch.files, allowMissingColumns=True
    )
    file_stats = combined_df.groupBy("object_key").agg(
        zeroifnull(F.sum("count")).alias("rows_staged"),
        F.max("problem").alias("problem"),
        F.min("first").alias("first"),
    )
    reason = coalesce(
        "problem", _format_row_error(col("first.row_no"), col("first.fault"))
    )
    status = (
        when(col("problem") == MISSING_FILE, "missing")
        .when(reason.isNotNull(), "skipped")
        .otherwise("loaded")
    )
    file_statuses = file_stats.select(
        "object_key", status.alias("status"), reason.alias("reason"), "rows_staged"
    )
    if on_error == "abort_folder":
        file_statuses = _abort_bad_folders(materialize(file_statuses))
    return file_statuses.withColumn(
        "rows_loaded", when(_is_loaded(), col("rows_staged")).otherwise(0)
    )


def _abort_bad_folders(file_statuses: DataFrame) -> DataFrame:
    file_statuses = file_statuses.withColumn("folder", folder())
    first_bad_files = (
        file_statuses.filter(~_is_loaded())
        .groupBy("folder")
        .agg(F.min("object_key").alias("culprit"))
    )
    status_updates = {
        "status": when(_is_loaded() & col("culprit").isNotNull(), "aborted").otherwise(
            col("status")
        ),
        "reason": coalesce(
            "reason", concat(lit("its folder holds the bad file "), "culprit")
        ),
    }
    return (
        LookupTable(first_bad_files, ["folder"])
        .attach(file_statuses, "left")
        .withColumns(status_updates)
    )
