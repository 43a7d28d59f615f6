"""Maintenance jobs that rewrite the warehouse table: compaction, file rollback and schema evolution.

Each job writes a new version and validates its row count before replacing the old one. A failed
job therefore leaves the table unchanged and is safe to retry.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import finite
from rooftally.functions.parsing import as_text, empty_as_null, parse_column
from rooftally.jobs.load import get_latest_file_statuses
from rooftally.operators.skew import LookupTable
from rooftally.operators.versions import deduplicate_by_key
from rooftally.schema import CORE_TYPES, OBSERVATION_KEYS, WAREHOUSE_TYPES
from rooftally.sources.scratch import short_lived_scratch
from rooftally.sources.warehouse import ORIGIN_TYPES, WarehouseTable


def compact(table: WarehouseTable) -> None:
    """Compact many small incremental loads into a single load with full-sized files.

    Rows and their lineage are unchanged, and the load history keeps each file's latest status. Only old
    data files written by this table instance are deleted; ``superseded_folders`` lists the rest.
    """
    df = table.read(with_origin=True)
    _rewrite_table(
        table, df.hint("rebalance"), get_latest_file_statuses(table), df.count()
    )
    table.remove_own_superseded_rows()


def take_back(table: WarehouseTable, keys_df: DataFrame) -> int:
    """Delete the rows loaded from files with the given ``object_key`` values and return the deleted row count.

    The load history marks those files as ``taken_back``, with their row counts in ``rows_staged``, and
    a later load may ingest them again. Files that are not currently loaded are ignored.
    """
    status_df = get_latest_file_statuses(table)
    with short_lived_scratch(table.spark):
        loaded_df = status_df.filter(col("status") == "loaded").join(
            keys_df.select("object_key"), "object_key", "left_semi"
        )
        rollback_files = LookupTable(
            loaded_df.selectExpr("object_key", "rows_loaded AS rows_leaving"),
            ["object_key"],
        )
        if not rollback_files.row_count:
            return 0
        (deleted_count,) = rollback_files.table.agg(F.sum("rows_leaving")).first()
        updates = {
            "tried_by": "undo",
            "status": "taken_back",
            "reason": "its rows were taken back",
            "rows_loaded": 0,
        }
        history_df = rollback_files.attach(status_df, "left").withColumns(
            {
                name: when(all_not_null("rows_leaving"), value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        df = table.read(with_origin=True)
        _rewrite_table(
            table,
            rollback_files.attach(df, "left_anti"),
            history_df,
            df.count() - deleted_count,
        )
    return deleted_count


def add_columns_and_backfill(
    table: WarehouseTable, extract_df: DataFrame, new_columns: Mapping[str, str]
) -> None:
    """Add extract columns to the table with the given types and backfill them for existing rows.

    Each row takes all its new values from one matching extract row: the latest published, with ties broken
    by the greatest values in the new columns. Empty, unparseable and non-finite values become null, and
    unmatched rows get nulls. Columns that were already added are backfilled again.
    """
    if conflicts := [
        name
        for name in new_columns
        if name.lower() in (*WAREHOUSE_TYPES, *ORIGIN_TYPES, "load")
    ]:
        raise ValueError(
            f"the table has these columns of its own: {', '.join(conflicts)}"
        )
    types = {
        name: CORE_TYPES[name] for name in (*OBSERVATION_KEYS, "last_updated")
    } | dict(new_columns)

    def finite_or_null(name: str) -> Column:
        return (finite(name) if types[name] == "double" else col(name)).alias(name)

    raw_df = extract_df.select(
        *(empty_as_null(as_text(name)).alias(name) for name in types)
    )
    typed_df = raw_df.select(
        *(parse_column(name, dtype).alias(name) for name, dtype in types.items())
    ).select(*map(finite_or_null, types))
    latest_df = deduplicate_by_key(
        typed_df.filter(all_not_null(*OBSERVATION_KEYS)),
        OBSERVATION_KEYS,
        ["last_updated"],
    )
    df = table.read(with_origin=True).drop(*new_columns)
    with short_lived_scratch(table.spark):
        lookup = LookupTable(latest_df.drop("last_updated"), OBSERVATION_KEYS)
        _rewrite_table(
            table,
            lookup.attach(df, "left"),
            get_latest_file_statuses(table),
            df.count(),
            new_columns,
        )


def _rewrite_table(
    table: WarehouseTable,
    df: DataFrame,
    history_df: DataFrame,
    row_count: int,
    new_columns: Mapping[str, str] | None = None,
) -> None:
    pending_load = table.begin_load(replace=True)
    pending_load.types.update(new_columns or {})
    pending_load.record(history_df)
    pending_load.write([df]).commit(expected_rows=row_count)
