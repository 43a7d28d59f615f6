"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.schema import CORE_COLUMNS, CORE_TYPES, to_ddl
from rooftally.sources.files import escape_glob

TABLE_TYPES = {
    # The latest raw extract, split into fields. Only the core columns are declared.
    "market_extract": dict.fromkeys(CORE_COLUMNS, "string") | {"table_id": "bigint"},
    # Earlier raw extracts, one row per unparsed line.
    "extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    # Current warehouse data, and later updates that have not been loaded yet.
    "market_facts": CORE_TYPES,
    "market_updates": CORE_TYPES,
    # The bucket's inventory, the records in its files as JSON objects, and its event notifications.
    "stage_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "file_columns": "array<struct<col_name: string, col_type: string>>",
    },
    "stage_records": {"object_key": "string", "row_no": "bigint", "payload": "string"},
    "stage_notices": {
        "notice_id": "bigint",
        "object_key": "string",
        "event_name": "string",
        "size_bytes": "bigint",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, all_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if ``all_columns`` is set."""
    reader = spark.read if all_columns else spark.read.schema(to_ddl(TABLE_TYPES[name]))
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream with its declared schema, including files added later."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    path = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
