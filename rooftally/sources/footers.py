"""Read schemas from Parquet footers in parallel, without scanning row data."""

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from rooftally.shipping import runs_in_tasks

_FOOTER_TYPES = {
    "found": pa.bool_(),
    "file_columns": pa.list_(
        pa.struct([("col_name", pa.string()), ("col_type", pa.string())])
    ),
    "layout": pa.string(),
}

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _spark_type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)


def _read_footer(
    filesystem: fs.FileSystem, path: str
) -> tuple[bool, list | None, str | None]:
    """Return whether the file exists and, if it is valid Parquet, its columns and physical schema fingerprint.

    Storage errors do not imply an invalid file, so they propagate and let Spark retry the task.
    """
    try:
        with filesystem.open_input_file(path) as file:
            size = file.size()
            footer_length = int.from_bytes(file.read_at(4, max(size - 8, 0)), "little")
            is_parquet = (
                footer_length + 12 <= size and file.read_at(4, size - 4) == b"PAR1"
            )
            footer = (
                file.read_at(footer_length + 8, size - footer_length - 8)
                if is_parquet
                else b""
            )
    except FileNotFoundError:
        return False, None, None
    try:
        parquet_schema = parquet.read_metadata(pa.BufferReader(footer)).schema
        arrow_schema = parquet_schema.to_arrow_schema()
    except (pa.ArrowException, OSError):
        return True, None, None
    layout = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in parquet_schema
    ]
    fingerprint = hashlib.sha256(repr(layout).encode()).hexdigest()[:32]
    return (
        True,
        [(field.name, _spark_type_name(field.type)) for field in arrow_schema],
        fingerprint,
    )


@runs_in_tasks
def _append_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem_cache = {}

    def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
        parsed_uri = urlsplit(uri)
        root_uri = f"{_ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)}://{parsed_uri.netloc}/"
        if root_uri not in filesystem_cache:
            filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = filesystem_cache[root_uri]
        return filesystem, base_path.rstrip("/") + unquote(parsed_uri.path)

    for batch in batches:
        footers = [
            _read_footer(*resolve_uri(uri)) for uri in batch["object_key"].to_pylist()
        ]
        for index, (name, dtype) in enumerate(_FOOTER_TYPES.items()):
            batch = batch.append_column(
                name, pa.array([footer[index] for footer in footers], dtype)
            )
        yield batch


def with_footers(files_df: DataFrame) -> DataFrame:
    """Add Parquet footer metadata for each file URI in ``object_key``.

    ``found`` indicates whether the file exists. ``file_columns`` lists its column names and types, and
    ``layout`` is its schema fingerprint; both are null if the file is not valid Parquet. Files with the
    same ``layout`` can be read in one scan.
    """
    footer_ddl = "found boolean, file_columns array<struct<col_name: string, col_type: string>>, layout string"
    return files_df.mapInArrow(
        _append_footers, f"{files_df.schema.toDDL()}, {footer_ddl}"
    )
