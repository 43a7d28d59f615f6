"""Dry-run validation that reports why a load would skip a file, without modifying any table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    explode_outer,
    inline_outer,
    lit,
    lower,
    transform,
    when,
)

from rooftally.functions.arrays import string_array, lookup_by_name
from rooftally.schema import WAREHOUSE_TYPES
from rooftally.sources.stage import ALL_COLUMNS


def value_errors(records: DataFrame) -> DataFrame:
    """Return one row per value in the converted records that is invalid for its column."""
    # Plain inline would add a filter on the array, causing every record to be parsed again.
    errors = records.select("object_key", "row_no", inline_outer("faults"))
    return errors.filter(col("column_name").isNotNull())


def find_schema_issues(
    objects: DataFrame, types: Mapping[str, str] = WAREHOUSE_TYPES
) -> DataFrame:
    """Return one row per file and column where ``file_columns`` differs from the table schema.

    Name matching ignores case and order. The ``issue`` is ``missing``, ``extra``, ``timestamp_for_date``
    or ``type_differs``; a file without a schema gets a single ``unreadable`` row.
    """
    name = col("column_name")
    table_columns = string_array(types)
    table_types = string_array(
        data_type.removesuffix("_ntz") for data_type in types.values()
    )
    file_schemas = objects.select(
        "object_key",
        transform("file_columns", lambda column: lower(column["col_name"])).alias(
            "names"
        ),
        col("file_columns.col_type").alias("types"),
    )
    columns = file_schemas.withColumn(
        "column_name", explode_outer(array_union("names", table_columns))
    ).withColumns(
        {
            "file_type": lookup_by_name(name, "names", "types"),
            "table_type": lookup_by_name(name, table_columns, table_types),
        }
    )
    file_type = col("file_type")
    table_type = col("table_type")
    issue = (
        when(col("names").isNull(), "unreadable")
        .when(table_type.isNull(), "extra")
        .when(array_position("names", name) == 0, "missing")
        .when((table_type == "date") & (file_type == "timestamp"), "timestamp_for_date")
        .when(~file_type.eqNullSafe(table_type), "type_differs")
    )
    return columns.select(
        "object_key",
        coalesce(name, lit(ALL_COLUMNS)).alias("column_name"),
        issue.alias("issue"),
        file_type,
        table_type,
    ).filter(col("issue").isNotNull())
