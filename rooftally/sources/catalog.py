"""Register Parquet directories in the session catalog for SQL and reporting tools."""

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rooftally.functions.parsing import quoted, sql_string_literal
from rooftally.schema import to_ddl
from rooftally.sources.files import escape_glob, qualify_path

# Marks a view as owned by this library and stores the name of its source table.
_SOURCE_PROPERTY = "rooftally.source"


class NameConflictError(ValueError):
    """The name is used by a managed table or a view this library does not own. Neither is ever replaced."""


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    column_types: Mapping[str, str],
    **options: str,
) -> None:
    """Register ``name`` as an external table that recursively reads the Parquet files under ``path``.

    An existing external table with that name is replaced, leaving its files intact. Dropping a managed
    table would delete its data, so that case raises ``NameConflictError`` instead.
    """
    _drop_external_table(spark, name)
    spark.catalog.createTable(
        name,
        path=escape_glob(qualify_path(spark, path)),
        source="parquet",
        schema=StructType.fromDDL(to_ddl(column_types)),
        recursiveFileLookup="true",
        **options,
    )


def publish_partitions(
    spark: SparkSession,
    name: str,
    path: str,
    column_types: Mapping[str, str],
    partition_field: tuple[str, str],
    values: Iterable,
) -> None:
    """Add the partitions in ``values`` to the view ``name``. ``partition_field`` is a (column, type) pair.

    The view exposes only published partitions and the columns in ``column_types``. It is never dropped,
    and switches atomically if the path changes. Name conflicts are handled as in ``register_external_table``.
    """
    column, dtype = partition_field
    source_table = f"{name}_{hashlib.sha256(f'{path} {to_ddl(column_types)}'.encode()).hexdigest()[:12]}"
    current_source = _get_source_property(spark, name)
    if not current_source:
        _drop_external_table(spark, name)
    if current_source != source_table:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_table_name(source_table)} ({to_ddl({**column_types, column: dtype})}) USING parquet "
            f"PARTITIONED BY ({quoted(column)}) LOCATION {sql_string_literal(qualify_path(spark, path))}"
        )
    if partition_specs := " ".join(
        f"PARTITION ({quoted(column)} = {sql_string_literal(str(value))})"
        for value in values
    ):
        spark.sql(
            f"ALTER TABLE {_quote_table_name(source_table)} ADD IF NOT EXISTS {partition_specs}"
        )
    if current_source == source_table:
        return

    query = f"SELECT {', '.join(map(quoted, column_types))} FROM {_quote_table_name(source_table)}"
    properties_clause = (
        f"TBLPROPERTIES ('{_SOURCE_PROPERTY}' = {sql_string_literal(source_table)})"
    )
    if current_source:
        spark.sql(f"ALTER VIEW {_quote_table_name(name)} AS {query}")
        spark.sql(f"ALTER VIEW {_quote_table_name(name)} SET {properties_clause}")
        _drop_external_table(spark, current_source)
    else:
        spark.sql(
            f"CREATE VIEW {_quote_table_name(name)} {properties_clause} AS {query}"
        )


def _get_source_property(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_table_name(name)}").collect()
    ).get(_SOURCE_PROPERTY)


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise NameConflictError(
                f"{name} already exists and is not an external table"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
