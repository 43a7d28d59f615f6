"""A stage backed by a directory of Parquet files whose schemas may differ."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rooftally.functions.calendar import local_timestamp_sql
from rooftally.functions.keys import DATA_SUFFIX, key_matches
from rooftally.functions.parsing import quoted
from rooftally.schema import to_ddl
from rooftally.sources.catalog import register_external_table
from rooftally.sources.files import escape_glob, empty_dataframe
from rooftally.sources.footers import with_footers
from rooftally.sources.scratch import materialize_with_metrics
from rooftally.sources.stage import (
    MISSING_FILE,
    UNREADABLE_SCHEMA,
    COLUMN_COUNT_MISMATCH,
    StagedBatch,
    ColumnMatching,
    convert_records,
    text_column_name,
)

# Source types that can be cast directly to each target type. Other conversions go through string and are validated.
SAFE_CASTS = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint"),
}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FolderStage:
    """A stage of the files under ``location``, searched recursively, whose names match the glob ``pattern``.

    A file's ``object_key`` is its URI, which must also fully match ``key_regex`` if one is set.
    Set ``one_schema`` for a directory written by a single job to skip reading each file's footer.
    Timezone-aware timestamps are converted to local time in ``time_zone``.

    Spark needs the selected file paths to plan a scan, so files are read sequentially in chunks of
    ``files_per_part`` to bound driver memory.
    """

    spark: SparkSession
    location: str
    pattern: str = f"*{DATA_SUFFIX}"
    one_schema: bool = False
    key_regex: str | None = None
    time_zone: str = "UTC"
    files_per_part: int = 50_000

    def listing(self) -> DataFrame:
        """List each file's ``object_key``, ``size_bytes`` and ``modified_at`` without opening it."""
        return self._list(self.spark.read)

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return the file listing as a stream that emits each file once."""
        return self._list(
            self.spark.readStream.schema(_LISTING_SCHEMA).option(
                "maxFilesPerTrigger", files_per_batch
            )
        )

    def inventory(self) -> DataFrame:
        """Return the file listing with each file's ``file_columns``."""
        return with_footers(self.listing()).drop("found", "layout")

    def keys(self) -> DataFrame:
        """Return the ``object_key`` of each file."""
        return self.listing().select("object_key")

    def selecting(self, key_regex: str) -> "FolderStage":
        """Return a copy of this stage that selects files by regex instead of by glob."""
        return replace(self, pattern="*", key_regex=key_regex)

    def register(self, name: str, column_types: Mapping[str, str]) -> None:
        """Register the location, format and glob as an external table for ``scan_stage`` and SQL queries."""
        if self.key_regex:
            raise ValueError("the catalog can hold a glob, but no regular expression")
        register_external_table(
            self.spark, name, self.location, column_types, pathGlobFilter=self.pattern
        )

    def open(
        self,
        keys_df: DataFrame | None,
        matching: ColumnMatching,
        column_types: Mapping[str, str],
    ) -> StagedBatch:
        """Read the files in ``keys_df`` (all files if None) and convert to ``column_types``. Keys must be unique."""
        if keys_df is None and self.one_schema and not self.key_regex:
            source_df = self._scan(self.spark.read.format("parquet"))
            problem = lit(
                _check_column_count(source_df.schema, matching, column_types)
            ).cast("string")
            records_df = self._convert(source_df, matching, column_types)
            return StagedBatch(
                self.keys().withColumn("problem", problem), lambda: [records_df]
            )

        files_df, metrics = materialize_with_metrics(
            self._with_layouts(keys_df), files=F.count("layout")
        )
        problem = when(~col("found"), MISSING_FILE).when(
            col("layout").isNull(), UNREADABLE_SCHEMA
        )
        schemas = {}
        for layout, schema in self._schemas(files_df):
            schema_error = (
                schema
                if isinstance(schema, str)
                else _check_column_count(schema, matching, column_types)
            )
            if schema_error:
                problem = problem.when(col("layout") == layout, schema_error)
            if isinstance(schema, StructType):
                schemas[layout] = schema
        return StagedBatch(
            files_df.select("object_key", problem.alias("problem")),
            lambda: self._parts(
                files_df, metrics["files"], schemas, matching, column_types
            ),
        )

    def _with_layouts(self, keys_df: DataFrame | None) -> DataFrame:
        """Return each file's ``found`` flag and ``layout``. Files with the same layout can be scanned together."""
        requested_df = self.keys() if keys_df is None else keys_df.select("object_key")
        if not self.one_schema:
            partitioned_df = (
                requested_df
                if keys_df is None
                else requested_df.repartition(
                    self.spark.sparkContext.defaultParallelism
                )
            )
            return with_footers(partitioned_df).drop("file_columns")
        joined_df = requested_df.join(
            self.keys().withColumn("layout", lit("shared")), "object_key", "left"
        )
        return joined_df.withColumn("found", col("layout").isNotNull())

    def _schemas(self, files_df: DataFrame) -> Iterator[tuple[str, StructType | str]]:
        """Yield each layout with the schema inferred from a sample file, or an error message if inference fails."""
        samples_df = (
            files_df.filter(col("layout").isNotNull())
            .groupBy("layout")
            .agg(F.min("object_key"))
        )
        for layout, key in samples_df.toLocalIterator():
            try:
                yield layout, self.spark.read.parquet(
                    _key_to_path(key), recursiveFileLookup=True
                ).schema
            except AnalysisException as error:
                if error.getCondition() == "PATH_NOT_FOUND":
                    raise
                yield layout, f"{UNREADABLE_SCHEMA}: {error.getCondition()}"

    def _parts(
        self,
        files_df: DataFrame,
        count: int,
        schemas: dict[str, StructType],
        matching: ColumnMatching,
        column_types: Mapping[str, str],
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame per chunk of readable files, holding roughly one chunk of paths in memory at a time."""
        if not schemas:
            yield convert_records(
                empty_dataframe(
                    self.spark,
                    f"object_key string, row_no bigint, {to_ddl(column_types)}",
                ),
                matching,
                column_types,
            )
            return
        partitioned_df = files_df.select("layout", "object_key").repartition(
            math.ceil(count / self.files_per_part), "object_key"
        )
        readable_files = (
            row for row in partitioned_df.toLocalIterator() if row["layout"] in schemas
        )
        while chunk := list(islice(readable_files, self.files_per_part)):
            paths_by_layout = defaultdict(list)
            for layout, key in chunk:
                paths_by_layout[layout].append(_key_to_path(key))
            reader = self.spark.read.option("recursiveFileLookup", True)
            source_dfs = (
                reader.schema(schemas[layout]).parquet(*paths)
                for layout, paths in paths_by_layout.items()
            )
            yield reduce(
                DataFrame.unionByName,
                (self._convert(df, matching, column_types) for df in source_dfs),
            )

    def _convert(
        self, df: DataFrame, matching: ColumnMatching, column_types: Mapping[str, str]
    ) -> DataFrame:
        source_types = dict(df.dtypes)
        select_exprs = [
            "_metadata.file_path AS object_key",
            "_metadata.row_index + 1 AS row_no",
        ]
        for (name, target_type), source_column in zip(
            column_types.items(),
            _resolve_source_columns(df.columns, matching, list(column_types)),
            strict=True,
        ):
            expr, source_type = (
                ("NULL", target_type)
                if source_column is None
                else (quoted(source_column), source_types[source_column])
            )
            if source_type == "timestamp":
                expr = local_timestamp_sql(expr, self.time_zone)
                source_type = "timestamp_ntz"
            if target_type in ("string", source_type) or source_type in SAFE_CASTS.get(
                target_type, ()
            ):
                select_exprs.append(f"CAST({expr} AS {target_type}) AS {name}")
            else:
                select_exprs.append(
                    f"CAST({expr} AS string) AS {text_column_name(name)}"
                )
        return convert_records(df.selectExpr(*select_exprs), matching, column_types)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.load(
            escape_glob(self.location),
            pathGlobFilter=self.pattern,
            recursiveFileLookup=True,
        )

    def _list(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        listing_df = self._scan(reader.format("binaryFile")).selectExpr(
            "_metadata.file_path AS object_key",
            "length AS size_bytes",
            f"{local_timestamp_sql('modificationTime', self.time_zone)} AS modified_at",
        )
        return (
            listing_df.filter(key_matches(self.key_regex))
            if self.key_regex
            else listing_df
        )


def scan_stage(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a registered stage, including files added since registration."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _key_to_path(key: str) -> str:
    return escape_glob(unquote(key))


def _check_column_count(
    schema: StructType, matching: ColumnMatching, column_types: Mapping[str, str]
) -> str | None:
    return (
        COLUMN_COUNT_MISMATCH
        if matching.by == "position" and len(schema) != len(column_types)
        else None
    )


def _resolve_source_columns(
    source_columns: list[str], matching: ColumnMatching, target_columns: list[str]
) -> list[str | None]:
    """Return the matching source column for each target column, or None where there is no match."""
    if matching.by == "position":
        return (
            source_columns
            if len(source_columns) == len(target_columns)
            else [None] * len(target_columns)
        )
    normalize = str.lower if matching.by == "name" else str
    source_lookup = {normalize(name): name for name in reversed(source_columns)}
    return [source_lookup.get(normalize(name)) for name in target_columns]
