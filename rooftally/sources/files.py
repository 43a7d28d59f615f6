"""Parquet I/O, marker files and file metadata for any file system Spark is configured to use."""

import math
import re
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rooftally.functions.keys import DATA_SUFFIX, SUCCESS_MARKER
from rooftally.schema import to_ddl

# Write option that controls whether a completed job writes a success marker.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Compressed input sizes: the minimum worth a shuffle, Spark's default minimum split size, and
# the target size per task.
TINY_BYTES = 256 * 2**10
MIN_SPLIT_BYTES = 4 * 2**20
TASK_BYTES = 64 * 2**20

# Inputs with at least this many files have enough parallelism, so per-file inspection is skipped.
MANY_FILES = 64


class OverwritesInputError(ValueError):
    """A write would overwrite its own input directory."""


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden ones."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file, creating parent directories as needed."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on paths this library generated and wrote during the current run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a success marker from a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(escape_glob(path))
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    partition_field: tuple[str, str],
    values: Collection,
) -> DataFrame:
    """Read the partitions in ``values`` without listing any others. ``partition_field`` is a (column, type) pair."""
    column, dtype = partition_field
    schema = to_ddl({**column_types, column: dtype})
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    existing_values = [
        value
        for value in values
        if filesystem.exists(hadoop_path.suffix(f"/{column}={value}"))
    ]
    if not existing_values:
        return empty_dataframe(spark, schema)
    partition_paths = (
        escape_glob(f"{path}/{column}={value}") for value in existing_values
    )
    df = spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)
    return df.filter(col(column).between(min(existing_values), max(existing_values)))


def check_no_input_overwrite(df: DataFrame, path: str) -> None:
    """Raise ``OverwritesInputError`` if ``df`` reads any files at or under ``path``.

    Spark clears the output directory before computing the result, so those files would be lost.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if not filesystem.exists(hadoop_path):
        return
    # Search the input paths in the JVM, which already holds them, to avoid copying them to Python.
    jvm = df.sparkSession._jvm
    uri = filesystem.makeQualified(hadoop_path).toUri()
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    sorted_files = jvm.java.util.TreeSet(
        jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(input_files)
    )
    for authority in "", f"//{uri.getRawAuthority() or ''}":
        target_uri = f"{uri.getScheme()}:{authority}{uri.getRawPath()}"
        if sorted_files.contains(target_uri) or (
            sorted_files.ceiling(f"{target_uri}/") or ""
        ).startswith(f"{target_uri}/"):
            raise OverwritesInputError(
                f"{path} holds this job's input; write to another folder"
            )


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with Parquet files and a success marker, then read it back."""
    check_no_input_overwrite(df, path)
    df.write.option(SUCCESS_MARKER_SETTING, True).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def overwrite_partitions(
    df: DataFrame, path: str, column: str, *, keep_others: bool = True
) -> None:
    """Overwrite the partitions present in ``df``, or the whole table if ``keep_others`` is false.

    There is no shuffle and each task writes one file per value, so ``column`` should have low cardinality.
    """
    check_no_input_overwrite(df, path)
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.option(SUCCESS_MARKER_SETTING, True).parquet(
        path, mode="overwrite", partitionBy=column
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan that would otherwise leave most cores idle during parsing.

    This applies to inputs with only a few gzip files or Parquet row groups, neither of which is
    splittable. Inputs with enough splits are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Count files in the JVM to avoid fetching a large list of paths into Python.
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) < min(num_cores / 2, MANY_FILES):
        return df
    sizes, split_counts = zip(
        *(_get_size_and_split_count(spark, unquote(uri)) for uri in uris), strict=True
    )
    if sum(split_counts) >= num_cores / 2 or sum(sizes) < TINY_BYTES:
        return df
    tasks_per_core = math.ceil(sum(sizes) / TASK_BYTES / num_cores)
    return df.repartition(tasks_per_core * num_cores)


def _get_size_and_split_count(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and the number of splits that can be read in parallel."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    size = filesystem.getFileStatus(hadoop_path).getLen()
    if size <= MIN_SPLIT_BYTES or not path.endswith(DATA_SUFFIX):
        return size, 1
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        filesystem.getConf(), hadoop_path
    )
    return size, min(math.ceil(size / MIN_SPLIT_BYTES), footer.getBlocks().size())
