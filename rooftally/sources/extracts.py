"""Read and write raw extracts: gzipped TSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rooftally.functions.parsing import quoted
from rooftally.operators.skew import LookupTable
from rooftally.sources.files import (
    exists,
    check_no_input_overwrite,
    repartition_for_parsing,
    write_marker,
)
from rooftally.sources.scratch import materialize

# The publisher's file format. Leading and trailing whitespace is significant.
CSV_OPTIONS = {
    "header": True,
    "sep": "\t",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marks a directory written by this library, whose files are known to have balanced quotes.
LANDED_MARKER = "_LANDED"

# Corrupt record column: holds the raw text of records with too few or too many fields.
RAGGED_LINE = "ragged_line"


def land_extract(extract_df: DataFrame, raw_path: str) -> None:
    """Write an extract as gzipped TSV files, overwriting ``raw_path``.

    Gzip is not splittable, so multiple files are written to allow parallel reads. All values round-trip
    through ``read_extract`` unchanged, except that empty strings become null.
    """
    check_no_input_overwrite(extract_df, raw_path)
    repartition_for_parsing(extract_df).write.csv(
        raw_path, mode="overwrite", compression="gzip", emptyValue="", **CSV_OPTIONS
    )
    write_marker(extract_df.sparkSession, f"{raw_path}/{LANDED_MARKER}")


def read_extract(
    spark: SparkSession, raw_path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read an extract as string columns, taking column names from the header.

    Publisher files are parsed as one row per line, so an unclosed quote corrupts only that line. They
    also get a ``ragged_line`` column, which is null unless a record has too few or too many fields.
    Multiline quoted values are always supported in directories written by ``land_extract``; other
    inputs require ``multi_line``.

    A header mismatch between files fails the read instead of shifting values into the wrong
    columns. Use ``read_lines`` for archives with inconsistent headers.
    """
    is_landed = exists(spark, f"{raw_path}/{LANDED_MARKER}")
    options = CSV_OPTIONS | {
        "multiLine": is_landed or multi_line,
        "enforceSchema": False,
    }
    raw_df = spark.read.csv(raw_path, **options)
    if is_landed:
        return repartition_for_parsing(raw_df)
    schema = StructType([*raw_df.schema, StructField(RAGGED_LINE, StringType())])
    checked_df = spark.read.csv(
        raw_path, schema, columnNameOfCorruptRecord=RAGGED_LINE, **options
    )
    # Reference every column to prevent pruning: the parser only checks the field count when all are read.
    ragged_line = when(
        col(RAGGED_LINE).isNotNull(),
        coalesce(RAGGED_LINE, *map(quoted, raw_df.columns)),
    )
    return repartition_for_parsing(checked_df.withColumn(RAGGED_LINE, ragged_line))


def read_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read all files under a path as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    Generated IDs are consecutive within each file block read by a task, so line numbers are derived
    from per-block line counts without sorting any file.
    """
    lines_df = materialize(
        spark.read.text(raw_path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.max("line_id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - col("last_id")).alias("shift")
    )
    joined_df = LookupTable(offsets_df, ["file_name", "block"]).attach(lines_df)
    return joined_df.select(
        "file_name", (col("line_id") + col("shift")).alias("line_no"), "line_text"
    )
