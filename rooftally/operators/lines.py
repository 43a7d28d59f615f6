"""Parse and validate lines from multiple extract files, using each file's own header.

The input has ``file_name``, ``line_no`` and ``line_text``; a file's lowest-numbered line is its header.
Headers are joined onto the distributed lines, so a large file is never collected into one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    col,
    count,
    get,
    lower,
    size,
    struct,
    transform,
    when,
)

from rooftally.functions.arrays import index_of, string_array
from rooftally.functions.delimited import split_fields, unquote
from rooftally.functions.parsing import empty_as_null
from rooftally.operators.skew import LookupTable
from rooftally.schema import CORE_COLUMNS
from rooftally.sources.files import repartition_for_parsing


def _parse_header_names(line: Column | str) -> Column:
    return transform(split_fields(line), lambda field: lower(unquote(field)))


def _join_sorted_names(names: Column) -> Column:
    return array_join(array_sort(array_distinct(names)), ",")


def _missing_columns(names: str) -> Column:
    return _join_sorted_names(array_except(string_array(CORE_COLUMNS), names))


def _is_header_candidate(lines: DataFrame) -> Column:
    """Return a predicate that matches every header and few other lines, so only those need sorting."""
    (max_header_line_no,) = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .agg(F.max("line_no"))
        .first()
    )
    return col("line_no") <= max_header_line_no


def parse_file_headers(lines: DataFrame) -> LookupTable:
    """Return each file's header line number, core column positions (-1 if absent) and missing columns."""
    header_candidates = lines.filter(_is_header_candidate(lines))
    headers = header_candidates.groupBy("file_name").agg(
        F.min(struct("line_no", "line_text")).alias("header")
    )
    parsed_headers = headers.select(
        "file_name",
        "header.line_no",
        _parse_header_names("header.line_text").alias("names"),
    )
    table = parsed_headers.select(
        "file_name",
        col("line_no").alias("header_line"),
        transform(
            string_array(CORE_COLUMNS), lambda name: index_of("names", name)
        ).alias("positions"),
        _missing_columns("names").alias("missing_columns"),
    )
    return LookupTable(table, ["file_name"])


def parse_lines(lines: DataFrame, headers: LookupTable | None = None) -> DataFrame:
    """Parse the core columns as strings from every non-empty line after the header.

    Names match case-insensitively, and a duplicate name resolves to its first occurrence. A value is
    null if its column is missing from the header, the line is too short or the field is empty.
    """
    headers = headers or parse_file_headers(lines)
    data_lines = headers.attach(
        repartition_for_parsing(lines).filter(col("line_text") != "")
    ).filter(col("line_no") > col("header_line"))

    def extract_core_values(fields: Column) -> Column:
        values = transform("positions", lambda position: unquote(get(fields, position)))
        return transform(values, empty_as_null)

    # Passing the fields to a lambda splits each line once, instead of once per column.
    parsed = data_lines.withColumn(
        "core", transform(array(split_fields("line_text")), extract_core_values)[0]
    )
    return parsed.selectExpr(
        "file_name",
        "line_no",
        *(f"core[{i}] AS {name}" for i, name in enumerate(CORE_COLUMNS)),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing and duplicate header names, and its counts of empty, short and long lines.

    A file is ``usable`` if its header has every core column and no duplicate names.
    """
    # First aggregate lines by field count, using 0 for an empty line. That leaves a few rows
    # per file, from which the header can be found without a second scan.
    field_count = when(col("line_text") == "", 0).otherwise(
        size(split_fields("line_text"))
    )
    header_candidate = when(_is_header_candidate(lines), struct("line_no", "line_text"))
    line_counts = (
        repartition_for_parsing(lines)
        .groupBy(
            "file_name", field_count.alias("width"), header_candidate.alias("early")
        )
        .agg(count("*").alias("lines"))
        .withColumn("header", F.min("early").over(Window.partitionBy("file_name")))
        .select(
            "file_name",
            "width",
            (col("lines") - col("early").eqNullSafe(col("header")).cast("int")).alias(
                "lines"
            ),
            _parse_header_names("header.line_text").alias("names"),
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    width = col("width")
    expected_width = size("names")
    file_stats = line_counts.groupBy("file_name", "names").agg(
        count_lines_where(width > 0).alias("data_lines"),
        count_lines_where(width == 0).alias("empty_lines"),
        count_lines_where((width > 0) & (width < expected_width)).alias("short_lines"),
        count_lines_where(width > expected_width).alias("long_lines"),
    )
    duplicate_names = F.filter(
        "names", lambda name, index: index_of("names", name) < index
    )
    report = file_stats.select(
        "file_name",
        expected_width.alias("header_fields"),
        _missing_columns("names").alias("missing_columns"),
        _join_sorted_names(duplicate_names).alias("repeated_columns"),
        "data_lines",
        "empty_lines",
        "short_lines",
        "long_lines",
    )
    return report.withColumn(
        "usable", (col("missing_columns") == "") & (col("repeated_columns") == "")
    )
