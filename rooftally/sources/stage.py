"""The common interface for stages, and conversion of staged values to the table's column types."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    size,
    when,
)

from rooftally.functions.parsing import STAGE_TYPE_PATTERNS, parse_column
from rooftally.sources.files import read_parquet
from rooftally.sources.scratch import new_scratch_path

# Reasons for rejecting a file before its values are validated.
MISSING_FILE = "the file does not exist"
UNREADABLE_SCHEMA = "the file has no readable schema"
COLUMN_COUNT_MISMATCH = "the file's number of columns differs from the table's"

# Placeholder column name for errors that apply to an entire record or file.
ALL_COLUMNS = "*"

_CONVERSION_ERRORS_TYPE = (
    "array<struct<column_name: string, expected_type: string, bad_value: string>>"
)


@dataclass(frozen=True)
class ColumnMatching:
    """Strategy for mapping file columns to table columns."""

    by: Literal["name", "exact_name", "position"]
    cut_timestamps: tuple[str, ...] = ()
    """Date columns that also accept timestamps, which are truncated to dates."""


BY_NAME = ColumnMatching("name")
BY_POSITION = ColumnMatching("position")
BY_PROJECTION = ColumnMatching("exact_name", cut_timestamps=("period_begin",))


class StagedBatch(NamedTuple):
    """A batch of staged files opened for loading."""

    files: DataFrame
    """One row per file: ``object_key``, and a ``problem`` if the entire file is rejected."""

    parts: Callable[[], Iterable[DataFrame]]
    """Returns the records in one or more parts, with ``object_key``, ``row_no``, the table's columns and ``faults``."""

    def gather(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each part and union the results. A file never spans multiple parts."""
        results = map(transform, self.parts())
        first_df = next(results)
        second_df = next(results, None)
        if second_df is None:
            return first_df
        scratch_path = new_scratch_path(first_df.sparkSession, "gathered")
        for result_df in chain([first_df, second_df], results):
            result_df.write.parquet(scratch_path, mode="append")
        return read_parquet(first_df.sparkSession, scratch_path, first_df.schema)


class Stage(Protocol):
    """A staging location for files to be loaded."""

    spark: SparkSession

    def keys(self) -> DataFrame:
        """Return the ``object_key`` of each file eligible for loading."""

    def selecting(self, key_regex: str) -> "Stage":
        """Return a stage at the same location that selects files whose key fully matches ``key_regex``."""

    def open(
        self,
        keys_df: DataFrame | None,
        matching: ColumnMatching,
        types: Mapping[str, str],
    ) -> StagedBatch:
        """Read the files in ``keys_df``, or all files if None, with the given column types. Keys must be distinct."""


def check_file_schema(matching: ColumnMatching, types: Mapping[str, str]) -> Column:
    """Validate ``file_columns`` and return the rejection reason, or null if the schema is accepted."""
    reason = when(col("file_columns").isNull(), UNREADABLE_SCHEMA)
    return (
        reason.when(size("file_columns") != len(types), COLUMN_COUNT_MISMATCH)
        if matching.by == "position"
        else reason
    )


def select_requested_files(files_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Look up each requested key in ``files_df``, setting ``problem`` to ``MISSING_FILE`` for unmatched keys."""
    requested_df = keys_df.select("object_key").join(
        files_df.withColumn("found", lit(True)), "object_key", "left"
    )
    return requested_df.withColumn(
        "problem", when(col("found"), col("problem")).otherwise(MISSING_FILE)
    ).drop("found")


def text_column_name(name: str) -> str:
    """Return the name of the raw text column that ``convert_records`` expects for a table column."""
    return f"_text_{name}"


def _conversion_error(
    condition: str, column_name: str, expected_type: str, bad_value: str
) -> Column:
    return expr(
        f"if({condition}, struct('{column_name}', '{expected_type}', {bad_value} AS bad_value), NULL)"
    )


def convert_records(
    raw_df: DataFrame, matching: ColumnMatching, types: Mapping[str, str]
) -> DataFrame:
    """Convert raw staged values to the typed records of a ``StagedBatch``.

    ``raw_df`` must have ``object_key``, ``row_no``, and every table column either in its target type or
    as text in the column given by ``text_column_name``. Values that fail to parse become null and are
    reported in ``faults`` with their ``column_name``, ``expected_type`` and ``bad_value``. A record
    whose optional ``unreadable`` flag is set is also reported there, as a record-level error.
    """
    parsed_columns, errors = {}, []
    if "unreadable" in raw_df.columns:
        errors.append(
            _conversion_error("unreadable", ALL_COLUMNS, "object", "string(NULL)")
        )
    for name, data_type in types.items():
        text_column = text_column_name(name)
        if text_column not in raw_df.columns:
            continue
        parsed_columns[name] = parse_column(text_column, data_type, STAGE_TYPE_PATTERNS)
        if name in matching.cut_timestamps:
            parsed_columns[name] = coalesce(
                parsed_columns[name],
                parse_column(text_column, "timestamp_ntz", STAGE_TYPE_PATTERNS).cast(
                    "date"
                ),
            )
        if data_type != "string":
            errors.append(
                _conversion_error(
                    f"{text_column} IS NOT NULL AND {name} IS NULL",
                    name,
                    data_type,
                    text_column,
                )
            )
    error_array = array_compact(array(*errors)) if errors else array()
    return raw_df.withColumns(parsed_columns).select(
        "object_key",
        "row_no",
        *types,
        error_array.cast(_CONVERSION_ERRORS_TYPE).alias("faults"),
    )
