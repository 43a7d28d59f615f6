"""Queries that read, clean and audit raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.jobs.clean import archive_extract, clean_to_stage, clean_with_quarantine
from rooftally.operators import audits, inference, lines
from rooftally.operators.cleaning import CleaningMode, clean_typed
from rooftally.reports.quality import measure_drift
from rooftally.schema import OBSERVATION_KEYS
from rooftally.sources.extracts import land_extract, read_extract
from rooftally.sources.files import escape_glob, repartition_for_parsing
from rooftally.sources.scratch import materialize, new_scratch_path
from rooftally.sources.tables import read_table


def _read_full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_extract", all_columns=True)


def _land_raw_files(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the extract in the publisher's file format and return the output directory."""
    land_extract(_read_full_extract(spark, data_dir), f"{out_dir}/raw")
    return f"{out_dir}/raw"


def _land_and_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None, reading: CleaningMode
) -> DataFrame:
    out_dir = out_dir or new_scratch_path(spark, f"clean-{reading}")
    clean_to_stage(
        spark, _land_raw_files(spark, data_dir, out_dir), f"{out_dir}/staged", reading
    )
    return spark.read.parquet(escape_glob(f"{out_dir}/staged"))


def clean_extract_inferred(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the extract as gzipped files, clean it using inferred types, and stage it.

    This is the standard way to prepare a monthly extract for loading. It drops rows with a null in a
    core column, removes commas from city names, and adds years and month names. Returns the 28
    columns of ``<out_dir>/staged``, which each run overwrites.
    """
    return _land_and_clean(spark, data_dir, out_dir, "inferred")


def clean_extract_as_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the extract as gzipped files, clean it with values kept as strings, and stage it.

    Intended for exploring an unfamiliar extract: only the two period dates are converted, so
    malformed numbers stay visible. Row and column counts before and after cleaning are written to
    ``<out_dir>/staged/_report.json``.
    """
    return _land_and_clean(spark, data_dir, out_dir, "text")


def scan_extract_inferred(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the extract as gzipped files and read all its columns with inferred types.

    Use this to access the columns that cleaning drops. Inference preserves every row and value, so
    a single unparseable value leaves its column as a string.
    """
    raw_path = _land_raw_files(
        spark, data_dir, out_dir or new_scratch_path(spark, "scan")
    )
    return inference.with_inferred_types(materialize(read_extract(spark, raw_path)))


def archive_raw_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the extract as gzipped files and archive all its columns as strings in ``<out_dir>/archive``.

    Gzip is not splittable, so each file must be read in full by one task. The Parquet copy has the
    same values and supports parallel reads and column pruning.
    """
    out_dir = out_dir or new_scratch_path(spark, "archive")
    return archive_extract(
        spark, _land_raw_files(spark, data_dir, out_dir), f"{out_dir}/archive"
    )


def quarantine_extract_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage valid rows, quarantine the rest, and return each rejected row's missing and malformed columns.

    Every input row is written to ``<out_dir>/staged`` or, unchanged, to ``<out_dir>/quarantine``, so
    rejected rows can be diagnosed and fixed.
    """
    out_dir = out_dir or new_scratch_path(spark, "quarantine")
    rejected = clean_with_quarantine(
        _read_full_extract(spark, data_dir),
        f"{out_dir}/staged",
        f"{out_dir}/quarantine",
    )
    return rejected.select(
        *OBSERVATION_KEYS, "city", "missing_columns", "malformed_columns"
    )


def scan_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the core columns of archived extract files as strings, with each row's source file and line.

    The publisher has changed the order, case and set of columns over time, so every file is
    parsed using its own header.
    """
    return lines.parse_lines(read_table(spark, data_dir, "extract_lines"))


def check_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived extract file for missing or duplicate columns and empty, short or long lines.

    Run this before cleaning to see all of a file's problems at once.
    """
    return lines.validate_files(read_table(spark, data_dir, "extract_lines"))


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract column's inferred type, with value counts by type (integer, decimal, date, etc.).

    Shows why a column that looks numeric is inferred as a string, and how many values cause it.
    """
    return inference.profile_column_types(
        repartition_for_parsing(_read_full_extract(spark, data_dir))
    )


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column's null count, value lengths and approximate distinct count.

    A single pass shows which columns of a new extract are empty, constant or unusually long.
    """
    return inference.profile_columns(
        repartition_for_parsing(_read_full_extract(spark, data_dir))
    )


def extract_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for the raw extract and for each of the three cleaning modes.

    Shows how much data a stricter mode would drop before one is chosen. Nothing is written.
    """
    return audits.size_report(
        repartition_for_parsing(_read_full_extract(spark, data_dir))
    )


def extract_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each measure's distribution drift between the cleaned extract and the warehouse, from 0 to 1.

    Type checks cannot catch a unit change or swapped columns. Investigate a large distance before
    overwriting the table with the extract.
    """
    cleaned = clean_typed(read_table(spark, data_dir, "market_extract"))
    return measure_drift(read_table(spark, data_dir, "market_facts"), cleaned)


def null_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each core column's null count, rows where it is the only null, and the column most often null with it.

    Cleaning drops any row with a null in a core column. This shows which columns cause the drops,
    and how many rows would be retained if one of them were optional.
    """
    return audits.drop_reason_report(read_table(spark, data_dir, "market_extract"))


def null_drop_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and sales dropped due to nulls, per state and property type.

    Includes the mean prices of retained and dropped rows. If dropped rows are cheaper or
    concentrated in certain regions, reports on the cleaned data are biased.
    """
    return audits.drop_bias_report(read_table(spark, data_dir, "market_extract"))


def city_comma_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city names changed by comma removal during cleaning, per state.

    A ``region_ids`` count above one means that different cities share the cleaned name.
    """
    return audits.comma_removal_report(read_table(spark, data_dir, "market_extract"))


def period_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month whose period is missing, unparseable, reversed, not a full month, timestamped, or valid.

    Cleaning does not drop rows for invalid dates, so they would otherwise go unnoticed.
    """
    return audits.period_issue_report(read_table(spark, data_dir, "market_extract"))
