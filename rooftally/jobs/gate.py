"""Dry-run load validation that saves all errors and returns a pass/fail result for a scheduler."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from rooftally.operators.validation import value_errors
from rooftally.schema import WAREHOUSE_TYPES
from rooftally.sources.files import overwrite_parquet
from rooftally.sources.scratch import materialize_with_metrics, short_lived_scratch
from rooftally.sources.stage import BY_NAME, ColumnMatching, Stage


class ValidationReport(NamedTuple):
    """Whether every file would load, along with the saved per-file results and value errors."""

    passes: bool
    verdicts: DataFrame
    errors: DataFrame


def validate_staged_files(
    stage: Stage,
    report_path: str,
    matching: ColumnMatching = BY_NAME,
    column_types: Mapping[str, str] = WAREHOUSE_TYPES,
) -> ValidationReport:
    """Validate every staged file and overwrite ``<report_path>/errors`` and ``<report_path>/verdicts``.

    A file's ``verdict`` is ``unreadable`` if its schema is incompatible, ``errors`` if any value would
    fail type conversion, and ``ok`` otherwise. Every invalid value is saved. No warehouse table is touched.
    """
    with short_lived_scratch(stage.spark):
        batch = stage.open(None, matching, column_types)
        errors = overwrite_parquet(batch.gather(value_errors), f"{report_path}/errors")
        row_counts = batch.gather(lambda records: records.groupBy("object_key").count())
        combined_df = batch.files.unionByName(row_counts, True).unionByName(
            errors.select("object_key", "row_no"), True
        )
        verdict = (
            when(count("problem") > 0, "unreadable")
            .when(count("row_no") > 0, "errors")
            .otherwise("ok")
        )
        file_results = combined_df.groupBy("object_key").agg(
            verdict.alias("verdict"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count("row_no").alias("error_count"),
            F.min("row_no").alias("first_error_row"),
        )
        file_results, metrics = materialize_with_metrics(
            file_results, refused=count_if(col("verdict") != "ok")
        )
        passes = not metrics["refused"]
        verdicts = overwrite_parquet(
            file_results.withColumn("stage_passes", lit(passes)),
            f"{report_path}/verdicts",
        )
    return ValidationReport(passes, verdicts, errors)
