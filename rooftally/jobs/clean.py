"""Clean raw extracts and write them to the staging area."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from rooftally.operators import cleaning
from rooftally.schema import MEASURE_COLUMNS
from rooftally.sources.extracts import RAGGED_LINE, read_extract
from rooftally.sources.files import (
    overwrite_parquet,
    check_no_input_overwrite,
    write_marker,
)
from rooftally.sources.scratch import materialize_with_metrics, short_lived_scratch

log = logging.getLogger(__name__)

# The latest cleaning report is stored in the staged folder. The leading underscore makes Parquet readers ignore it.
REPORT_FILE = "_report.json"


@dataclass(frozen=True)
class CleaningReport:
    """Row and column counts before and after cleaning, plus the number of lines with too few or too many fields."""

    raw_rows: int
    raw_columns: int
    staged_rows: int
    staged_columns: int
    ragged_rows: int = 0


def clean_to_stage(
    spark: SparkSession,
    raw_path: str,
    staged_path: str,
    mode: cleaning.CleaningMode = "inferred",
    *,
    multi_line: bool = False,
) -> CleaningReport:
    """Clean the gzipped extract at ``raw_path`` and overwrite the Parquet folder ``staged_path``.

    See ``rooftally.operators.cleaning`` for the cleaning modes and ``read_extract`` for
    ``multi_line``. The raw files are decompressed once, and rows are counted during the write.
    """
    raw_df = read_extract(spark, raw_path, multi_line=multi_line)
    input_observation = Observation()
    output_observation = Observation()
    check_no_input_overwrite(raw_df, staged_path)
    ragged_count = count(
        RAGGED_LINE if RAGGED_LINE in raw_df.columns else lit(None)
    ).alias("ragged")
    text_df = cleaning.select_core_text(raw_df, also=[RAGGED_LINE]).observe(
        input_observation, count("*").alias("rows"), ragged_count
    )
    with short_lived_scratch(spark):
        if mode == "inferred":
            # Type inference needs a full pass before filtering, and Parquet is far cheaper to reread than gzip.
            text_df, is_numeric = materialize_with_metrics(
                text_df, **cleaning.all_numeric_aggregates()
            )
            cleaned_df = cleaning.clean_inferred(
                text_df, [name for name in MEASURE_COLUMNS if is_numeric[name]]
            )
        else:
            cleaned_df = cleaning.CLEANING_MODES[mode](text_df)
        overwrite_parquet(
            cleaned_df.observe(output_observation, count("*").alias("rows")),
            staged_path,
        )

    input_metrics = input_observation.get
    raw_columns = len(raw_df.drop(RAGGED_LINE).columns)
    report = CleaningReport(
        input_metrics["rows"],
        raw_columns,
        output_observation.get["rows"],
        len(cleaned_df.columns),
        input_metrics["ragged"],
    )
    write_marker(spark, f"{staged_path}/{REPORT_FILE}", json.dumps(asdict(report)))
    log.log(
        logging.WARNING if report.ragged_rows else logging.INFO,
        "cleaned %s: %s",
        raw_path,
        report,
    )
    return report


def archive_extract(
    spark: SparkSession, raw_path: str, archive_path: str, *, multi_line: bool = False
) -> DataFrame:
    """Archive every column of a gzipped extract as strings in Parquet, which can be scanned in parallel.

    Ragged source lines are preserved intact in ``ragged_line``, so no data is lost.
    """
    return overwrite_parquet(
        read_extract(spark, raw_path, multi_line=multi_line), archive_path
    )


def clean_with_quarantine(
    extract: DataFrame, staged_path: str, quarantine_path: str
) -> DataFrame:
    """Stage valid rows, quarantine the rest with their rejection reasons, and return the quarantined rows."""
    overwrite_parquet(cleaning.clean_typed(extract), staged_path)
    return overwrite_parquet(cleaning.get_rejected_rows(extract), quarantine_path)
