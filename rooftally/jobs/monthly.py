"""Monthly pipeline: land, clean and load the extract, then reconcile the row counts."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from rooftally.jobs.clean import clean_to_stage
from rooftally.jobs.load import load
from rooftally.sources.extracts import land_extract
from rooftally.sources.files import read_marker, write_marker
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.warehouse import CountMismatchError, WarehouseTable

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class RunReport:
    """Row counts at each step of a run."""

    raw_rows: int
    staged_rows: int
    loaded_rows: int
    ragged_rows: int = 0


def run_month(
    extract: DataFrame | str,
    home: str,
    table: WarehouseTable,
    run_id: str,
    *,
    replace: bool = False,
    multi_line: bool = False,
    retry_seconds: float = 4.0,
) -> RunReport:
    """Clean an extract, stage it in ``<home>/staged`` and load it into the table.

    ``extract`` is a path to gzipped files, or a DataFrame that is first landed in ``<home>/raw``. It
    contains the full history, so appending it duplicates earlier months; ``replace`` loads it into a
    recreated table instead, even if cleaning drops every row. Nothing is committed unless all staged
    rows have been written.

    A failed step is retried once, and a second failure ends the run. Rerunning with the
    same ``run_id`` resumes from the first incomplete step.
    """
    spark = table.spark
    raw_path = extract if isinstance(extract, str) else f"{home}/raw"
    staged_path = f"{home}/staged"
    counts: Counts = {}

    def land() -> Counts:
        if isinstance(extract, DataFrame):
            land_extract(extract, raw_path)
        return {}

    def clean() -> Counts:
        report = clean_to_stage(
            spark, raw_path, staged_path, "typed", multi_line=multi_line
        )
        return asdict(report) | {
            "earlier_rows": (
                0 if replace or not table.load_count() else table.read().count()
            )
        }

    def load_and_check() -> Counts:
        staged_rows = counts["staged_rows"]
        if staged_rows:
            stage = FolderStage(spark, staged_path, one_schema=True)
            load(
                stage,
                table,
                on_error="abort",
                replace=replace,
                expected_rows=staged_rows,
            )
        elif replace or not table.exists():
            table.create()
        # An earlier attempt may have already committed the load, so take the row count from the table.
        loaded_rows = table.read().count() - counts["earlier_rows"]
        if loaded_rows != staged_rows:
            raise CountMismatchError(
                f"{staged_rows} rows were staged, but {loaded_rows} were loaded"
            )
        return {"loaded_rows": loaded_rows}

    for step in (land, clean, load_and_check):
        marker_path = f"{home}/runs/{run_id}/{step.__name__}.json"
        result = read_marker(spark, marker_path)
        if not result:
            result = json.dumps(_run_with_retry(step, retry_seconds))
            write_marker(spark, marker_path, result)
        counts.update(json.loads(result))

    report = RunReport(
        counts["raw_rows"],
        counts["staged_rows"],
        counts["loaded_rows"],
        counts["ragged_rows"],
    )
    log.info("run %s: %s", run_id, report)
    return report


def _run_with_retry(step: Callable[[], Counts], retry_seconds: float) -> Counts:
    try:
        return step()
    except Exception:
        log.warning(
            "step %s failed and is tried once more", step.__name__, exc_info=True
        )
    time.sleep(retry_seconds)
    return step()
