"""Queries that inspect and load staged files.

Each load populates a new table in ``<out_dir>/table`` from the staged files ending in ``.parquet``.
If any value fails to convert, the entire file is skipped and the reason is recorded in the load history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftally.functions.keys import SUCCESS_MARKER, file_name, folder, is_data_file
from rooftally.jobs import load as loading
from rooftally.jobs.gate import validate_staged_files
from rooftally.jobs.upkeep import take_back
from rooftally.operators import inventory, validation
from rooftally.operators.skew import LookupTable
from rooftally.sources.files import repartition_for_parsing
from rooftally.sources.payload_stage import PayloadStage, convert_payloads
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.stage import BY_NAME, BY_POSITION, BY_PROJECTION, ColumnMatching
from rooftally.sources.tables import read_table
from rooftally.sources.warehouse import WarehouseTable


def _read_stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_records")


def _read_stage_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_objects")


def _create_empty_table(spark: SparkSession, out_dir: str | None) -> WarehouseTable:
    return WarehouseTable(
        spark, f"{out_dir or new_scratch_path(spark, 'load')}/table"
    ).create()


def _load_and_read_table(
    spark: SparkSession,
    stage: PayloadStage,
    matching: ColumnMatching,
    out_dir: str | None,
) -> DataFrame:
    table = _create_empty_table(spark, out_dir)
    loading.load(stage, table, matching)
    return table.read()


def load_stage_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stage, matching columns by name regardless of case or order, and return the table.

    This is the standard load and the most tolerant of schema drift: missing columns become null
    and unknown columns are ignored.
    """
    return _load_and_read_table(
        spark, PayloadStage(_read_stage_records(spark, data_dir)), BY_NAME, out_dir
    )


def load_stage_by_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stage, selecting each field by its exact name, and return the table.

    This is the explicit alternative to matching by name: a case mismatch yields null. Only
    ``period_begin`` may also be a timestamp, which is truncated to a date.
    """
    return _load_and_read_table(
        spark,
        PayloadStage(_read_stage_records(spark, data_dir)),
        BY_PROJECTION,
        out_dir,
    )


def load_stage_by_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stage, matching columns by position, and return the table.

    Use this for files with nonstandard column names. Each file must have the same column count as the table.
    """
    stage = PayloadStage(
        _read_stage_records(spark, data_dir), _read_stage_objects(spark, data_dir)
    )
    return _load_and_read_table(spark, stage, BY_POSITION, out_dir)


def load_folders_all_or_nothing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the folders with no invalid files, and return the status of every folder.

    Each folder is one batch, so a partial load would silently understate totals.
    """
    stage = PayloadStage(
        _read_stage_records(spark, data_dir), _read_stage_objects(spark, data_dir)
    )
    return loading.summarize_folder_statuses(
        loading.load(
            stage, _create_empty_table(spark, out_dir), on_error="abort_folder"
        )
    )


def reload_timestamp_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover the files that a load skips because their periods are timestamps instead of dates.

    Their rows are restaged in ``<out_dir>/corrected`` with the periods cast to dates, then loaded.
    Returns the loaded rows, each with its source file and row number.
    """
    out_dir = out_dir or new_scratch_path(spark, "reload")
    objects = _read_stage_objects(spark, data_dir)
    table = _create_empty_table(spark, out_dir)
    stage = PayloadStage(
        _read_stage_records(spark, data_dir),
        objects,
        converted_folder=f"{out_dir}/corrected",
    )
    loading.reload_timestamp_files(stage, objects.filter(is_data_file()), table)
    return table.read(with_origin=True).drop("load")


def undo_file_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stage, roll back files in folders without a success marker, and return the table.

    A feed loads files as they appear, even if the job writing them later fails. Rows are removed by
    source file, so identical rows from other files are preserved and nothing is reloaded.
    """
    table = _create_empty_table(spark, out_dir)
    history = loading.load(PayloadStage(_read_stage_records(spark, data_dir)), table)
    complete_folders = (
        _read_stage_objects(spark, data_dir)
        .filter(file_name() == SUCCESS_MARKER)
        .select(folder().alias("folder"))
    )
    take_back(
        table,
        LookupTable(complete_folders, ["folder"]).attach(
            history.withColumn("folder", folder()), "left_anti"
        ),
    )
    return table.read()


def gate_stage_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every staged file without loading it, and report whether the stage as a whole passes.

    Results are written to ``<out_dir>/verdicts`` and all invalid values to ``<out_dir>/errors``,
    so a scheduler can block a load that would skip files.
    """
    stage = PayloadStage(
        _read_stage_records(spark, data_dir), _read_stage_objects(spark, data_dir)
    )
    return validate_staged_files(
        stage, out_dir or new_scratch_path(spark, "gate")
    ).verdicts


def scan_one_staged_file(
    spark: SparkSession, data_dir: str, object_key: str | None = None
) -> DataFrame:
    """Preview one staged file, by default the largest, with columns matched by name.

    Values that fail to convert become null and no rows are dropped. Nothing is written.
    """
    object_key = object_key or inventory.find_largest_file(
        _read_stage_objects(spark, data_dir)
    )
    records = _read_stage_records(spark, data_dir).filter(
        col("object_key") == object_key
    )
    return convert_payloads(repartition_for_parsing(records)).drop(
        "object_key", "faults"
    )


def validate_stage_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that would cause a load by name to skip its file. Nothing is loaded.

    The load history records only the first error per file; this lists them all so they can be fixed together.
    """
    return validation.value_errors(
        convert_payloads(
            repartition_for_parsing(_read_stage_records(spark, data_dir)).filter(
                is_data_file()
            )
        )
    )


def validate_stage_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every schema mismatch between the staged files and the warehouse table.

    Reads only metadata, so it is a quick way to find a writer that changed a column name or type.
    """
    return validation.find_schema_issues(
        repartition_for_parsing(_read_stage_objects(spark, data_dir)).filter(
            is_data_file()
        )
    )


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged object, including non-data files, with its size, timestamp and row count.

    ``matches_pattern`` indicates whether a load would select it, and ``folder_complete`` whether the
    job that wrote its folder completed.
    """
    return inventory.list_stage(
        _read_stage_objects(spark, data_dir), _read_stage_records(spark, data_dir)
    )


def stage_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staged data file that also appear in an earlier file.

    Loads identify files by object key, so rows restaged under a new key would be loaded as
    duplicates.
    """
    return inventory.count_overlapping_rows(_read_stage_records(spark, data_dir))


def reconcile_stage_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stage listing with the bucket's event notifications for each data file.

    The auto-ingest feed loads only files with a Put notification. ``rows_missed`` counts the rows
    that it will never ingest as a result.
    """
    notifications = read_table(spark, data_dir, "stage_notices")
    return inventory.reconcile_notifications(
        _read_stage_objects(spark, data_dir),
        notifications,
        _read_stage_records(spark, data_dir),
    )
