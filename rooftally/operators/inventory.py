"""Inventory of staged files and reconciliation against the auto-ingest feed's notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from rooftally.functions.keys import (
    DATA_SUFFIX,
    STAGE_PREFIX,
    SUCCESS_MARKER,
    file_name,
    folder,
    in_stage,
    is_data_file,
)
from rooftally.operators.skew import LookupTable

# Bucket event names for object upload and deletion.
PUT = "Put"
DELETE = "Delete"


def _count_records_per_file(records: DataFrame) -> DataFrame:
    return records.groupBy("object_key").agg(count("*").alias("records"))


def list_stage(
    objects: DataFrame, records: DataFrame, prefix: str = STAGE_PREFIX
) -> DataFrame:
    """List staged objects with row counts, flagging load pattern matches and completed folders."""
    staged = objects.filter(in_stage(prefix)).withColumns(
        {"folder": folder(), "file_name": file_name()}
    )
    completed_folders = staged.filter(col("file_name") == SUCCESS_MARKER).select(
        "folder", lit(True).alias("finished")
    )
    return (
        LookupTable(completed_folders, ["folder"])
        .attach(staged, "left")
        .join(
            _count_records_per_file(records.filter(in_stage(prefix))),
            "object_key",
            "left",
        )
        .select(
            "object_key",
            "folder",
            "file_name",
            "size_bytes",
            "modified_at",
            col("object_key").endswith(DATA_SUFFIX).alias("matches_pattern"),
            col("finished").isNotNull().alias("folder_complete"),
            zeroifnull("records").alias("row_count"),
        )
    )


def find_largest_file(objects: DataFrame, prefix: str = STAGE_PREFIX) -> str | None:
    """Return the key of the largest data file, breaking ties by smallest key, or None if there are no data files."""
    ranked = objects.filter(is_data_file(prefix)).orderBy(
        desc("size_bytes"), "object_key"
    )
    largest = ranked.select("object_key").first()
    return largest.object_key if largest else None


def count_overlapping_rows(records: DataFrame, prefix: str = STAGE_PREFIX) -> DataFrame:
    """Count each data file's rows and how many exactly duplicate a row in a file with a smaller key.

    A file is ``redundant`` if all its rows are such duplicates. Only row hashes are shuffled, and each
    is attributed to the first file that contains it, which avoids pairwise file comparisons.
    """
    digests = records.filter(is_data_file(prefix)).select(
        "object_key", unhex(sha2("payload", 256)).alias("digest")
    )
    occurrences = digests.groupBy("digest", "object_key").agg(count("*").alias("own"))
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(struct("object_key", "own")).alias("first")
    )
    counts = _count_records_per_file(digests).unionByName(
        first_occurrences.select("first.*"), allowMissingColumns=True
    )
    new_row_count = zeroifnull(F.sum("own"))
    return counts.groupBy("object_key").agg(
        F.sum("records").alias("row_count"),
        (F.sum("records") - new_row_count).alias("repeated_rows"),
        (new_row_count == 0).alias("redundant"),
    )


def reconcile_notifications(
    objects: DataFrame,
    notifications: DataFrame,
    records: DataFrame,
    prefix: str = STAGE_PREFIX,
) -> DataFrame:
    """Reconcile staged data files against bucket event notifications.

    An existing file is ``announced`` (has a Put event), ``other_event`` (only other events) or ``unannounced``
    (no events); the feed misses the rows of the last two. A missing file is ``deleted`` or ``vanished``.
    """
    is_put = col("event_name") == PUT
    event_summary = (
        notifications.filter(is_data_file(prefix))
        .groupBy("object_key")
        .agg(
            count_distinct(when(is_put, col("notice_id"))).alias("put_events"),
            F.min(when(is_put, col("received_at"))).alias("first_heard"),
            (
                F.max(when(col("event_name") == DELETE, col("event_time")))
                == F.max("event_time")
            ).alias("deleted"),
        )
    )
    existing = objects.filter(is_data_file(prefix)).select(
        "object_key", lit(True).alias("found")
    )
    status = (
        when(
            col("found").isNull(), when(col("deleted"), "deleted").otherwise("vanished")
        )
        .when(col("put_events") > 0, "announced")
        .when(col("put_events").isNotNull(), "other_event")
        .otherwise("unannounced")
    )
    missed_row_count = when(status.isin("other_event", "unannounced"), col("records"))
    return (
        existing.join(
            _count_records_per_file(records.filter(is_data_file(prefix))),
            "object_key",
            "left",
        )
        .join(event_summary, "object_key", "full")
        .select(
            "object_key",
            status.alias("status"),
            zeroifnull("put_events").alias("put_events"),
            "first_heard",
            zeroifnull(missed_row_count).alias("rows_missed"),
        )
    )
