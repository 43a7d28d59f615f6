"""Automatic ingestion of staged files, driven by directory listing or event notifications.

Both feeds delegate to the batch load job. Loaded files are tracked in the table's load history rather
than the checkpoint, so ingestion is idempotent across batch retries and checkpoint loss.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from rooftally.functions.keys import STAGE_PREFIX, is_data_file
from rooftally.jobs.load import get_latest_file_statuses, load
from rooftally.operators.inventory import PUT
from rooftally.sources.folder_stage import FolderStage
from rooftally.sources.stage import BY_NAME, ColumnMatching, Stage
from rooftally.sources.warehouse import WarehouseTable
from rooftally.streaming.running import for_each_batch, read_batches, write_batch

_NOTIFIED_FILES_SCHEMA = "object_key string, first_put timestamp_ntz"


def watch_folder(
    stage: FolderStage,
    table: WarehouseTable,
    checkpoint: str,
    matching: ColumnMatching = BY_NAME,
    files_per_batch: int = 10_000,
) -> DataStreamWriter:
    """Load each new file in the stage. The stream contains file names, never file contents."""

    def load_batch(files_df: DataFrame, _: int) -> None:
        load(
            stage, table, matching, keys=files_df.select("object_key"), tried_by="feed"
        )

    return for_each_batch(stage.arrivals(files_per_batch), load_batch, checkpoint)


def filter_put_notifications(
    notifications_df: DataFrame, prefix: str = STAGE_PREFIX
) -> DataFrame:
    """Return the ``object_key`` and ``event_time`` of each Put notification for a data file in the stage."""
    return notifications_df.filter(
        (col("event_name") == PUT) & is_data_file(prefix)
    ).select("object_key", "event_time")


@dataclass(frozen=True)
class NotificationFeed:
    """Loads data files in response to Put notifications. Stores its own state under ``home``."""

    stage: Stage
    table: WarehouseTable
    home: str
    matching: ColumnMatching = BY_NAME
    prefix: str = STAGE_PREFIX

    def follow(self, notifications_df: DataFrame) -> DataStreamWriter:
        """Consume a notification stream. A skipped or missing file is retried on its next Put notification."""
        return for_each_batch(
            filter_put_notifications(notifications_df, self.prefix),
            self._load_batch,
            f"{self.home}/checkpoint",
        )

    def history(self) -> DataFrame:
        """Return each notified file's ``first_put``, and the ``status`` and ``rows_loaded`` of its latest load attempt."""
        notified_df = read_batches(
            self.table.spark, f"{self.home}/announced", _NOTIFIED_FILES_SCHEMA
        )
        first_puts_df = notified_df.groupBy("object_key").agg(
            F.min("first_put").alias("first_put")
        )
        return first_puts_df.join(
            get_latest_file_statuses(self.table).select(
                "object_key", "status", "rows_loaded"
            ),
            "object_key",
        )

    def _load_batch(self, put_events_df: DataFrame, batch_id: int) -> None:
        files_df = put_events_df.groupBy("object_key").agg(
            F.min("event_time").alias("first_put")
        )
        notified_df = write_batch(files_df, f"{self.home}/announced", batch_id)
        load(
            self.stage,
            self.table,
            self.matching,
            keys=notified_df.select("object_key"),
            tried_by="feed",
        )
