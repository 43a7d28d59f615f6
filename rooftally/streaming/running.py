"""Helpers for running streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rooftally.sources.files import is_complete, overwrite_parquet, read_parquet
from rooftally.sources.scratch import short_lived_scratch


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input available since the last checkpoint, then stop. Raises if the query fails."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``handler``, which must be idempotent as batches can be retried."""

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(handle_with_cleanup).option(
        "checkpointLocation", checkpoint
    )


def write_batch(batch_df: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own partition unless it is already complete, and return the stored rows.

    A completed batch keeps its file names, so a load that watches the directory never ingests it twice.
    Use each directory with only one checkpoint: a new checkpoint restarts batch IDs at 0.
    """
    spark = batch_df.sparkSession
    batch_path = f"{output_dir}/batch={batch_id}"
    if is_complete(spark, batch_path):
        return read_parquet(spark, batch_path, batch_df.schema)
    return overwrite_parquet(batch_df, batch_path)


def read_batches(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read all rows that ``write_batch`` has written to a directory."""
    return read_parquet(spark, output_dir, f"{schema}, batch bigint").drop("batch")
