"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and supports
column pruning. Jobs delete their intermediate results when they finish. Results that back a returned
DataFrame must be kept; use a retention policy to expire the directories of finished applications.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rooftally.sources.files import overwrite_parquet, remove

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rooftally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared scratch root."""
    path = f"{get_scratch_root(spark)}/rooftally-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _temporary_folders.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the paths that ``new_scratch_path`` generates on this thread within the block, and delete them on exit."""
    tracked_paths: list[str] = []
    token = _temporary_folders.set(tracked_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in tracked_paths:
            remove(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back to avoid recomputation."""
    return overwrite_parquet(rows, new_scratch_path(rows.sparkSession, "scratch"))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn``, then delete the intermediate results it created."""
    output_path = new_scratch_path(spark, "scratch")
    with short_lived_scratch(spark):
        return overwrite_parquet(build_fn(), output_path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
