"""Spark execution metrics for a block of code, collected from the test session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

# Verbose event types that no test uses.
UNUSED_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@dataclass
class ExecutionMetrics:
    """Input and shuffle write record counts, and the executed physical plans."""

    records_read: int = 0
    records_shuffled: int = 0
    plans: str = ""


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")

    def flush_and_get_size() -> int:
        spark.range(0).count()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return log_path.stat().st_size

    metrics = ExecutionMetrics()
    start_offset = flush_and_get_size()
    yield metrics
    size = flush_and_get_size() - start_offset
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in map(json.loads, log_file.read(size).splitlines()):
            metrics.plans += event.get("physicalPlanDescription", "")
            if task_metrics := event.get("Task Metrics"):
                metrics.records_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.records_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
