"""Tests that corpus query plans avoid cross joins and task skew from hot keys."""

import pytest
from pyspark.sql.functions import col, sha2, when

from rooftally.llm.__main__ import QUERIES, main
from rooftally.llm.exact_dedup import drop_exact_duplicates
from rooftally.llm.simhash import label_near_duplicates
from tests.event_log import measured
from tests.support import data_dir

QUERIES_WITHOUT_PYTHON = {"secret_scan", "line_dedup", "source_mix"}


@pytest.mark.parametrize("name", [query.__name__ for query in QUERIES])
def test_cli_writes_result_without_cross_joins(spark, tmp_path, name):
    with measured(spark) as metrics:
        main([name, data_dir("sf0.001"), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() >= 200
    assert (
        "CartesianProduct" not in metrics.plans
        and "NestedLoopJoin" not in metrics.plans
    )
    assert "BatchEvalPython" not in metrics.plans
    assert any(
        keyword in metrics.plans for keyword in ("Arrow", "Pandas", "ExistingRDD")
    ) == (name not in QUERIES_WITHOUT_PYTHON)


@pytest.mark.parametrize("operator", [drop_exact_duplicates, label_near_duplicates])
def test_heavily_duplicated_text_is_not_shuffled(spark, operator):
    text = when(col("id") < 50, sha2(col("id").cast("string"), 256)).otherwise(
        "the same again"
    )
    docs = spark.range(20_000, numPartitions=4).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    with measured(spark) as metrics:
        operator(docs).write.format("noop").mode("overwrite").save()
    assert metrics.records_shuffled < 1000
