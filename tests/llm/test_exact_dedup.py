"""Tests that exact deduplication gives the same results on the broadcast and shuffle paths."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from rooftally.llm import queries
from rooftally.llm.exact_dedup import (
    drop_exact_duplicates,
    label_exact_duplicates,
    misra_gries,
)
from rooftally.llm.statements import EXACT_DUPLICATES_SQL
from tests.event_log import measured
from tests.llm.support import sorted_tuples, run_sql
from tests.support import assert_same_rows

ROWS = [
    (7, "a b"),
    (3, "a \t\r\nb"),
    (3, "a\vb"),
    (None, "a  b"),
    (9, " a b"),
    (8, "A b"),
    (6, "a b"),
]
ROWS += [(5, None), (4, ""), (None, "nameless"), (None, "nameless")]


def test_query_matches_sql(spark, corpus):
    assert_same_rows(
        queries.exact_dedup(spark, corpus), run_sql(EXACT_DUPLICATES_SQL, corpus)
    )


@pytest.mark.parametrize("counters", [1, 2, 100])
def test_nulls_ties_and_whitespace(documents, counters):
    labelled_df = label_exact_duplicates(documents(ROWS), counters).drop("text_sha256")
    assert sorted_tuples(labelled_df) == sorted_tuples(
        [(7, 3, 4, False), (3, 3, 4, True), (3, 3, 4, False), (None, 3, 4, False)]
        + [
            (9, 9, 1, True),
            (8, 8, 1, True),
            (6, 6, 1, True),
            (5, 4, 2, False),
            (4, 4, 2, True),
        ]
        + [(None, None, 2, True), (None, None, 2, False)]
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_dedup_keeps_one_full_row_per_text(documents, counters):
    docs = documents(ROWS)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(deduped_df.select("doc_id")) == sorted_tuples(
        zip([3, 9, 8, 6, 4, None])
    )


@pytest.mark.parametrize("doc_id", ["7", "NULL"])
def test_heavily_duplicated_row_is_not_shuffled(spark, doc_id):
    docs = spark.range(6000, numPartitions=4).selectExpr(
        f"CAST({doc_id} AS bigint) AS doc_id", "'a b' AS text"
    )
    with measured(spark) as metrics:
        label_counts = sorted_tuples(
            label_exact_duplicates(docs).groupBy("group_size", "kept").count()
        )
        deduped_rows = drop_exact_duplicates(docs).collect()
    assert (
        label_counts == [(6000, False, 5999), (6000, True, 1)]
        and len(deduped_rows) == 1
    )
    assert metrics.records_shuffled < 100


@pytest.mark.parametrize("seed", range(5))
def test_misra_gries_meets_size_and_error_bounds(seed):
    rng = random.Random(seed)
    digests = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = pa.table({"digest": digests}).to_batches(rng.randint(1, 300))
    summary = {
        row["digest"]: row["weight"]
        for batch in misra_gries(batches, 20)
        for row in batch.to_pylist()
    }
    assert len(summary) <= 20
    for digest, count in Counter(digests).items():
        assert count - len(digests) / 21 <= summary.get(digest, 0) <= count
