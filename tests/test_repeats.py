"""Tests for counting duplicate observations: single-shuffle execution, skew handling and edge cases."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import broadcast

from rooftally.operators.versions import find_duplicate_observations
from rooftally.schema import MEASURE_COLUMNS, OBSERVATION_KEYS
from tests.event_log import measured
from tests.made_up import make_fact

LATER = datetime(2024, 9, 1)


def collect_duplicate_report(df):
    duplicates = find_duplicate_observations(df).collect()
    return sorted(
        (row.table_id, row.row_count, row.publications, row.value_sets, row.kind)
        for row in duplicates
    )


def test_each_row_is_shuffled_once(spark, frame):
    df = frame([make_fact(table_id=i // 2, homes_sold=float(i)) for i in range(1000)])
    with measured(spark) as metrics:
        assert collect_duplicate_report(df) == [
            (table_id, 2, 1, 2, "conflict") for table_id in range(500)
        ]
    assert metrics.records_shuffled < 1200


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, frame):
    duplicates_df = (
        spark.range(20_000, numPartitions=4)
        .crossJoin(broadcast(frame([make_fact()])))
        .drop("id")
    )
    df = duplicates_df.unionByName(
        frame([make_fact(table_id=2), make_fact(table_id=2, last_updated=LATER)])
    )
    with measured(spark) as metrics:
        assert collect_duplicate_report(df) == [
            (1, 20_000, 1, 1, "copy"),
            (2, 2, 2, 1, "resent"),
        ]
    assert metrics.records_shuffled < 100


@pytest.mark.parametrize("plan", ["spark", "as_if_huge"])
def test_edge_case_counts_match_for_regular_and_hot_keys(request, frame, plan):
    request.getfixturevalue(plan)
    null_measures = dict.fromkeys(MEASURE_COLUMNS)
    later_update = {"last_updated": LATER}
    observations = [
        [null_measures, null_measures | {"city": None}],
        [{"inventory": 0.0}, {"inventory": -0.0}, {"inventory": -0.0} | later_update],
        [{"inventory": nan}, {"inventory": -nan} | later_update],
        [{"inventory": nan}, {"inventory": None}, {"inventory": inf}, null_measures],
        [
            {"homes_sold": None, "inventory": 1.0},
            {"homes_sold": 1.0, "inventory": None} | later_update,
        ],
        [{"inventory": 2.0}, {"inventory": 1.0}, {"inventory": 1.0} | later_update],
    ]
    rows = [
        make_fact(table_id=i, **overrides)
        for i, variants in enumerate(observations)
        for overrides in variants
    ]
    rows += [make_fact(**{name: None}) for name in (*OBSERVATION_KEYS, "last_updated")]
    assert collect_duplicate_report(
        frame(
            [
                *rows * 15,
                make_fact(table_id=8),
                make_fact(table_id=9),
                make_fact(table_id=9),
            ]
        )
    ) == [
        (0, 30, 1, 1, "copy"),
        (1, 45, 2, 1, "resent"),
        (2, 30, 2, 1, "resent"),
        (3, 60, 1, 4, "conflict"),
        (4, 30, 2, 2, "revised"),
        (5, 45, 2, 2, "conflict"),
        (9, 2, 1, 1, "copy"),
    ]
    assert collect_duplicate_report(frame([])) == []
