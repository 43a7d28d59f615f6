"""Test the skew-handling operators against brute-force results and check their query plans."""

import gzip
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr

from rooftally.operators.cleaning import clean_typed
from rooftally.operators.components import connected_components
from rooftally.operators.neighbours import VISITORS_PER_TASK, find_nearest_neighbours
from rooftally.operators.ordered import (
    OrderedGroups,
    RangePartitionedGroups,
    apply_to_ordered_groups,
)
from rooftally.operators.skew import BROADCAST_BYTES_SETTING, LookupTable, find_hot_keys
from rooftally.plans import extracts, reports, stage
from rooftally.sources.extracts import read_extract
from rooftally.sources.scratch import CHECKPOINT_SETTING, get_scratch_root
from rooftally.sources.tables import read_table
from tests.support import assert_same_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and every other key has at most ten rows."""
    return spark.range(3000, numPartitions=8).select(
        "id", expr("if(id % 3 = 0, 0, 1 + id div 15)").alias("key")
    )


def test_small_lookup_is_broadcast(spark, skewed, capsys):
    assert find_hot_keys(skewed, ["key"]) is None
    assert "BroadcastHashJoin" in get_query_plan(
        LookupTable(spark.range(5).toDF("key"), ["key"]).attach(skewed), capsys
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_salted_and_matches_unsalted_join(spark, skewed, capsys, how):
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "string(id) AS label")
    joined_df = LookupTable(lookup_df, ["key"]).attach(skewed, how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    plan = get_query_plan(joined_df, capsys)
    assert "_salt" in plan
    assert "Broadcast" not in plan


def test_large_lookup_with_nearly_every_key_filters_without_a_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "1000")
    df = session.range(3000).selectExpr("nullif(id % 500, 7) AS key", "id")
    lookup_df = session.range(495).toDF("key")
    matched_df = LookupTable(lookup_df, ["key"]).keep_matching(df)
    assert_same_rows(matched_df, df.join(lookup_df, "key", "left_semi"))
    assert "hashpartitioning" not in get_query_plan(matched_df, capsys)


@pytest.mark.usefixtures("as_if_huge")
def test_range_partitioned_groups_match_standard_windows(skewed):
    captured_groups = []

    def apply_windows(df, groups):
        captured_groups.append(groups)
        df = groups.with_adjacent(df, "before", col("id"))
        df = groups.with_adjacent(
            df.filter("id % 700 < 300"), "after", col("id"), ahead=True
        )
        return groups.with_aggregates(
            groups.with_running_sums(df, through=col("id")), size=count("*")
        )

    result_df = apply_to_ordered_groups(
        skewed, ["key"], "id", apply_windows, sized_by=skewed
    )
    assert [type(groups) for groups in captured_groups] == [
        OrderedGroups,
        RangePartitionedGroups,
    ]
    assert max(np.diff([0, *captured_groups[1].cuts, 3000])) <= 60
    assert_same_rows(result_df, apply_windows(skewed, OrderedGroups(["key"], "id")))


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1500, node) for node in range(1000, 2000)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (7777, 7777)]
    result = connected_components(
        spark.createDataFrame(chain + star + ring, "a bigint, b bigint")
    ).collect()
    components = [range(301), range(1000, 2000), range(-3, 0)]
    assert sorted(map(tuple, result)) == sorted(
        (node, nodes[0], len(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize("visitors_per_task", [VISITORS_PER_TASK, 20])
def test_nearest_neighbours_are_exact_across_cells(
    spark, monkeypatch, visitors_per_task
):
    monkeypatch.setattr(
        "rooftally.operators.neighbours.VISITORS_PER_TASK", visitors_per_task
    )
    rng = random.Random(3)
    groups = {
        "cloud": [[rng.gauss(0, 1) ** 3 for _ in range(3)] for _ in range(900)],
        "grid with ties": [
            [float(rng.randint(0, 5)) for _ in range(3)] for _ in range(400)
        ],
        "copies and a line": [[1.0, 1.0, 1.0]] * 200
        + [[0.0, 0.0, float(step)] for step in range(100)],
        "one far point": [[0.0, rng.random(), rng.random()] for _ in range(200)]
        + [[-1e6, 0.0, 0.0]],
        "three": [[0.0, 0.0, float(step)] for step in range(3)],
        "alone": [[0.0, 0.0, 0.0]],
    }
    rows = [
        (group, point_id, vector)
        for group, vectors in groups.items()
        for point_id, vector in enumerate(vectors)
    ]
    points_df = spark.createDataFrame(
        rows, "group string, id bigint, vector array<double>"
    )
    expected = []
    for group, point_id, vector in rows:
        distances = np.linalg.norm(np.array(groups[group]) - vector, axis=1)
        neighbour_ids = [
            int(other_id)
            for other_id in np.argsort(distances, kind="stable")[:6]
            if other_id != point_id
        ][:5]
        for rank, other_id in enumerate(neighbour_ids, start=1):
            expected.append(
                (group, point_id, rank, other_id, pytest.approx(distances[other_id]))
            )
    actual = find_nearest_neighbours(
        points_df, dimensions=3, count=5, cell_points=30
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(make_cluster_session({}))


def test_reports_prune_columns_and_push_down_filters_and_limits(
    spark, given_tables, capsys
):
    plan = get_query_plan(reports.top_cities_by_price(spark, given_tables), capsys)
    assert "GreaterThan(median_sale_price,0.0)" in plan
    assert "median_ppsf" not in plan
    assert "row_number(), 10, Partial" in plan


def test_latest_snapshot_applies_window_group_limit_before_shuffle(
    spark, given_tables, capsys
):
    assert "row_number(), 1, Partial" in get_query_plan(
        reports.latest_market_snapshot(spark, given_tables), capsys
    )


def test_single_large_gzip_file_is_repartitioned_but_multiple_files_are_not(
    spark, tmp_path, capsys
):
    cores = spark.sparkContext.defaultParallelism
    rng = random.Random(7)
    content = gzip.compress(
        "\n".join(["number", *(str(rng.random()) for _ in range(40_000))]).encode()
    )
    for i in range(cores):
        (tmp_path / f"{i}.tsv.gz").write_bytes(content)
    assert "Exchange" not in get_query_plan(read_extract(spark, str(tmp_path)), capsys)
    single_file_plan = get_query_plan(
        read_extract(spark, str(tmp_path / "0.tsv.gz")), capsys
    )
    assert (f"RoundRobinPartitioning({cores})" in single_file_plan) == (cores > 2)


def test_cleaning_does_not_shuffle(spark, given_tables, capsys):
    assert "Exchange" not in get_query_plan(
        clean_typed(read_table(spark, given_tables, "market_extract")), capsys
    )


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (stage.validate_stage_values, "from_json("),
        (extracts.scan_extract_files, "regexp_extract_all("),
    ],
)
def test_each_record_is_parsed_once(spark, given_tables, capsys, query, parser):
    assert get_query_plan(query(spark, given_tables), capsys).count(parser) == 1
