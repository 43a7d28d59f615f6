"""Tests that sharded KD-tree search matches brute-force top-k inner product search."""

import numpy as np
import pytest

from rooftally.llm import queries
from rooftally.llm.kdtree import Search, build_tree
from rooftally.llm.statements import TOP_INNER_PRODUCTS_SQL
from rooftally.llm.vector_search import top_inner_products
from tests.llm.support import sorted_tuples, run_sql
from tests.support import assert_same_rows


@pytest.fixture
def vectors(spark):
    """Return a factory for vector DataFrames with extra columns that collide with the operator's column names."""
    extra_columns = [
        "0 AS shard",
        "0 AS block",
        "0 AS floor",
        "0 AS score",
        "0 AS rank",
        "0 AS query_id",
    ]
    return lambda rows: spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", *extra_columns)


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def test_query_matches_sql(spark, corpus):
    result = queries.top_k_search(spark, corpus)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, run_sql(TOP_INNER_PRODUCTS_SQL, corpus))


@pytest.mark.parametrize(
    ("largest", "shard_components"), [(2, 300), (2, 3000), (50, 3000), (2**30, 3000)]
)
def test_many_shards_with_ties_and_duplicate_vectors(
    vectors, largest, shard_components
):
    matrix = np.random.default_rng(11).integers(-largest, largest + 1, (2000, 3))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -50))
    result = top_inner_products(vectors(rows[::25]), vectors(rows), 7, shard_components)
    assert sorted_tuples(result) == sorted_tuples(
        brute_force_top_k(rows[::25], rows, 7)
    )


def test_edge_case_vectors_and_fewer_than_k_candidates(vectors):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (2, [0, 9]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    result = top_inner_products(vectors(rows), vectors(rows), 20, shard_components=6)
    assert sorted_tuples(result) == sorted_tuples(
        brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_scores_exceeding_int64_raise_overflow_error(vectors):
    overflow_df = vectors([(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_inner_products(overflow_df, overflow_df, 1)


def test_bounding_boxes_and_score_thresholds_prune_most_candidates_in_low_dimensions():
    rng = np.random.default_rng(12)
    points = rng.integers(-1000, 1000, (50_000, 3))
    query_vectors = rng.integers(500, 1000, (50, 3))
    tree = build_tree(points)
    no_exclusions = np.full(50, -1)
    search = Search(
        points, query_vectors, no_exclusions, np.full(50, -(2**63)), 5
    ).run(tree)
    assert np.array_equal(search.scores, -np.sort(-query_vectors @ points.T)[:, :5])
    assert search.products < 0.05 * len(points) * len(query_vectors)
    assert (
        Search(points, query_vectors, no_exclusions, 2 * search.scores[:, 0], 5)
        .run(tree)
        .products
        == 0
    )
