"""Exact top-k maximum inner product search over integer vectors.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard's KD-tree for one block. The first shard is searched before the others, and
each query's k-th score there is used as a lower bound to prune the search of the remaining shards.
Nothing is broadcast, so the query set can be as large as the candidate set.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from rooftally.llm.kdtree import Search, build_tree, iter_leaves
from rooftally.sources.scratch import materialize, materialize_with_metrics

# Target number of vector components (rows * dimensions) per shard or query block.
SHARD_COMPONENTS = 2**20

_MIN_SCORE_SENTINEL = -(2**63)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null if the vector is null or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A candidate with the query's own id is
    excluded, and ties are broken by the smaller id. Rows with a null id, vector or component are
    ignored. Rows are deduplicated by id, keeping the greatest vector. Short and empty vectors are
    zero-padded. Raises ``OverflowError`` if a score might not fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_stats), (candidates, candidate_stats) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    dim = max(query_stats["width"] or 1, candidate_stats["width"] or 1)
    score_bound = (query_stats["largest_sum"] or 0) * (candidate_stats["largest"] or 0)
    if score_bound >= 2**63:
        raise OverflowError(
            "inner products of these vectors may exceed 64 bits; quantize them more coarsely"
        )
    # float64 multiplication is much faster, and is exact for integers below 2**53.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    num_shards = max(1, math.ceil(candidate_stats["rows"] * dim / shard_components))
    num_blocks = max(1, math.ceil(query_stats["rows"] * max(dim, k) / shard_components))

    def search_shards(
        query_df: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        left = query_df.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        right = candidates.withColumn("shard", _hash_partition_id(num_shards)).filter(
            col("shard").between(first_shard, last_shard)
        )
        right = right.withColumn("block", _explode_range(0, num_blocks - 1))
        cogrouped = left.groupBy("shard", "block").cogroup(
            right.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, dim, dtype),
            "query_id bigint, vec_id bigint, score bigint",
        )

    matches = search_shards(queries.withColumn("floor", lit(_MIN_SCORE_SENTINEL)), 0, 0)
    if num_shards > 1:
        matches = materialize(matches)
        lower_bounds = matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        matches = matches.union(
            search_shards(
                queries.join(lower_bounds, "vec_id", "left"), 1, num_shards - 1
            )
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Drop rows with nulls, deduplicate by id, and return the materialized vectors with their metrics.

    The metrics are ``rows`` (count), ``width`` (maximum dimension), ``largest`` (maximum absolute
    component) and ``largest_sum`` (maximum L1 norm).
    """
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    typed_df = valid_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    abs_values = transform("vector", lambda x: F.abs(x.cast("double")))
    return materialize_with_metrics(
        typed_df.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        rows=count("*"),
        width=F.max(size("vector")),
        largest=F.max(array_max(abs_values)),
        largest_sum=F.max(aggregate(abs_values, lit(0.0), lambda acc, x: acc + x)),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _to_matrix(table: pa.Table, dim: int, dtype: type) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), dim), dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, dim: int, dtype: type
) -> pa.Table:
    """Search one shard for one query block. Similar queries are batched, as they tend to visit the same tree nodes."""
    if not len(block) or not len(shard):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    shard = shard.sort_by("vec_id")
    candidate_ids = shard["vec_id"].to_numpy()
    candidates = _to_matrix(shard, dim, dtype)
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block, dim, dtype)
    self_indices = np.where(
        np.isin(query_ids, candidate_ids), np.searchsorted(candidate_ids, query_ids), -1
    )
    lower_bounds = block["floor"].fill_null(_MIN_SCORE_SENTINEL).to_numpy()
    tree, results = build_tree(candidates), []
    for batch in iter_leaves(build_tree(queries)):
        top_k = Search(
            candidates,
            queries[batch],
            self_indices[batch],
            lower_bounds[batch],
            min(k, len(candidate_ids)),
        ).run(tree)
        is_match = top_k.rows < len(candidate_ids)
        columns = {
            "query_id": np.repeat(query_ids[batch], is_match.sum(axis=1)),
            "vec_id": candidate_ids[top_k.rows[is_match]],
            "score": top_k.scores[is_match].astype(np.int64),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)
