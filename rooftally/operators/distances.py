"""Pairwise distances between two bounded blocks of points, computed with NumPy on the executors."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftally.shipping import runs_in_tasks


def _unpack_points(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    points = block.values
    return points.field("id").to_numpy(), points.field(
        "vector"
    ).flatten().to_numpy().reshape(len(points), -1)


@runs_in_tasks
def _find_nearest_in_batches(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, queries, candidates in zip(
            batch["group"], batch["seekers"], batch["residents"], strict=True
        ):
            (query_ids, query_vectors), (candidate_ids, candidate_vectors) = (
                _unpack_points(queries),
                _unpack_points(candidates),
            )
            distances = np.sqrt(
                sum(
                    np.subtract.outer(a, b) ** 2
                    for a, b in zip(query_vectors.T, candidate_vectors.T, strict=True)
                )
            )
            kth = min(count, len(candidate_ids)) - 1
            search_radius = queries.values.field("reach").to_numpy()
            max_distance = np.minimum(
                np.partition(distances, kth, axis=1)[:, kth], search_radius
            )
            query_idx, candidate_idx = np.nonzero(distances <= max_distance[:, None])
            yield pa.record_batch(
                {
                    "group": pa.repeat(group, len(query_idx)),
                    "id": query_ids[query_idx],
                    "other_id": candidate_ids[candidate_idx],
                    "distance": distances[query_idx, candidate_idx],
                }
            )


def find_nearest_candidates(blocks: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest candidates for each query point in a block, including ties.

    Query points (``seekers``) and candidates (``residents``) are arrays of ``id`` and ``vector`` structs.
    Candidates outside a query's radius (``reach``) are excluded. Returns ``group``, ``id``, ``other_id`` and ``distance``.
    """
    group_type = blocks.schema["group"].dataType.simpleString()
    return blocks.select("group", "seekers", "residents").mapInArrow(
        partial(_find_nearest_in_batches, count=count),
        f"group {group_type}, id bigint, other_id bigint, distance double",
    )
