"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

1. Recursively partition the space at quantiles until no cell exceeds a maximum number of points.
2. Find each point's neighbours within its own cell. This gives an upper bound on its search radius.
3. Search only the other cells that lie within that radius.

Work per point is bounded by the cell size. Identical points cannot be separated by a split, so they
share a single query, and only the few with the smallest ids are kept as candidate neighbours.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rooftally.functions.arrays import index_of
from rooftally.operators.distances import find_nearest_candidates
from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize

MAX_POINTS_PER_CELL = 1024
MAX_BUCKETS_PER_SPLIT = 8

# A cell's points are replicated to one task per this many queries from other cells.
VISITORS_PER_TASK = 2**16

# The number of quantiles from which an oversized cell's split points are chosen.
_QUANTILES = 64

_CELL_KEYS = ["group", "cell"]
_POINT_KEYS = ["group", "id"]


def find_nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    count: int,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours in its group, ordered by Euclidean distance and then id.

    ``points`` has a non-null ``group``, a bigint ``id`` that is unique within the group, and a finite
    ``vector``; it is read twice. Returns ``group``, ``id``, ``rank``, ``other_id`` and ``distance``.
    """
    # Search for one extra neighbour, because a point also matches itself.
    k = count + 1
    nearest_by_vector = LookupTable(
        _find_nearest_per_vector(points, dimensions, k, max(cell_points, k)),
        ["group", "vector"],
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["other_id"] != col("id")),
        1,
        count,
    )
    ranked = nearest_by_vector.attach(points).select(
        *_POINT_KEYS, posexplode(neighbours).alias("index", "other")
    )
    return ranked.select(
        *_POINT_KEYS,
        (col("index") + 1).alias("rank"),
        "other.other_id",
        "other.distance",
    )


def _top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, ranked in ``place``. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def _find_nearest_per_vector(
    points: DataFrame, dimensions: int, k: int, cell_points: int
) -> DataFrame:
    """Return the sorted ``nearest`` points for each ``group`` and distinct ``vector``."""
    candidates = _top_n_per_key(points, ["group", "vector"], ["id"], k)
    partitioned, levels = _partition_into_cells(candidates, dimensions, cell_points)
    is_query = col("place") == 1
    query_point = struct("id", "vector", _padded_search_radius().alias("reach"))
    queries = partitioned.filter(is_query).drop("place")
    cells = partitioned.groupBy(*_CELL_KEYS).agg(
        collect_list(struct("id", "vector")).alias("residents"),
        collect_list(when(is_query, query_point)).alias("seekers"),
    )
    matches = find_nearest_candidates(cells, k)
    if levels:
        matches = materialize(matches)
        cross_cell_queries = _find_cells_within_radius(
            _tighten_search_radius(queries, matches, k), levels
        )
        # Batch queries by their source cell, so a hot cell gets many small blocks.
        query_blocks = cross_cell_queries.groupBy(*_CELL_KEYS, "home").agg(
            collect_list(query_point).alias("seekers")
        )
        matches = matches.union(
            find_nearest_candidates(
                _join_cell_points(materialize(query_blocks), cells), k
            )
        )
    top_k = _top_n_per_key(matches, _POINT_KEYS, ["distance", "other_id"], k).groupBy(
        *_POINT_KEYS
    )
    nearest = top_k.agg(
        sort_array(collect_list(struct("distance", "other_id"))).alias("nearest")
    )
    return queries.join(nearest, _POINT_KEYS).select("group", "vector", "nearest")


def _join_cell_points(query_blocks: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each query block to its target cell's points (``residents``), salting hot cells across tasks."""
    task_counts = query_blocks.groupBy(*_CELL_KEYS).agg(
        ceil(F.sum(size("seekers")) / VISITORS_PER_TASK).alias("tasks")
    )
    hot_cells = LookupTable(task_counts.filter(col("tasks") > 1), _CELL_KEYS)
    num_tasks = coalesce("tasks", lit(1))
    salted = hot_cells.attach(query_blocks, "left").select(
        *_CELL_KEYS, "seekers", pmod(xxhash64("home"), num_tasks).alias("task")
    )
    all_salts = explode(sequence(lit(0), num_tasks - 1)).alias("task")
    return salted.join(
        hot_cells.attach(cells, "left").select(*_CELL_KEYS, "residents", all_salts),
        [*_CELL_KEYS, "task"],
    )


def _padded_search_radius() -> Column:
    """Add a tolerance to ``reach`` so floating-point error cannot exclude a neighbour on the boundary."""
    return col("reach") * (1 + 1e-9) + 1e-12


def _bucket_index(coordinate: Column) -> Column:
    """Return the index of the bucket that contains a coordinate on the cell's split axis."""
    return size(F.filter("cuts", lambda split_point: split_point < coordinate))


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_points: int
) -> tuple[DataFrame, list[LookupTable]]:
    """Assign each point a ``cell``, a path of bucket indices, and return the splits made at each level.

    A point's initial search radius (``reach``) is the diagonal of the last oversized cell that contained it.
    """
    points = materialize(points.withColumns({"cell": lit(""), "reach": lit(math.inf)}))
    levels = []
    while (
        oversized := _find_oversized_cells(points, dimensions, cell_points)
    ).row_count:
        levels.append(_choose_split_points(points, oversized, cell_points))
        bucket = when(col("axis").isNotNull(), _bucket_index(get("vector", "axis")))
        updates = {
            "cell": concat_ws("/", "cell", bucket),
            "reach": coalesce("diagonal", "reach"),
        }
        points = materialize(
            levels[-1]
            .attach(points, "left")
            .withColumns(updates)
            .select(*points.columns)
        )
    return points, levels


def _find_oversized_cells(
    points: DataFrame, dimensions: int, cell_points: int
) -> LookupTable:
    """Return the ``size``, ``diagonal``, widest ``axis`` and range on that axis for each cell with too many points."""
    axes = [col("vector")[axis] for axis in range(dimensions)]
    bounding_boxes = points.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("size"),
        array(*map(F.min, axes)).alias("lows"),
        array(*map(F.max, axes)).alias("highs"),
    )
    widths = zip_with("highs", "lows", lambda high, low: high - low)
    axis = index_of(widths, array_max(widths))
    oversized = bounding_boxes.filter(col("size") > cell_points).select(
        *_CELL_KEYS,
        "size",
        sqrt(aggregate(widths, lit(0.0), lambda acc, width: acc + width * width)).alias(
            "diagonal"
        ),
        axis.alias("axis"),
        get("lows", axis).alias("low"),
        get("highs", axis).alias("high"),
    )
    return LookupTable(oversized, _CELL_KEYS)


def _choose_split_points(
    points: DataFrame, oversized: LookupTable, cell_points: int
) -> LookupTable:
    """Choose split points (``cuts``) along each oversized cell's axis that give buckets of roughly equal size."""
    fractions = expr(
        f"array({', '.join(f'{i / _QUANTILES}D' for i in range(_QUANTILES))})"
    )
    cells = oversized.attach(points).groupBy(*oversized.table.columns)
    quantiles = cells.agg(
        percentile_approx(get("vector", "axis"), fractions, 1_000).alias("quantiles")
    )
    # Targeting a size below the limit avoids an extra level when the quantiles are slightly off.
    num_buckets = least(
        ceil(col("size") / (0.8 * cell_points)), lit(MAX_BUCKETS_PER_SPLIT)
    )

    def get_split_point(index: Column) -> Column:
        quantile = get("quantiles", (index * _QUANTILES / num_buckets).cast("int"))
        # Splitting at the maximum separates no points, whereas splitting low in the range always does.
        return when(quantile < col("high"), quantile).otherwise(
            expr("low + (high - low) / 4")
        )

    split_points = array_distinct(
        transform(sequence(lit(1), num_buckets - 1), get_split_point)
    )
    return LookupTable(
        quantiles.select(*_CELL_KEYS, "diagonal", "axis", split_points.alias("cuts")),
        _CELL_KEYS,
    )


def _tighten_search_radius(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Reduce the search radius (``reach``) of queries with at least ``k`` matches in their own cell."""
    max_distances = matches.groupBy(*_POINT_KEYS).agg(
        when(F.count("*") >= k, F.max("distance")).alias("farthest")
    )
    return (
        queries.join(max_distances, _POINT_KEYS)
        .withColumn("reach", least("reach", "farthest"))
        .drop("farthest")
    )


def _find_cells_within_radius(
    queries: DataFrame, levels: list[LookupTable]
) -> DataFrame:
    """Return one row per query and ``cell`` within its search radius, excluding its own cell (``home``)."""
    coordinate = get("vector", "axis")
    radius = _padded_search_radius()
    buckets = when(
        col("axis").isNotNull(),
        sequence(
            _bucket_index(coordinate - radius), _bucket_index(coordinate + radius)
        ),
    )
    query_cells = queries.withColumns({"home": col("cell"), "cell": lit("")})
    for level in levels:
        exploded = level.attach(query_cells, "left").withColumn(
            "part", explode_outer(buckets)
        )
        query_cells = exploded.withColumn(
            "cell", concat_ws("/", "cell", "part")
        ).select(*query_cells.columns)
    return query_cells.filter(col("cell") != col("home"))
