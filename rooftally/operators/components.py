"""Connected components of a graph, computed by randomised contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours. With a
new hash seed per iteration, each component shrinks by a constant fraction on average, so even a
long chain converges in a logarithmic number of iterations, each on fewer edges than the last. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    ``edges`` must have two non-null columns of the same type. Edge direction, duplicates and
    self-loops are ignored, so only nodes connected to another node are returned.
    """
    merge_history: list[LookupTable] = []
    edges = edges.toDF("node", "other")
    while True:
        canonical_edges = edges.select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.filter(col("node") != col("other")).distinct(),
            edges=count("*"),
        )
        if not metrics["edges"]:
            break
        merge_targets = _compute_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merge_targets)
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, merge_targets), merge_targets
        )

    members = (
        _resolve_final_targets(merge_history)
        if merge_history
        else edges.toDF("node", "target")
    )
    components = members.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        LookupTable(components, ["target"])
        .attach(members)
        .select("node", "component", "size")
    )


def _compute_merge_targets(edges: DataFrame, seed: int) -> LookupTable:
    """Map each ``node`` to the ``target`` it is merged into."""
    bidirectional_edges = edges.union(edges.select("other", "node"))
    node_key, neighbour_key = (
        expr(f"struct(xxhash64({endpoint}, {seed}) AS hash, {endpoint} AS id)")
        for endpoint in edges.columns
    )
    return LookupTable(
        bidirectional_edges.groupBy("node").agg(
            F.min(least(node_key, neighbour_key))["id"].alias("target")
        ),
        ["node"],
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, merge_targets: LookupTable
) -> DataFrame:
    """Replace each ``node`` with its target and reverse the edge, so a second call relabels the other endpoint."""
    return merge_targets.attach(edges).selectExpr("other AS node", "target AS other")


def _resolve_final_targets(merge_history: list[LookupTable]) -> DataFrame:
    """Map each original node to its final ``target``. Joining in reverse order keeps all but the last join small."""
    resolved = merge_history[-1]
    for merge_targets in reversed(merge_history[:-1]):
        joined_df = resolved.attach(merge_targets.table.toDF("start", "node"), "left")
        resolved = LookupTable(
            joined_df.selectExpr("start AS node", "coalesce(target, node) AS target"),
            ["node"],
        )
    return resolved.table
