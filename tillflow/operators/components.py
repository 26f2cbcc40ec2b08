"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the node with the smallest hash among itself and its neighbours. The hash
changes between iterations, so even a long chain shrinks by a constant factor each time and the iteration count is
logarithmic. The graph never grows, and adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillflow.execution import materialize
from tillflow.joins import Lookup, join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge table with its ``component`` (the component's minimum node id)
    and ``component_size``. Converges faster if high-degree nodes are in the second column.
    """
    edges = edges.toDF("a", "b")
    merge_maps = [Lookup.of(_merge_targets(edges, 0))]
    while (remaining_edges := Lookup.of(_contract(edges, merge_maps[-1]))).size:
        edges = remaining_edges.rows
        merge_maps.append(Lookup.of(_merge_targets(edges, len(merge_maps))))

    # Resolve roots by composing the mappings in reverse, from the smallest table to the largest.
    roots = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = join_lookup(
            merge_map.rows, roots.renamed("target", "root"), "target", "left"
        )
        roots = Lookup.of_at_most(
            resolved.selectExpr("node", "coalesce(root, target) AS target"),
            merge_map.size,
        )
    nodes = materialize(roots.rows)
    components = nodes.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(nodes, components, "target").drop("target")


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its merge target.

    Hashing only halves a star graph per iteration, so the first iteration merges towards the second column instead.
    """
    lower_end = f"IF({iteration} > 0 AND xxhash64({iteration}, a) < xxhash64({iteration}, b), a, b) AS lower_end"
    return (
        edges.selectExpr(lower_end, "explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(expr(f"min_by(lower_end, xxhash64({iteration}, lower_end)) AS target"))
    )


def _contract(edges: DataFrame, merge_map: Lookup) -> DataFrame:
    with_target_a = join_lookup(edges, merge_map.renamed("a", "target_a"), "a")
    return (
        join_lookup(with_target_a, merge_map.renamed("b", "target_b"), "b")
        .filter("target_a != target_b")
        .selectExpr(
            "least(target_a, target_b) AS a", "greatest(target_a, target_b) AS b"
        )
        .distinct()
    )
