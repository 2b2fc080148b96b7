"""Graph traversals whose iteration count is logarithmic in the path length.

Each iteration stages its join result, which truncates lineage, so a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.sinks.scratch import stage, stage_and_count


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure, given at most one outgoing edge (node, target, weight) per node.

    Returns node, target, steps and weight, the product of the edge weights along the path. A path stops
    before revisiting a node, so cycles are traversed once and no node is its own ancestor.
    """
    new_paths = edges.filter("node != target").selectExpr(
        "node", "target", "1 AS steps", "weight"
    )
    depth = 1
    new_paths, n_active = stage_and_count(new_paths, "steps = 1")
    all_paths = new_paths
    while n_active:
        # Extend each path of exactly `depth` steps with the known paths from its target node.
        frontier = new_paths.filter(f"steps = {depth}").selectExpr(
            "node AS start", "target AS node", "weight AS carried"
        )
        extended = lookup(frontier, all_paths, ["node"], "inner").selectExpr(
            "start AS node",
            "target",
            f"steps + {depth} AS steps",
            "carried * weight AS weight",
        )
        depth *= 2
        unvisited = extended.filter("node != target").join(
            all_paths, ["node", "target"], "left_anti"
        )
        new_paths, n_active = stage_and_count(unvisited, f"steps = {depth}")
        all_paths = all_paths.unionByName(new_paths)
    return all_paths


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Find each node's terminal node by pointer jumping, given at most one outgoing edge (node, target) per node.

    Returns node, end and steps for nodes with an outgoing edge. Both end and steps are null if the chain
    leads into a cycle.
    """
    paths = stage(edges.selectExpr("node", "target", "1L AS steps", "false AS ended"))
    resolved = paths.filter("ended")
    n_active = None
    while n_active != 0:
        active = paths.filter("NOT ended")
        next_hops = active.unionByName(resolved).selectExpr(
            "node AS target",
            "target AS next_target",
            "steps AS next_steps",
            "ended AS next_ended",
        )
        extended = lookup(active, next_hops, ["target"]).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_ended, true) AS ended",
        )
        prev_n_active = n_active
        paths, n_active = stage_and_count(extended, "NOT ended")
        resolved = resolved.unionByName(paths.filter("ended"))
        # An acyclic chain resolves some nodes in every iteration, so no progress means the rest lead into cycles.
        if n_active == prev_n_active:
            break
    return resolved.unionByName(paths.filter("NOT ended")).selectExpr(
        "node", "IF(ended, target, NULL) AS end", "IF(ended, steps, NULL) AS steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges (a, b), each identified by its smallest node.

    Returns node and root for every node that is not its own root. Each iteration links nodes to their smallest
    neighbour and contracts the resulting trees to their roots, so the graph halves every two iterations.
    """
    edges, n_edges = stage_and_count(_normalize_edges(edges))
    roots = edges.filter("false").selectExpr("a AS node", "b AS root")
    while n_edges:
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("target")
        )
        root_mapping = find_chain_ends(parents).selectExpr("node", "end AS root")
        roots = _remap_nodes(roots, "root", root_mapping).unionByName(root_mapping)
        edges, n_edges = stage_and_count(
            _normalize_edges(
                _remap_nodes(_remap_nodes(edges, "a", root_mapping), "b", root_mapping)
            )
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _remap_nodes(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    joined = lookup(
        df, root_mapping.selectExpr(f"node AS {column}", "root AS moved_to"), [column]
    )
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
