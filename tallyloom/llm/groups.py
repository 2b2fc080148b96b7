"""Compute exact connected components from posting lists without comparing every pair in a list.

Thousands of near-duplicates share the same lists, but a pair can be skipped once both nodes are in the same
component. Each list therefore selects two pivots, and a node is first compared with the few it co-occurs with most
often. This step is linear, merges most near-duplicates, and repeats on the long lists while it remains effective.
The remaining cross-component pairs, on both long and short lists, are then compared exhaustively, in tiles that
spread a long list over many tasks. No edge that could change a component is missed.

Postings have a `list`, a `node`, and the flags `seeks` (query side) and `listed` (indexed side): a query node may
link to the indexed nodes. Nodes with a low `priority` are preferred as pivots. `traits` holds one row of attributes
per `node`.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.blocks import gathered
from tallyloom.llm.staging import settle, materialize_with_totals
from tallyloom.operators.graphs import connected_components
from tallyloom.operators.joins import lookup
from tallyloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

TILE_SIZE = 256
EDGES_PER_TASK = 1_000_000

# At or below this many pairs per posting, comparing them all is cheaper than another pivot iteration.
_MAX_PAIRS_PER_POSTING = 2
_IS_LONG_LIST = f"n_pairs > {_MAX_PAIRS_PER_POSTING} * (n_seeking + n_listed)"
_PIVOTS_PER_NODE = 4
_POSTING_COLUMNS = ("list", "node", "seeks", "listed", "priority")


def linked_groups(
    postings: DataFrame,
    traits: DataFrame,
    may_link: str,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (node, root) for every non-root node, where root is the smallest node in its component.

    `may_link` is a cheap SQL predicate on the traits `a` (the query node) and `b`, which every edge must satisfy in at
    least one direction. `verify` takes the distinct node pairs (a, b) that satisfy it and returns the true edges.
    """
    labeled = postings.selectExpr(*_POSTING_COLUMNS, "node AS root")
    roots = _empty_roots(postings)
    by_node = None
    deferred = []
    prev_n_pairs = float("inf")
    for iteration in count():
        sum_exprs = (
            "n_pairs",
            f"IF({_IS_LONG_LIST}, n_pairs, 0)",
            "n_seeking + n_listed",
        )
        lists, n_pairs, n_long_pairs, n_postings = materialize_with_totals(
            _get_unresolved_lists(labeled, iteration), *sum_exprs
        )
        if not n_pairs:
            break
        postings = settle(lookup(labeled, lists, ["list"], "inner"))
        if n_pairs <= _MAX_PAIRS_PER_POSTING * n_postings or n_pairs > prev_n_pairs / 2:
            deferred.append(postings)
            break
        deferred.append(postings.filter(f"NOT ({_IS_LONG_LIST})"))
        roots = find_connected_components(
            verify(_generate_pivot_pairs(postings, traits, may_link))
            .select("a", "b")
            .union(roots)
        )
        by_node = (
            by_node
            if iteration
            else settle(_group_postings_by_node(postings.filter(_IS_LONG_LIST)))
        )
        labeled = settle(_placed(by_node, roots, lists.filter(_IS_LONG_LIST)))
        prev_n_pairs = n_long_pairs
    if not deferred:
        return roots
    pairs = _generate_cross_group_pairs(
        reduce(DataFrame.unionByName, deferred), traits, roots, may_link
    )
    return find_connected_components(verify(pairs).select("a", "b").union(roots))


def generate_candidate_pairs(
    postings: DataFrame, traits: DataFrame, may_link: str
) -> DataFrame:
    """Return all distinct query/indexed node pairs (a, b) that satisfy `may_link`, for callers that need every edge."""
    labeled = postings.withColumn("root", F.col("node"))
    unresolved = settle(
        lookup(labeled, settle(_get_unresolved_lists(labeled, 0)), ["list"], "inner")
    )
    return _generate_cross_group_pairs(
        unresolved, traits, _empty_roots(postings), may_link
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the connected components of edges (a, b). Contracting each task's edges to stars saves most passes."""
    edges, n_edges = materialize_with_totals(edges, "1")
    n_tasks = n_edges // edges_per_task + 1
    stars = edges.coalesce(n_tasks).mapInArrow(
        partial(_contract_to_stars, edges_per_task), "node bigint, root bigint"
    )
    return settle(stars if n_tasks == 1 else connected_components(stars.toDF("a", "b")))


def _empty_roots(postings: DataFrame) -> DataFrame:
    return postings.filter("false").selectExpr("node", "node AS root")


def _group_postings_by_node(postings: DataFrame) -> DataFrame:
    """Collect postings into one row per node, so a near-duplicate on many lists needs one root lookup per iteration."""
    return postings.groupBy("node", "priority").agg(
        F.expr("collect_list(struct(list, seeks, listed)) AS places")
    )


def _placed(by_node: DataFrame, roots: DataFrame, lists: DataFrame) -> DataFrame:
    """Attach each node's root, explode its grouped postings, and keep those that belong to `lists`."""
    columns = "node", "priority", "coalesce(root, node) AS root", "inline(places)"
    return lookup(
        lookup(by_node, roots, ["node"]).selectExpr(*columns),
        lists.select("list"),
        ["list"],
        "left_semi",
    )


def _get_unresolved_lists(postings: DataFrame, seed: int) -> DataFrame:
    """Return the lists that still have cross-component pairs, with their sizes, largest component and two pivots."""
    orders = {
        "first": "priority" if seed == 0 else f"xxhash64(node, {-seed})",
        "second": f"xxhash64(node, {seed})",
    }
    component_stats = postings.groupBy("list", "root").agg(
        F.expr("double(count_if(seeks)) AS n_seeking"),
        F.expr("double(count_if(listed)) AS n_listed"),
        *[
            F.expr(f"min(IF(listed, {order}, NULL)) AS {name}_order")
            for name, order in orders.items()
        ],
        *[
            F.expr(f"min_by(node, IF(listed, {order}, NULL)) AS {name}")
            for name, order in orders.items()
        ],
    )
    lists = component_stats.groupBy("list").agg(
        F.expr("sum(n_seeking) AS n_seeking"),
        F.expr("sum(n_listed) AS n_listed"),
        F.expr("sum(n_seeking) * sum(n_listed) - sum(n_seeking * n_listed) AS n_pairs"),
        *[
            F.expr(f"max_by({name}, n_seeking * n_listed) AS main_{name}")
            for name in ("root", "n_seeking", "n_listed")
        ],
        *[F.expr(f"min_by({name}, {name}_order) AS {name}_pivot") for name in orders],
        *[F.expr(f"min_by(root, {name}_order) AS {name}_root") for name in orders],
    )
    return lists.filter("n_pairs > 0")


def _generate_pivot_pairs(
    postings: DataFrame, traits: DataFrame, may_link: str
) -> DataFrame:
    pivots = "stack(2, first_pivot, first_root, second_pivot, second_root) AS (pivot, pivot_root)"
    candidates = (
        postings.filter("seeks")
        .selectExpr("node", "root", pivots)
        .filter("root != pivot_root")
    )
    by_frequency = Window.partitionBy("node").orderBy(F.desc("count"), "pivot")
    ranked = (
        candidates.groupBy("node", "pivot")
        .count()
        .withColumn("place", F.row_number().over(by_frequency))
    )
    top_pivots = ranked.filter(F.col("place") <= _PIVOTS_PER_NODE)
    for side in ("node", "pivot"):
        side_traits = traits.select(
            F.col("node").alias(side), F.struct("*").alias(f"of_{side}")
        )
        top_pivots = lookup(top_pivots, side_traits, [side])
    symmetric_pairs = top_pivots.selectExpr(
        "stack(2, of_node, of_pivot, of_pivot, of_node) AS (a, b)"
    )
    return (
        symmetric_pairs.filter(may_link)
        .selectExpr("a.node AS a", "b.node AS b")
        .distinct()
    )


def _generate_cross_group_pairs(
    postings: DataFrame, traits: DataFrame, roots: DataFrame, may_link: str
) -> DataFrame:
    """Generate cross-component pairs with a tiled join that never forms pairs within a list's largest component.

    Each posting carries the root used when its list was aggregated. Pairs merged in `roots` since then are excluded.
    """
    nodes = lookup(
        traits.select("node", F.struct("*").alias("traits")), roots, ["node"]
    )
    enriched = lookup(
        postings,
        nodes.selectExpr("node", "traits", "coalesce(root, node) AS last_root"),
        ["node"],
    )
    join_keys = ["list", "main_seeks", "tile_row", "tile_column"]
    sizes = {
        "tile_row": "IF(main_seeks, main_n_seeking, n_seeking - main_n_seeking)",
        "tile_column": "IF(main_seeks, n_listed - main_n_listed, n_listed)",
    }
    n_tiles = {
        name: f"greatest(ceil({size} / {TILE_SIZE}), 1)" for name, size in sizes.items()
    }

    def tile_side(
        name: str, role: str, main_seeks: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            enriched.filter(role)
            .selectExpr("*", f"explode({main_seeks}) AS main_seeks")
            .selectExpr(
                "*", f"pmod(xxhash64(node), {n_tiles[hashed_axis]}) AS {hashed_axis}"
            )
            .selectExpr(
                "*",
                f"explode(sequence(0L, {n_tiles[replicated_axis]} - 1)) AS {replicated_axis}",
            )
            .selectExpr(*join_keys, f"last_root AS root_{name}", f"traits AS {name}")
            # Tiles are small before the join and large after it, so partitions must not be coalesced by size.
            .repartition(get_shuffle_partitions(postings.sparkSession), *join_keys)
        )

    queries = tile_side(
        "a", "seeks", "array(root = main_root)", "tile_row", "tile_column"
    )
    indexed = tile_side(
        "b",
        "listed",
        "IF(root = main_root, array(false), array(false, true))",
        "tile_column",
        "tile_row",
    )
    pairs = queries.join(indexed, join_keys).filter(
        f"root_a != root_b AND ({may_link})"
    )
    return pairs.selectExpr("a.node AS a", "b.node AS b").distinct()


def _contract_to_stars(
    n_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in gathered(batches, n_links):
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_non_root = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
        )
