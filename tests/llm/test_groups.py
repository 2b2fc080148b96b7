from collections import Counter
from functools import partial

import pytest

from tallyloom.llm.groups import find_connected_components, linked_groups
from tallyloom.operators.joins import lookup
from tests.builders import make_df
from tests.compare import to_multiset
from tests.llm.corpora import connected
from tests.plans import capture_write_plans


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_are_independent_of_task_count(
    spark, dice, links_per_task
):
    edges = {(dice.randrange(-80, 80), dice.randrange(-80, 80)) for _ in range(90)}
    components = connected(
        list(range(-80, 80)), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    roots_df = find_connected_components(
        make_df(spark, "a bigint, b bigint", list(edges)).repartition(4), links_per_task
    )
    assert to_multiset(roots_df) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_finds_rare_edge_in_long_posting_list_with_linear_comparisons(spark):
    n_similar, pair_counts = 3000, []
    postings_df = spark.range(n_similar + 2).selectExpr(
        "0L AS list", "id AS node", "true AS seeks", "true AS listed", "id AS priority"
    )

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter(f"b < {n_similar} OR (a = 1234 AND b = {n_similar})")

    roots_df = linked_groups(
        postings_df, postings_df.select("node"), "a.node < b.node", verify
    )
    assert to_multiset(roots_df) == Counter(
        (node, 0) for node in range(1, n_similar + 1)
    )
    assert sum(pair_counts) < 5 * n_similar


def test_joins_postings_to_roots_once_per_iteration(spark):
    def verify(pairs_df):
        return pairs_df.filter("b < 38")

    columns = (
        "0L AS list",
        "id AS node",
        "true AS seeks",
        "true AS listed",
        "id AS priority",
    )
    postings_df = spark.range(40).selectExpr(*columns)
    plans = capture_write_plans(
        partial(
            linked_groups,
            postings_df,
            postings_df.select("node"),
            "a.node < b.node",
            verify,
        )
    )
    aggregation_plans = [plan for plan in plans if "max_by" in plan]
    assert len(aggregation_plans) > 1 and not any(
        "Join" in plan for plan in aggregation_plans
    )


def test_looks_up_roots_per_node_and_preserves_edges_from_short_posting_lists(
    spark, monkeypatch
):
    def spy_on_lookup(df, lookup_df, *args):
        if lookup_df.columns == ["node", "root"]:
            lookup_row_counts.append(df.count())
        return lookup(df, lookup_df, *args)

    def verify(pairs_df):
        return pairs_df.filter("b < 60 OR (a = 100 AND b = 119)")

    lookup_row_counts = []
    monkeypatch.setattr("tallyloom.llm.groups.lookup", spy_on_lookup)
    long_lists = [(list_id, node) for list_id in range(30) for node in range(60)]
    # Each of these nodes has so many candidates that the pivot comparisons miss the only true edge.
    short_lists = [
        (1000 * a + b, node)
        for a in range(90, 120)
        for b in range(a + 1, 120)
        for node in (a, b)
    ]
    memberships_df = make_df(
        spark, "list bigint, node bigint", long_lists + short_lists
    )
    postings_df = memberships_df.selectExpr(
        "*", "true AS seeks", "true AS listed", "node AS priority"
    )
    roots_df = linked_groups(
        postings_df, memberships_df.select("node").distinct(), "a.node < b.node", verify
    )
    assert to_multiset(roots_df) == Counter(
        [*((node, 0) for node in range(1, 60)), (119, 100)]
    )
    assert 0 < max(lookup_row_counts) <= 90
