"""Check the generic operators against brute-force results on input split across many partitions."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.graphs import (
    find_ancestors,
    find_chain_ends,
    connected_components,
)
from tallyloom.operators.joins import lookup, tiled_join
from tallyloom.operators.latest import get_latest_records
from tallyloom.operators.medians import compute_median_and_mad
from tallyloom.operators.numbering import with_sequential_ids, with_running_total
from tallyloom.operators.repeats import repeat_rows
from tallyloom.operators.spelling import (
    MAX_KNOWN_PER_KEY,
    generate_candidates,
    match_within_two_edits,
)
from tallyloom.session import scoped_settings
from tests.builders import make_df
from tests.compare import to_multiset, edit_distance


@pytest.fixture(autouse=True)
def many_slices(spark):
    no_coalescing = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with scoped_settings(spark, no_coalescing):
        yield


@pytest.fixture
def dice():
    return random.Random(11)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def get_max_partition_share(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_matches_null_keys_and_keeps_every_row(spark):
    df = make_df(spark, "key string", [("a",), ("a",), (None,), ("",), ("b",)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert to_multiset(lookup(df, lookup_df, ["key"])) == Counter(
        [("a", 1), ("a", 1), (None, 2), ("", None), ("b", None)]
    )


def test_get_latest_records_breaks_ties_on_remaining_columns(spark):
    df = make_df(
        spark,
        "key int, day int, text string",
        [(1, 2, "a"), (1, 2, "b"), (1, 1, "z"), (None, None, "c")],
    )
    assert to_multiset(get_latest_records(df, ["key"], ["day"])) == Counter(
        [(1, 2, "b"), (None, None, "c")]
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_sequential_ids_follow_sort_order(spark, dice, size):
    rows = [
        (dice.choice([None, 1, 2, 3]), dice.choice([None, "", "a", "B", "é"]))
        for _ in range(size)
    ]
    numbered = with_sequential_ids(
        make_df(spark, "a int, b string", rows), ["a", "b"], "id"
    )
    assert to_multiset(numbered) == Counter(
        (*row, row_id) for row_id, row in enumerate(sorted(rows, key=nulls_first), 1)
    )


def test_sequential_ids_restart_per_group_when_groups_span_partitions(spark, dice):
    rows = [
        (dice.choice([None, 1, 1, 1, 1, 2]), dice.randrange(50)) for _ in range(400)
    ]
    counts = Counter()
    expected = Counter(
        (*row, counts.update([row[0]]) or counts[row[0]])
        for row in sorted(rows, key=nulls_first)
    )
    assert (
        to_multiset(
            with_sequential_ids(
                make_df(spark, "a int, b int", rows), ["b"], "id", within=["a"]
            )
        )
        == expected
    )


def test_sequential_ids_distribute_identical_rows_across_tasks(spark):
    numbered = with_sequential_ids(
        spark.range(14_000, numPartitions=14).selectExpr("'same' AS text"),
        ["text"],
        "id",
    )
    assert numbered.selectExpr("count(DISTINCT id)", "max(id)").first() == (
        14_000,
        14_000,
    )
    assert get_max_partition_share(numbered, F.input_file_name()) < 0.3


def test_running_totals_accumulate_across_partitions(spark, dice):
    rows = [
        (
            dice.randrange(40),
            dice.choice([None, Decimal("0.01"), Decimal("-7.25"), 10**15]),
        )
        for _ in range(400)
    ]
    ordered = sorted(rows, key=nulls_first)
    expected = Counter(
        (*row, total)
        for row, total in zip(ordered, accumulate(row[1] or 0 for row in ordered))
    )
    totals = with_running_total(
        make_df(spark, "a int, b decimal(18,2)", rows), ["a", "b"], F.col("b"), "so_far"
    )
    assert to_multiset(totals) == expected


def test_tiled_join_emits_each_pair_once_and_distributes_skewed_key(spark, dice):
    left, right = (
        [
            (dice.choice([None, 1, 1, 1, unmatched_key]), dice.randrange(60))
            for _ in range(150)
        ]
        for unmatched_key in (2, 3)
    )
    inputs = (
        make_df(spark, "key int, a int", left).distinct(),
        make_df(spark, "key int, b int", right).distinct(),
    )
    pairs = tiled_join(*inputs, ["key"], 8)
    assert to_multiset(pairs) == Counter(
        {(key, a, b) for key, a in left for right_key, b in right if key == right_key}
    )
    assert get_max_partition_share(pairs, F.spark_partition_id()) < 0.3


def test_repeat_rows_produces_exact_counts_across_many_tasks(spark):
    counts = {"none": 0, "one": 1, "a piece": 10, None: 11, "many": 1005}
    repeated = repeat_rows(
        make_df(spark, "text string, n bigint", list(counts.items())), "n", piece=10
    )
    assert to_multiset(repeated) == Counter({(text,): n for text, n in counts.items()})
    assert get_max_partition_share(repeated, F.spark_partition_id()) < 0.3


@pytest.mark.parametrize("array_limit", [0, 20, 10_000])
def test_medians_are_exact_for_small_and_large_groups(spark, dice, array_limit):
    sizes = {"one": 1, "two": 2, "odd": 7, None: 120, "hot": 301}
    groups = {
        key: [Decimal(dice.randrange(-90, 90)) / 100 for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    expected = Counter()
    for key, amounts in groups.items():
        median = statistics.median(amounts)
        expected[
            key,
            len(amounts),
            median,
            statistics.median(abs(amount - median) for amount in amounts),
        ] = 1
    actual = compute_median_and_mad(
        make_df(spark, "key string, cost decimal(18,2)", rows),
        ["key"],
        "cost",
        array_limit,
    )
    assert to_multiset(actual) == expected


@pytest.fixture
def links(dice):
    random_edges = {node: dice.randrange(70) for node in range(60)}
    chain = {node: node + 1 for node in range(100, 133)}
    cycle = {node: 200 + (node + 1) % 8 for node in range(200, 208)}
    return random_edges | chain | cycle | {300: 300}


def walk(edges, node):
    path = [node]
    while path[-1] in edges and edges[path[-1]] not in path:
        path.append(edges[path[-1]])
    return path


def test_find_ancestors_traverses_each_cycle_once(spark, links):
    weighted = make_df(
        spark,
        "node int, target int, weight double",
        [(*edge, 0.5) for edge in links.items()],
    )
    expected = [
        (node, target, steps, 0.5**steps)
        for node in links
        for steps, target in enumerate(walk(links, node))
    ]
    assert to_multiset(find_ancestors(weighted)) == Counter(
        row for row in expected if row[2]
    )


def test_chain_end_is_null_when_chain_enters_a_cycle(spark, links):
    paths = [walk(links, node) for node in links]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in links
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert to_multiset(
        find_chain_ends(make_df(spark, "node int, target int", list(links.items())))
    ) == Counter(expected)


def test_connected_components_use_smallest_node_as_id(spark, dice):
    path = dice.sample(range(100, 140), 40)
    edges = [(dice.randrange(80), dice.randrange(80)) for _ in range(50)] + list(
        zip(path, path[1:])
    )
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_multiset(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_graph_operators_return_no_rows_for_empty_input(spark):
    empty_df = make_df(spark, "node int, target int, weight double", [])
    assert find_ancestors(empty_df).isEmpty() and find_chain_ends(empty_df).isEmpty()
    assert connected_components(empty_df.toDF("a", "b", "weight")).isEmpty()


@pytest.mark.parametrize("max_known", [0, MAX_KNOWN_PER_KEY])
def test_matches_every_string_within_two_edits(spark, dice, max_known):
    alphabet = "abé \U0001f3ed"

    def add_typos(text):
        for _ in range(dice.randint(0, 3)):
            pos = dice.randint(0, len(text))
            text = (
                text[:pos]
                + dice.choice(["", *alphabet])
                + text[pos + dice.randint(0, 1) :]
            )
        return text

    known = {
        "".join(dice.choices(alphabet, k=length))
        for length in [*range(20), *range(20), 60]
    }
    inputs = {add_typos(text) for text in sorted(known) for _ in range(12)}
    known |= {add_typos(text) for text in sorted(known) for _ in range(3)}
    closest = {
        text: min(
            (edit_distance(text, candidate), candidate[::-1]) for candidate in known
        )
        for text in inputs
    }
    known_df = make_df(
        spark, "known string, name string", [(text, text[::-1]) for text in known]
    )
    actual = match_within_two_edits(
        make_df(spark, "typed string", [*zip(inputs)]), known_df, max_known
    )
    assert to_multiset(actual) == Counter(
        (text, name, distance)
        for text, (distance, name) in closest.items()
        if distance <= 2
    )


def test_candidate_pairs_per_key_are_bounded_for_templated_names(spark):
    def make_names(template, column):
        return spark.range(2000).selectExpr(
            f"format_string('{template}', id) AS {column}"
        )

    known_df = make_names("northern retail store %04d limited", "known").withColumn(
        "name", F.col("known")
    )
    pairs = generate_candidates(
        make_names("northern retail store x%04dy limited", "typed"), known_df, n_edits=2
    )
    n_pairs, max_per_key = (
        pairs.groupBy("key", "typed")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert max_per_key <= MAX_KNOWN_PER_KEY and 2000 <= n_pairs <= 200 * 2000
