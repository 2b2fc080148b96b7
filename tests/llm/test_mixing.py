from collections import Counter, defaultdict

import pytest

from tallyloom.llm.mixing import assign_cyclic_weights, mix_sources
from tests.builders import make_df
from tests.compare import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = [None, "b", "B", "\U0001f3ed", "Ｚ", "b"]
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources]), [5, 2, 1]
    )
    assert dict(weights.collect()) == {
        "B": 5,
        "b": 2,
        "Ｚ": 1,
        "\U0001f3ed": 5,
        None: 2,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 690,
        None: 200,
        "blank": 0,
        "unweighted": 0,
    }
    docs = documents(
        spark,
        [(n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("tiny", 5),
            ("small", 2),
            ("large", 1),
            (None, 1),
            ("blank", 9),
            ("absent", 9),
        ],
    )
    targets = dict(
        mix_sources(docs, weights).sources.select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"tiny": 30, "small": 300, "large": 335, None: 335, "blank": 0, "unweighted": 0}
    )


def test_sampling_selects_lowest_ranks_up_to_target_and_is_deterministic(spark, dice):
    rows = [
        (n, "word " * dice.choice([3, 250]), dice.choice(["hot", "hot", "b", "c"]))
        for n in range(2000)
    ]
    rows += make_edge_case_rows()
    docs = documents(spark, rows)
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("hot", 2), ("b", 5), ("c", 3), ("odd", 1), (None, 1)]
    )
    mix = mix_sources(docs, weights)
    draws = mix.draws.collect()
    by_source = defaultdict(list)
    assert Counter((row.doc_id, row["size"]) for row in draws) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in draws:
        by_source[row.source].append(row)

    for source_rows in by_source.values():
        target, full_epochs = source_rows[0].target, int(
            source_rows[0].target / source_rows[0].source_size
        )
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert sum(
            (full_epochs + row.chance) * row["size"] for row in source_rows
        ) == pytest.approx(target)
        copies_by_rank = [
            row.copies
            for row in sorted(
                (row for row in source_rows if row.rank is not None),
                key=lambda row: row.rank,
            )
        ]
        assert copies_by_rank == sorted(copies_by_rank, reverse=True)
    short_docs, long_docs = (
        [row for row in by_source["hot"] if row["size"] == size] for size in (3, 250)
    )
    assert long_docs[0].chance == pytest.approx(4 * short_docs[0].chance)
    assert sum(row.copies for row in short_docs) == pytest.approx(
        sum(row.chance for row in short_docs), rel=0.4
    )

    copies = Counter(
        (row.doc_id, row["size"]) for row in draws for _ in range(row.copies)
    )
    assert (
        Counter(
            (doc_id, len(split_words(text)))
            for doc_id, text, _ in check_and_drop_conflicting_columns(mix.documents)
        )
        == copies
    )
    assert to_multiset(mix_sources(docs.repartition(5), weights).draws) == Counter(
        map(tuple, draws)
    )
