from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyloom.llm.arrays import lengths_to_offsets, mix64
from tallyloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyloom.llm.segments import Segmentation
from tests.compare import to_multiset
from tests.llm.corpora import (
    connected,
    documents,
    lowered,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
    generate_text,
    split_words,
)


def get_shingles(text, width=5):
    words = split_words(lowered(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def is_similar(left, right, percent=80):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def generate_near_duplicates(rng):
    """Generate clusters of texts with similarities above and below the threshold, plus many texts sharing a passage."""
    texts, shared_passage = [], generate_text(rng, 40)
    for n_words in (1, 4, 5, 9, 14, 30, 60, 100, 250):
        variants = [generate_text(rng, n_words).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            pos = rng.choice([0, rng.randrange(n_words), n_words])
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return (
        texts
        + [f"{shared_passage}\n{generate_text(rng, n)}" for n in range(25)]
        + [texts[70].upper(), texts[70] + " "]
    )


@pytest.mark.parametrize("percent", [30, 60, 80, 95, 100])
def test_similar_pairs_pass_prefilter_and_share_a_posting_list(dice, percent):
    base_sets = [
        range(1000 * size, 1000 * size + size)
        for size in (1, 2, 3, 5, 8, 13, 20, 31, 47, 70, 160)
    ]
    sampled_sets = {
        frozenset(n for n in base_set if dice.random() > drop_level / 40)
        for base_set in base_sets
        for drop_level in range(20)
    }
    sets = sorted(sampled_sets - {frozenset()}, key=sorted)
    hashed_sets = [
        np.sort(mix64(np.array(list(members), np.uint64)) << np.uint64(1))
        for members in sets
    ]
    segments = Segmentation(
        {
            "shingles": np.concatenate(hashed_sets),
            "bounds": lengths_to_offsets(list(map(len, sets))),
        },
        percent,
    )
    keys = segments.index_keys()
    key_counts = Counter(keys.tolist())
    counts, sibling_counts = (
        np.array([key_counts[key ^ flip] for key in keys.tolist()]) for flip in (0, 1)
    )
    is_candidate = segments.may_have_partner(counts[: len(segments.signatures)])
    posting_keys = defaultdict(set)
    for key, set_index, is_probe, _ in zip(
        *segments.postings(keys, counts, sibling_counts)
    ):
        posting_keys[set_index, is_probe].add(key)
    similar_pairs = [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(*map(sets.__getitem__, pair), percent)
    ]
    assert similar_pairs or percent == 100
    for pair in similar_pairs:
        smaller, larger = sorted(pair, key=lambda set_index: len(sets[set_index]))
        assert (
            is_candidate[smaller]
            and is_candidate[larger]
            and posting_keys[larger, True] & posting_keys[smaller, False]
        )


def test_near_duplicate_groups_match_brute_force(spark, dice):
    rows = [
        (n, text, "a") for n, text in enumerate(generate_near_duplicates(dice))
    ] + make_edge_case_rows()
    rows += [(None, rows[100][1], None)]
    sets = [get_shingles(text) for _, text, _ in rows]
    groups = connected(
        list(range(len(rows))), lambda left, right: is_similar(sets[left], sets[right])
    )
    expected = Counter(
        (
            row[0],
            len(sets[n]),
            min({rows[member][0] for member in groups[n]} - {None}, default=None),
            len(groups[n]),
        )
        for n, row in enumerate(rows)
    )
    actual_df = find_near_duplicate_groups(documents(spark, rows))
    assert (
        to_multiset(actual_df, "doc_id", "n_shingles", "component_id", "group_size")
        == expected
    )


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark, dice):
    texts = generate_near_duplicates(dice)
    docs_df = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    pairs_df, members_df = find_similar_pairs(docs_df, SimilarityConfig(3, 65))
    sets = {
        set_id: get_shingles(texts[doc_id], 3)
        for doc_id, set_id in members_df.collect()
    }
    expected_pairs = [
        pair
        for pair in combinations({get_shingles(text, 3) for text in texts}, 2)
        if is_similar(*pair, 65)
    ]
    actual = Counter(
        (frozenset([sets[a], sets[b]]), *sizes) for a, b, *sizes in pairs_df.collect()
    )
    assert actual == Counter(
        (frozenset([a, b]), len(a & b), len(a | b)) for a, b in expected_pairs
    )


def test_keeps_one_row_from_large_group_of_exact_and_near_duplicates(spark, dice):
    text = generate_text(dice, 120)
    duplicates = [
        (n, text if n % 3 == 0 else f"{text} {n}", "a") for n in range(1, 1500)
    ]
    deduplicated_rows = check_and_drop_conflicting_columns(
        drop_near_duplicates(
            documents(spark, [*duplicates, duplicates[0], *make_edge_case_rows()])
        )
    )
    assert Counter(deduplicated_rows) == Counter(
        {duplicates[0], *make_edge_case_rows()}
    )
