import re
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.decontamination import (
    PART_BYTES,
    ItemMatcher,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from tallyloom.llm.texts import NOT_ALPHANUMERIC, Texts
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    lowered,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
    generate_text,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def find_matches_brute_force(text, items, limits):
    """Return each word's longest match length and contamination flag, plus the IDs of the matched items."""
    words = re.findall(WORD_PATTERN, lowered(text))
    lengths = [0] * len(words)
    is_hit = [False] * len(words)
    ids = set()
    for item_id, item_text in items:
        item_words, run_lengths = re.findall(WORD_PATTERN, lowered(item_text)), {}
        for end, word in enumerate(words):
            run_lengths = {
                pos: run_lengths.get(pos - 1, 0) + 1
                for pos, item_word in enumerate(item_words)
                if item_word == word
            }
            length = max(run_lengths.values(), default=0)
            lengths[end] = max(lengths[end], length)
            if item_words and length >= limits.window_length(len(item_words)):
                is_hit[end + 1 - length : end + 1] = [True] * length
                ids.add(item_id)
    return lengths, is_hit, sorted(str(item_id) for item_id in ids - {None})


short_texts = st.lists(st.sampled_from("abc"), max_size=14).map(" ".join)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(short_texts, max_size=5),
    st.lists(short_texts, min_size=1),
    st.integers(1, 7),
    st.sampled_from([0.5, 1]),
)
def test_automaton_matches_brute_force(item_texts, texts, min_words, coverage):
    items = list(enumerate(item_texts))
    limits = MatchThresholds(min_words, coverage)
    matcher = ItemMatcher(
        [(str(item_id), text.encode()) for item_id, text in items], limits
    )
    lengths, is_hit, ids = matcher.match(
        Texts.joined([text.encode() for text in texts]).words(NOT_ALPHANUMERIC)
    )
    expected_lengths, expected_hits, expected_ids = zip(
        *[find_matches_brute_force(text, items, limits) for text in texts]
    )
    assert (lengths.tolist(), is_hit.tolist(), ids) == (
        sum(expected_lengths, []),
        sum(expected_hits, []),
        list(expected_ids),
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 400])
def test_finds_exact_spans_regardless_of_benchmark_partitioning(
    spark, dice, part_bytes
):
    passages = [generate_text(dice, 25) for _ in range(4)]
    items = [
        *zip([2, 10, 10, None], passages),
        (3, "Short, é item"),
        (4, None),
        (5, "?!"),
        (2, passages[0]),
    ]
    rows = [
        (
            1,
            f"{generate_text(dice, 9)} \U0001f3ed {passages[0]}; {passages[1].replace('a', 'A')}.\n{generate_text(dice, 9)}",
            "a",
        ),
        (
            2,
            f"{' - '.join(passages[2].split()[3:13])} and apart {' '.join(passages[0].split()[:9])}",
            "a",
        ),
        (3, f"{passages[3]} then SHORT é item", "a"),
        *[(4, "short é item", "a")] * 2,
        *make_edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text, _ in rows:
        lengths, is_hit, ids = find_matches_brute_force(text, items, MatchThresholds())
        cleaned_text = text if any(is_hit) else None
        runs = groupby(
            zip(is_hit, re.finditer(WORD_PATTERN, lowered(text))),
            key=lambda pair: pair[0],
        )
        for run in reversed([list(run) for hit, run in runs if hit]):
            cleaned_text = (
                cleaned_text[: run[0][1].start()] + cleaned_text[run[-1][1].end() :]
            )
        expected[
            doc_id,
            len(lengths),
            max(lengths, default=0),
            sum(is_hit),
            cleaned_text,
            *ids,
        ] += 1
    actual = find_contamination(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        part_bytes=part_bytes,
    ).collect()
    assert (
        Counter(
            (r.doc_id, r.n_words, r.longest_match, r.n_hit, r.cut_text, *r.item_ids)
            for r in actual
        )
        == expected
    )
    assert {row.doc_id: row.n_hit for row in actual if row.n_hit} == {
        1: 50,
        2: 10,
        3: 28,
        4: 3,
    }


def test_removes_matched_passages_and_drops_documents_that_remain_contaminated(
    spark, dice
):
    first_item, second_item, prefix, suffix = (
        generate_text(dice, n) for n in (12, 12, 30, 30)
    )
    nested_text = " ".join(
        [prefix, *second_item.split()[:6], first_item, *second_item.split()[6:], suffix]
    )
    rows = [
        *[(1, f"{prefix} {first_item}! {suffix}", "a")] * 2,
        (2, f"{first_item} and little else", "a"),
        (3, nested_text, "a"),
    ]
    cleaned_df = decontaminate(
        documents(spark, rows + make_edge_case_rows()),
        make_df(spark, ITEMS_SCHEMA, [(1, first_item), (2, second_item)]),
    )
    assert Counter(check_and_drop_conflicting_columns(cleaned_df)) == Counter(
        [(1, f"{prefix} ! {suffix}", "a")] * 2 + make_edge_case_rows()
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, make_edge_case_rows()), make_df(spark, ITEMS_SCHEMA, [])
        )
        .filter("n_hit > 0")
        .isEmpty()
    )
