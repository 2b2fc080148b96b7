import re
from collections import Counter
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import edit_search, line_dedup
from tallyloom.llm.arrays import ranges, mix64
from tallyloom.llm.edit_search import Shelf, edit_distance_lower_bounds, possible_pairs
from tallyloom.llm.edits import levenshtein, is_within_edit_distance
from tallyloom.llm.line_dedup import (
    GRAM_BYTES,
    KEY_MASKS,
    find_duplicate_lines,
    remove_duplicate_lines,
    simhashes,
)
from tallyloom.llm.staging import settle
from tallyloom.llm.texts import Texts
from tests.compare import edit_distance
from tests.llm.corpora import (
    connected,
    documents,
    lowered,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
    generate_text,
)


def normalised(line):
    return re.sub(
        "[0-9]", "0", re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", "", lowered(line))
    )


def add_typos(rng, line, n_edits):
    """Return the line with random synthetic substitutions, insertions and deletions."""
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(line)), rng.choice(
            [(1, "z"), (0, "ж"), (1, "")]
        )
        line = line[:pos] + inserted + line[pos + n_deleted :] or "z"
    return line


def compute_reference_simhash(line):
    ngrams = {
        line[start : start + GRAM_BYTES]
        for start in range(max(len(line) - GRAM_BYTES + 1, 1))
    }
    hashes = mix64(
        np.frombuffer(b"".join(ngram.rjust(8, b"\0") for ngram in ngrams), "<u8")
    ).tolist()
    return [
        2 * sum(ngram_hash >> bit & 1 for ngram_hash in hashes) > len(hashes)
        for bit in range(64)
    ]


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=40), st.sampled_from([1, 1, 70])),
        min_size=1,
        max_size=5,
    )
)
def test_simhash_bits_are_majority_vote_of_ngram_hashes(repeats):
    lines = [text * times for text, times in repeats]
    for line, simhash in zip(lines, simhashes(Texts.joined(lines)).tolist()):
        assert [
            bool(simhash >> bit & 1) for bit in range(64)
        ] == compute_reference_simhash(line)


@given(st.sets(st.integers(0, 63), max_size=3))
def test_three_bit_flips_leave_at_least_one_key_unchanged(bits):
    assert any(not mask & sum(2**bit for bit in bits) for mask in KEY_MASKS)


@given(
    *[
        st.lists(
            st.sampled_from(["a", "b", "é", "common stretch", "another one"]),
            max_size=12,
        ).map("".join)
    ]
    * 2
)
def test_edit_distance_check_is_exact_at_threshold(left, right):
    distance = edit_distance(left, right)
    assert levenshtein(left, right) == distance
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_line_deduplication_matches_brute_force(spark, dice):
    def substitute_random_char(line):
        pos = dice.randrange(len(line))
        return line[:pos] + dice.choice("qwz") + line[pos + 1 :]

    lines = [generate_text(dice, n) for n in (3, 8, 30, 40, 40)]
    for _ in range(60):
        lines.append(substitute_random_char(dice.choice(lines)))
    lines += ["Page 1 of 3", "page 2 of 9!", "", "---", "---", "ok", "OK"]
    rows = [
        (
            n,
            "\n".join(dice.choices(lines, k=5) + [generate_text(dice, 9)] * (n % 2)),
            "a",
        )
        for n in range(40)
    ]
    rows += [rows[3], (None, "\n".join(lines[:5]), None), *make_edge_case_rows()]

    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    nodes = sorted(
        {normalised(line) for row in rows for line in (row[1] or "").split("\n")} - {""}
    )

    def is_near_duplicate(left, right):
        limit = 15 * max(len(left), len(right)) // 100
        return (
            abs(len(left) - len(right)) <= limit and levenshtein(left, right) <= limit
        )

    components = connected(nodes, is_near_duplicate)
    seen = set()
    expected = {}
    for doc_id, text, source in distinct_rows:
        retained_lines = []
        for line in (text or "").split("\n"):
            if normalised(line) not in seen:
                retained_lines.append(line)
            seen |= components.get(normalised(line), set())
        expected[doc_id, text, source] = (
            doc_id,
            text and "\n".join(retained_lines),
            source,
        )
    assert max(map(len, components.values())) > 3
    assert Counter(
        check_and_drop_conflicting_columns(
            remove_duplicate_lines(documents(spark, rows))
        )
    ) == Counter(map(expected.get, rows))


def test_lines_match_only_within_threshold_regardless_of_edit_position(spark, dice):
    # The edits to these lines are synthetic.
    def substitute_evenly(line, n):
        positions = {(2 * step + 1) * len(line) // (2 * n) for step in range(n)}
        return "".join(
            "ж" if pos in positions else char for pos, char in enumerate(line)
        )

    rows, expected = [], set()
    for size in (7, 13, 20, 40, 64, 80, 200, 1000):
        for mutate in (
            substitute_evenly,
            lambda line, n: line[n:],
            lambda line, n: line[:-n],
        ):
            for extra_edits in (0, 1):
                line, doc_id = "".join(dice.choices("abcdefghijklmnopé", k=size)), len(
                    rows
                )
                rows += [
                    (doc_id, line, "a"),
                    (doc_id + 1, mutate(line, size * 15 // 100 + extra_edits), "a"),
                ]
                expected |= set() if extra_edits else {(doc_id + 1, doc_id)}
    assert {
        (row.doc_id, row.kept_doc_id)
        for row in find_duplicate_lines(documents(spark, rows)).collect()
    } == expected


@pytest.mark.parametrize("min_percent", [1, 50, 70, 85, 95])
def test_candidate_search_has_no_false_negatives_at_any_similarity(dice, min_percent):
    lines = [normalised(generate_text(dice, n)) for n in (1, 1, 2, 3, 5, 8, 14, 25, 60)]
    lines += [
        add_typos(dice, line, dice.randint(1, len(line) // 4 + 1))
        for line in lines * 10
    ]
    lines = sorted({*lines, "0" * 3000, "0" * 2900 + "x"})
    shard = Shelf(lines)
    limits = shard.sizes * (100 - min_percent) // 100
    candidates = set()
    for pairs in possible_pairs(shard, limits, shard):
        a, b = pairs
        candidates |= set(
            map(
                tuple,
                pairs.T[
                    edit_distance_lower_bounds(shard, a, shard, b, limits[a])
                    <= limits[a]
                ].tolist(),
            )
        )
    expected = {
        (a, b)
        for a, left in enumerate(lines)
        for b, right in enumerate(lines)
        if a != b
        and 0 <= len(left) - len(right) <= limits[a]
        and levenshtein(left, right) <= limits[a]
    }
    assert expected and expected <= candidates


def collect_pairs(longer, shorter, min_percent=85):
    batches = possible_pairs(longer, longer.sizes * (100 - min_percent) / 100, shorter)
    return {tuple(pair) for pairs in batches for pair in pairs.T.tolist()}


def test_unrelated_lines_with_shared_segments_produce_few_index_hits(dice, monkeypatch):
    def ranges_spy(starts, lengths):
        hit_counts.append(lengths.sum())
        return ranges(starts, lengths)

    hit_counts = []
    monkeypatch.setattr(edit_search, "ranges", ranges_spy)
    query_lines, indexed_lines = (
        ["".join(dice.choices("abcd", k=300)) for _ in range(n)] for n in (100, 10_000)
    )
    longer = Shelf(query_lines)
    shorter = Shelf([*indexed_lines, add_typos(dice, query_lines[7], 20)[:-20]])
    candidates = np.hstack(
        list(possible_pairs(longer, longer.sizes * 15 // 100, shorter))
    )
    assert [7, 10_000] in candidates.T.tolist()
    # Each of the 5,000 segments occurs at a nearby offset in about 100 of the indexed lines.
    assert 0 < sum(hit_counts) < 50_000


@pytest.mark.parametrize("size", [7, 13, 14, 17, 19, 20, 23])
def test_candidate_search_covers_all_edit_positions(size):
    # The edits to this line are synthetic.
    line = "abcdefghijklmnopqrstuvw"[:size]
    variants = set()
    limit = size * 15 // 100
    for edits in combinations_with_replacement(
        product(range(size, -1, -1), [(1, "z"), (1, ""), (0, "ж")]), limit
    ):
        variant = line
        for pos, (n_deleted, inserted) in edits:
            variant = variant[:pos] + inserted + variant[pos + n_deleted :]
        variants.add(variant)
    for n_deleted in range(limit + 1):
        shorter = Shelf(
            sorted(variant for variant in variants if len(variant) == size - n_deleted)
        )
        assert len(collect_pairs(Shelf([line]), shorter)) == len(shorter.lines) > 0


@pytest.mark.parametrize("size", [40, 119, 120, 125, 400])
def test_candidate_search_finds_maximally_shifted_substrings(dice, size):
    # The edits to this line are synthetic.
    line = "".join(dice.choices("abcdefghijklmnop", k=size))
    limit = size * 15 // 100
    for n_inserted, step in product(range(limit // 2 + 1), (1, 3, 5, 6)):
        insertions, deletions = range(0, n_inserted * step, step), range(
            size - 1, size - 1 - (limit - n_inserted) * step, -step
        )
        variant = "".join(
            "z" * (pos in insertions) + char * (pos not in deletions)
            for pos, char in enumerate(line)
        )
        assert collect_pairs(
            Shelf([line, line[::-1]]), Shelf([variant, variant[::-1]])
        ) >= {(0, 0), (1, 1)}


@pytest.mark.parametrize("min_percent", [60, 80, 85, 88, 95])
@pytest.mark.parametrize("letters", ["0001", "abcdefghijklmnop", "Āȁ一丁"])
def test_shard_of_near_duplicates_is_reusable_across_searches(
    dice, letters, min_percent
):
    originals = [
        "".join(dice.choices(letters, k=size))
        for size in (38, 41, 110, 119, 120, 127, 400)
    ]
    limits = [len(line) * (100 - min_percent) // 100 for line in originals]
    variants = [
        (add_typos(dice, line, limit), line)
        for line, limit in zip(originals, limits)
        for _ in range(700)
    ]
    variants.sort(key=lambda pair: len(pair[0]))
    shorter = Shelf([variant for variant, _ in variants])
    for line in originals:
        expected = {
            (0, b)
            for b, (variant, original) in enumerate(variants)
            if original == line and len(variant) <= len(line)
        }
        assert expected and expected <= collect_pairs(
            Shelf([line]), shorter, min_percent
        )


def test_search_matches_all_shards_in_one_pass(dice, monkeypatch, tmp_path):
    def write_shard(shard_id, lines):
        roots = [100 * shard_id + n for n in range(len(lines))]
        path = tmp_path / f"{shard_id}.parquet"
        columns = {
            "shelf": [shard_id] * len(lines),
            "root": roots,
            "size": list(map(len, lines)),
        }
        pq.write_table(pa.table(columns | {"line": list(map(str.encode, lines))}), path)
        return {"shelf": shard_id, "file": path.as_uri()}

    def possible_pairs_spy(longer, *args):
        query_line_counts.append(len(longer.lines))
        return possible_pairs(longer, *args)

    query_line_counts = []
    monkeypatch.setattr(line_dedup, "possible_pairs", possible_pairs_spy)
    lines = [
        ["".join(dice.choices("abcdefghé丁", k=200 + shard_id)) for _ in range(30)]
        for shard_id in range(6)
    ]
    longer = [
        write_shard(shard_id, [*lines[shard_id], "z" * shard_id + lines[0][shard_id]])
        for shard_id in range(1, 6)
    ]
    (edges,) = line_dedup._search_shards(
        85, [pa.RecordBatch.from_pylist([{"a": longer, "b": write_shard(0, lines[0])}])]
    )
    assert {(edge["a"], edge["b"]) for edge in edges.to_pylist()} == {
        (100 * n + 30, n) for n in range(1, 6)
    }
    assert query_line_counts == [5 * 31]


@pytest.mark.parametrize("min_percent", [60, 85, 95])
@pytest.mark.parametrize(
    "name, value",
    [("_PIECES_PER_SORT", 50), ("_SEEDS_AT_ONCE", 16), ("_PLACE_BITS", 3)],
)
def test_candidate_search_has_no_false_negatives_across_batches(
    dice, monkeypatch, min_percent, name, value
):
    monkeypatch.setattr(edit_search, name, value)
    lines = [
        "".join(dice.choices("abcdé丁😀", k=size)) for size in (8, 21, 60, 64, 150)
    ]
    lines += [
        add_typos(dice, line, dice.randint(1, len(line) // 5)) for line in lines * 8
    ]
    expected = {
        (a, b)
        for (a, left), (b, right) in product(enumerate(lines), repeat=2)
        if len(left) >= len(right)
        and 0 < levenshtein(left, right) <= len(left) * (100 - min_percent) // 100
    }
    assert expected and expected <= collect_pairs(
        Shelf(lines), Shelf(lines), min_percent
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The invalid bytes are synthetic.
    texts = [
        b"abcdefghijklmnopqrst",
        b"ab\xffdefghi\x80klmnopq\xe4st",
        b"\x80bcde\x80ghijkl\x80nopqrs\x80",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text binary")
    assert [
        (row.doc_id, row.kept_doc_id) for row in find_duplicate_lines(docs).collect()
    ] == [(1, 0)]


def test_lower_bound_stops_early_once_threshold_is_exceeded(dice, monkeypatch):
    def best_fits_spy(longer, starts, *args):
        block_counts.append(len(starts))
        return original_best_fits(longer, starts, *args)

    block_counts = []
    original_best_fits = edit_search._best_fits
    monkeypatch.setattr(edit_search, "_best_fits", best_fits_spy)
    shard = Shelf(
        ["".join(dice.choices("abcdefghijklmnop", k=9 * 64)) for _ in range(20)]
    )
    a = np.arange(10)
    limits = shard.sizes[:10] * 15 // 100
    assert (edit_distance_lower_bounds(shard, a, shard, a + 10, limits) > limits).all()
    assert sum(block_counts) == 3 * len(a)


def test_staged_lines_use_less_disk_than_raw_text(spark, dice, monkeypatch):
    def settle_spy(df, **options):
        staged_df = settle(df, **options)
        if "line" in df.columns:
            footers = [
                pq.read_metadata(file.removeprefix("file://"))
                for file in staged_df.inputFiles()
            ]
            row_groups = [
                footer.row_group(i)
                for footer in footers
                for i in range(footer.num_row_groups)
            ]
            sizes.append(
                sum(
                    group.column(df.columns.index("line")).total_compressed_size
                    for group in row_groups
                )
            )
        return staged_df

    sizes = []
    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    rows = [
        (n, "".join(dice.choices("abcdefghijklmnop", k=300)), "a") for n in range(600)
    ]
    assert find_duplicate_lines(documents(spark, rows)).isEmpty()
    assert 0 < max(sizes) < 0.8 * 300 * 600
