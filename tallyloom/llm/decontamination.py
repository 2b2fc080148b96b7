"""Detect and remove corpus passages that overlap with benchmark items.

Each document's words are streamed through a suffix automaton built from the items, which yields the longest
match ending at each word. Texts are scanned without a shuffle. Each automaton covers a size-bounded partition
of the benchmark. Every partition costs one pass over the corpus, but partitioning does not change the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    sum_runs,
)
from tallyloom.llm.automaton import SuffixAutomaton
from tallyloom.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    replace_text,
    join_decisions,
)
from tallyloom.llm.staging import settle
from tallyloom.llm.texts import (
    NOT_ALPHANUMERIC,
    TextSpans,
    Texts,
    iter_text_chunks,
    to_list_array,
)
from tallyloom.llm.workers import broadcast_worker_resource
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_running_total
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# An automaton uses roughly 100x as much memory as the items it is built from.
PART_BYTES = 2 * 2**20

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SCAN_SCHEMA = f"""doc_id bigint, text_hash bigint, n_words bigint, longest_match bigint, item_ids array<string>,
               spans array<struct<{", ".join(f"{name}: int" for name in _SPAN_FIELDS)}>>, hit_text string"""
_MERGED_SPANS = """
    aggregate(sort_array(concat(spans, more.spans)), slice(spans, 1, 0), (done, span) ->
        IF(span.first_word <= try_element_at(done, -1).end_word,
           array_append(slice(done, 1, size(done) - 1), named_struct(
               'first_word', element_at(done, -1).first_word,
               'end_word', greatest(element_at(done, -1).end_word, span.end_word),
               'start', element_at(done, -1).start,
               'end', greatest(element_at(done, -1).end, span.end))),
           array_append(done, span)))"""
_TEXT_WITHOUT_SPANS = """array_join(zip_with(concat(array(0), spans.end), concat(spans.start, array(length(hit_text))),
                                   (start, stop) -> substr(hit_text, start + 1, stop - start)), '')"""


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it has at least `min_words` words or covers at least `min_coverage` of its item's words."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a match needs at least one word, and a coverage above 0 and up to 1"
            )

    def window_length(self, n_item_words: int) -> int:
        return min(self.min_words, math.ceil(self.min_coverage * n_item_words))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report each row's overlap with the benchmark items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns
    doc_id, text_hash, n_words, longest_match (in words, whether or not it qualifies), n_hit (words within
    qualifying matches), item_ids (of those matches, sorted as strings), spans (first_word, end_word and code
    point offsets start, end; all zero-based and end-exclusive) and cut_text (the text with the spans removed,
    or null if there are none).

    Null or empty text has no words, so such an item matches nothing. Item ids are deduplicated. An item with
    a null id is matched but omitted from item_ids.
    """
    return _build_report(docs, _build_matchers(benchmark, limits, part_bytes))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_ratio: float = 0.5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans reported by `find_contamination`, leaving clean rows unchanged.

    A document is dropped if more than `max_hit_ratio` of its words are contaminated, or if removing a span
    joins the surrounding words into a new match.
    """
    matchers = _build_matchers(benchmark, limits, part_bytes)
    contaminated = settle(
        _build_report(docs, matchers)
        .filter("n_hit > 0")
        .select(*DOCUMENT_KEY, "n_words", "n_hit", "cut_text")
        .distinct()
    )
    cleaned = contaminated.select("doc_id", F.col("cut_text").alias("text"))
    rescan_report = (
        _build_report(cleaned, matchers)
        .selectExpr("doc_id", "text_hash AS cut_hash", "n_hit > 0 AS hit_again")
        .distinct()
    )
    should_drop = F.col("hit_again") | (
        F.col("n_hit") > F.col("n_words") * max_hit_ratio
    )
    rescanned = lookup(
        contaminated.withColumn("cut_hash", F.xxhash64("cut_text")),
        rescan_report,
        ["doc_id", "cut_hash"],
    )
    joined = join_decisions(
        docs,
        settle(rescanned.select(*DOCUMENT_KEY, "cut_text", should_drop.alias("goes"))),
    )
    return replace_text(
        joined.filter("goes IS NOT true"),
        F.col("cut_text").isNotNull(),
        F.col("cut_text"),
    )


class ItemMatcher:
    """Matches text against benchmark items, using a vectorized prefilter to limit where the suffix automaton runs."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], limits: MatchThresholds
    ) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        words = (
            Texts.joined([text for _, text in items]).lowered().words(NOT_ALPHANUMERIC)
        )
        distinct_words, word_ids = words.strings.distinct()
        self._number_of = {word: word_id for word_id, word in enumerate(distinct_words)}
        self._unknown = len(distinct_words)
        sequences = [
            word_ids[start:stop].tolist() for start, stop in pairwise(words.bounds)
        ]
        window_lengths = np.array(
            [limits.window_length(len(sequence)) for sequence in sequences], np.int64
        )
        self._automaton = SuffixAutomaton(sequences, window_lengths.tolist())
        self._shortest_window = window_lengths[window_lengths > 0].min(
            initial=limits.min_words
        )
        item_indices = offsets_to_run_ids(words.bounds)
        self._known_pairs = np.unique(
            np.append(
                self._pairs(word_ids)[item_indices[1:] == item_indices[:-1]], 2**62
            )
        )
        self._in_tiny_window = np.zeros(self._unknown + 1, np.bool_)
        self._in_tiny_window[word_ids[window_lengths[item_indices] < 3]] = True

    def match(self, words: TextSpans) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Return the longest match length ending at each word, a per-word hit mask and the matched item ids per text."""
        distinct_words, inverse = words.strings.distinct()
        word_ids = np.fromiter(
            map(self._number_of.get, distinct_words, repeat(self._unknown)), np.int64
        )[inverse]
        lengths, candidates = self._short_matches(word_ids, words.bounds)
        # Insert an unknown word before each candidate run to reset the automaton to its root.
        run_starts = np.flatnonzero(lengths[candidates] == 1)
        stream = np.insert(word_ids[candidates], run_starts, self._unknown)
        steps = np.fromiter(
            self._automaton.follow(stream.tolist()), (np.int64, 2), len(stream)
        )
        states, lengths[candidates] = steps[stream != self._unknown].T

        is_hit = np.zeros(len(word_ids), np.bool_)
        items_per_text: list[set[int]] = [set() for _ in words.bounds[1:]]
        is_long_enough = lengths[candidates] >= self._shortest_window
        ends = candidates[is_long_enough] + 1
        text_indices = np.searchsorted(words.bounds, ends) - 1
        for end, text_index, state, length in np.column_stack(
            [ends, text_indices, states[is_long_enough], lengths[ends - 1]]
        ).tolist():
            for window_length, window_items in self._automaton.windows(state, length):
                is_hit[end - window_length : end] = True
                items_per_text[text_index] |= window_items
        return (
            lengths,
            is_hit,
            [
                sorted({self._item_ids[item] for item in matched} - {None})
                for matched in items_per_text
            ],
        )

    def _short_matches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match lengths capped at two, and the candidate word positions that need the automaton.

        A match cannot span a bigram that does not occur in any item.
        """
        bigrams = self._pairs(word_ids)
        continues_run = np.zeros(len(word_ids) + 1, np.bool_)
        continues_run[1:-1] = (
            self._known_pairs[np.searchsorted(self._known_pairs, bigrams)] == bigrams
        )
        continues_run[bounds] = False
        run_offsets = np.flatnonzero(~continues_run)
        run_lengths = np.diff(run_offsets)
        is_candidate = (run_lengths > 2) | (
            sum_runs(self._in_tiny_window[word_ids], run_offsets) > 0
        )
        match_lengths = (word_ids != self._unknown).astype(np.int64) + continues_run[
            :-1
        ]
        return match_lengths, ranges(
            run_offsets[:-1][is_candidate], run_lengths[is_candidate]
        )

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1].astype(np.int64) * (self._unknown + 1) + word_ids[1:]


def _build_matchers(
    benchmark: DataFrame, limits: MatchThresholds, part_bytes: int
) -> list[Callable[[], ItemMatcher]]:
    """Build one matcher per `part_bytes` partition. Items are assigned by starting byte offset, counting id bytes."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "binary(string(text)) AS text"
    ).dropna(subset="text")
    item_bytes = F.expr(
        "bigint(octet_length(text)) + coalesce(octet_length(item_id), 0) + 1"
    )
    partitioned = with_running_total(
        items, ["item_id", "text"], item_bytes, "stop"
    ).withColumn("start", F.col("stop") - item_bytes)
    partitioned = settle(
        partitioned.selectExpr("item_id", "text", f"start DIV {part_bytes:d} AS part")
    )
    parts = sorted(
        part for (part,) in partitioned.select("part").distinct().collect()
    ) or [0]
    items_per_part = (
        [
            (row.item_id, bytes(row.text))
            for row in partitioned.filter(f"part = {part}").collect()
        ]
        for part in parts
    )
    return [
        broadcast_worker_resource(
            benchmark.sparkSession, partial(ItemMatcher, limits=limits), items
        )
        for items in items_per_part
    ]


def _build_report(
    docs: DataFrame, matchers: list[Callable[[], ItemMatcher]]
) -> DataFrame:
    report, *other_scans = (
        with_document_key(docs).mapInArrow(
            partial(_scan_batches, matcher), _SCAN_SCHEMA
        )
        for matcher in matchers
    )
    for scan in other_scans:
        deduplicated = scan.dropDuplicates(DOCUMENT_KEY).select(
            *DOCUMENT_KEY, F.struct("*").alias("more")
        )
        merged = lookup(report, deduplicated, DOCUMENT_KEY).selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            "greatest(longest_match, more.longest_match) AS longest_match",
            "sort_array(array_union(item_ids, more.item_ids)) AS item_ids",
            f"{_MERGED_SPANS} AS spans",
            "coalesce(hit_text, more.hit_text) AS hit_text",
        )
        report = settle(merged)
    return report.selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "longest_match",
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit",
        "item_ids",
        "spans",
        f"IF(hit_text IS NULL, NULL, {_TEXT_WITHOUT_SPANS}) AS cut_text",
    )


def _scan_batches(
    matcher: Callable[[], ItemMatcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        words = texts.lowered().words(NOT_ALPHANUMERIC)
        lengths, is_hit, item_ids = matcher().match(words)
        longest_match = np.zeros(len(rows), np.int64)
        np.maximum.at(longest_match, offsets_to_run_ids(words.bounds), lengths)
        hit_rows = pa.array(
            np.arange(len(rows)), mask=sum_runs(is_hit, words.bounds) == 0
        )
        yield pa.record_batch(
            {
                **{name: rows[name] for name in DOCUMENT_KEY},
                "n_words": np.diff(words.bounds),
                "longest_match": longest_match,
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                "spans": _build_hit_spans(texts, words, np.flatnonzero(is_hit)),
                "hit_text": rows["text"].take(hit_rows),
            }
        )


def _build_hit_spans(texts: Texts, words: TextSpans, hits: np.ndarray) -> pa.Array:
    """Return the spans of consecutive contaminated words in each text."""
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    is_span_start = np.diff(hits + text_indices, prepend=-2) > 1
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    continuation_offsets = np.flatnonzero(texts.is_among(bytes(range(0x80, 0xC0))))
    byte_offsets = (
        texts.bounds[text_indices],
        words.starts[first_words],
        words.starts[last_words] + words.strings.lengths()[last_words],
    )
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    )
    fields = (
        first_words - words.bounds[text_indices],
        last_words + 1 - words.bounds[text_indices],
        start - text_start,
        end - text_start,
    )
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], _SPAN_FIELDS
    )
    return to_list_array(
        spans,
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts.bounds) - 1)),
    )
