"""Quality filters: remove per-host boilerplate lines and reject documents with too little content left.

A single pass over the texts computes each document's metrics and line hashes. Only the hashes are shuffled
to count documents per host and line, with partial aggregation in each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    followed_by,
    offsets_to_run_ids,
    sum_runs,
    mix64,
    argsort_hashes,
)
from tallyloom.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    join_decisions,
    remove_lines,
)
from tallyloom.llm.staging import settle
from tallyloom.llm.texts import WHITE_SPACE, TextSpans, iter_text_chunks, to_list_array
from tallyloom.operators.joins import lookup
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_METRICS_SCHEMA = f"""doc_id bigint, text_hash bigint, host string, {", ".join(f"{name} bigint" for name in METRIC_COLUMNS)},
                lines array<struct<line_no: int, line_hash: bigint, line_words: bigint>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents, regardless of
    host size. A `max_line_share` above 0 exempts lines that appear in at most that fraction of them.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.0
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics and filter decision for every row.

    Words are delimited by ASCII whitespace. word_chars counts their code points, n_symbols the `SYMBOLS`,
    n_dup_lines the non-blank lines that duplicate an earlier line, and n_repeat_words the words covered by a
    trigram that occurs more than once in the text. base_failed flags documents with too few words or too many
    repeated words, as well as null or empty texts.

    removed_lines holds the zero-based indices of the boilerplate lines, and n_removed_words counts their words.
    Line comparison ignores ASCII case, whitespace, punctuation and digit values; lines that normalise to an
    empty string are never removed. Document frequency counts distinct texts, so exact duplicates do not turn
    their own lines into boilerplate. A document is kept unless it is base_failed or too many of its words are
    removed. Null hosts are grouped as a single host.
    """
    metrics = settle(
        with_document_key(
            docs, F.col(host_col).cast("string").alias("host")
        ).mapInArrow(_compute_metrics, _METRICS_SCHEMA)
    )
    lines = metrics.select(*DOCUMENT_KEY, "host", F.inline("lines"))
    removals = (
        lookup(
            lines,
            settle(_find_boilerplate(metrics, rules)),
            ["host", "line_hash"],
            "left_semi",
        )
        .distinct()
        .groupBy(*DOCUMENT_KEY, "host")
        .agg(
            F.expr("sort_array(collect_list(line_no)) AS numbers"),
            F.expr("sum(line_words) AS lost"),
        )
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return lookup(metrics.drop("lines"), removals, [*DOCUMENT_KEY, "host"]).selectExpr(
        "doc_id",
        *METRIC_COLUMNS,
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND 100 * coalesce(lost, 0) <= {rules.max_removed_percent} * n_words AS kept",
        "coalesce(lost, 0) AS n_removed_words",
        "coalesce(numbers, array()) AS removed_lines",
        "host",
        "text_hash",
    )


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with their boilerplate lines removed."""
    decisions = evaluate_documents(docs, host_col, rules).filter(
        "NOT kept OR n_removed_words > 0"
    )
    changes = settle(
        decisions.select(*DOCUMENT_KEY, "host", "kept", "removed_lines").distinct()
    )
    joined = join_decisions(docs, changes, host=F.col(host_col).cast("string"))
    return remove_lines(joined.filter("kept IS NOT false"), "removed_lines")


def _find_boilerplate(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return host and line_hash for lines whose document frequency exceeds the thresholds."""
    frequent_lines = (
        metrics.select(
            "host", "text_hash", F.explode("lines.line_hash").alias("line_hash")
        )
        .groupBy("host", "line_hash")
        .agg(F.count_distinct("text_hash").alias("n_documents"))
        .filter(F.col("n_documents") > rules.max_line_documents)
    )
    if not rules.max_line_share:
        return frequent_lines.select("host", "line_hash")
    host_counts = metrics.groupBy("host").agg(
        F.count_distinct("text_hash").alias("host_documents")
    )
    exceeds_max_share = (
        F.col("n_documents") > F.col("host_documents") * rules.max_line_share
    )
    return (
        lookup(frequent_lines, host_counts, ["host"], "inner")
        .filter(exceeds_max_share)
        .select("host", "line_hash")
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        words, lines = texts.words(), texts.lines()
        words_per_line = np.diff(
            np.searchsorted(words.starts, lines.starts), append=len(words.starts)
        )
        yield pa.record_batch(
            {
                **{name: rows[name] for name in ("doc_id", "text_hash", "host")},
                "n_words": np.diff(words.bounds),
                "word_chars": texts.n_code_points() - texts.count(WHITE_SPACE),
                "n_symbols": texts.count(SYMBOLS),
                "n_dup_lines": _count_repeated_lines(lines, words_per_line > 0),
                "n_repeat_words": _count_repeated_words(words),
                "lines": _hash_lines(lines, words_per_line),
            }
        )


def _count_repeated_lines(lines: TextSpans, has_word: np.ndarray) -> np.ndarray:
    distinct_lines, line_ids = lines.strings.distinct()
    is_repeat = has_word.copy()
    is_repeat[
        np.unique(
            offsets_to_run_ids(lines.bounds) * len(distinct_lines) + line_ids,
            return_index=True,
        )[1]
    ] = False
    return sum_runs(is_repeat, lines.bounds)


def _count_repeated_words(words: TextSpans) -> np.ndarray:
    hashes = words.strings.hashes()
    text_ids = offsets_to_run_ids(words.bounds).astype(np.uint64)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = (
        followed_by(followed_by(hashes[:-2], hashes[1:-1]), hashes[2:])
        ^ mix64(text_ids[2:])
    )[starts]
    order = argsort_hashes(trigram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeat = np.zeros(len(hashes), np.bool_)
    is_repeat[repeat_starts] = is_repeat[repeat_starts + 1] = is_repeat[
        repeat_starts + 2
    ] = True
    return sum_runs(is_repeat, words.bounds)


def _hash_lines(lines: TextSpans, words_per_line: np.ndarray) -> pa.Array:
    normalised = lines.strings.normalised()
    is_nonempty = normalised.lengths() > 0
    line_numbers = (
        np.arange(len(is_nonempty)) - lines.bounds[offsets_to_run_ids(lines.bounds)]
    )
    fields = [
        line_numbers.astype(np.int32),
        normalised.hashes().view(np.int64),
        words_per_line,
    ]
    structs = pa.StructArray.from_arrays(
        [field[is_nonempty] for field in fields], ["line_no", "line_hash", "line_words"]
    )
    return to_list_array(
        structs, lengths_to_offsets(sum_runs(is_nonempty, lines.bounds))
    )
