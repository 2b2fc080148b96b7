"""Detect credentials in text by matching known patterns and testing long strings for randomness.

Uses only built-in SQL functions. The texts are read once, and only the matches are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    replace_text,
    join_decisions,
)
from tallyloom.llm.randomness import filter_random_strings
from tallyloom.llm.staging import settle
from tallyloom.operators.joins import lookup

# Regex for each span kind. The order breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
MIN_ASSIGNED_CHARS = 6

# No encoding uses both symbol sets. A match containing both is split three ways: on each set, and on all four symbols.
_SYMBOL_PATTERNS = ("[+/]", "[_-]")
_SPLIT_PATTERNS = (*_SYMBOL_PATTERNS, "[+/_-]")


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return doc_id, text_hash and `spans` (kind, start, end) for every row, with spans sorted by start, then kind.

    Offsets are zero-based code points, and end is exclusive. Matches of the same kind are leftmost and
    non-overlapping; different kinds may overlap. An assignment is reported if its value is long enough, and a
    'random' match if it passes `filter_random_strings`, with all distinct matches in the corpus as the test
    family. A match that mixes symbols from two encodings is split, and its sufficiently long substrings are
    tested instead; overlapping ones that pass are merged into one span. Null or empty texts have no spans.
    """
    doc_matches = settle(_extract_matches(docs))
    window = (
        Window.partitionBy(*DOCUMENT_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = settle(
        doc_matches.select(*DOCUMENT_KEY, F.inline("matches"))
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length("found")).over(window))
        .selectExpr(
            *DOCUMENT_KEY,
            "kind",
            "end - length(found) AS start",
            "end",
            "found",
            "rtrim('=', found) AS token"
        )
    )
    candidates = _split_by_encoding(matches.filter("kind = 'random'"))
    assigned_value = F.regexp_extract("found", PATTERNS["assign"], 2)
    secrets = matches.filter("kind != 'random'").filter(
        (F.col("kind") != "assign") | (F.length(assigned_value) >= MIN_ASSIGNED_CHARS)
    )
    random_spans = lookup(
        candidates,
        filter_random_strings(candidates, false_discovery_rate),
        ["token"],
        "semi",
    )
    secrets = secrets.select(*DOCUMENT_KEY, "kind", "start", "end").union(
        _merge_overlapping_spans(random_spans)
    )
    span = F.struct(
        "start", F.array_position(F.lit(list(PATTERNS)), F.col("kind")), "kind", "end"
    )
    spans = secrets.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("ordered")
    )
    return lookup(doc_matches.select(*DOCUMENT_KEY), spans, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        "coalesce(transform(ordered, span -> struct(span.kind, span.start, span.end)), array()) AS spans"
    )


def redact_secrets(
    docs: DataFrame, mark: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return all rows with the spans from `find_secrets` replaced by `mark`, merging overlapping spans."""
    secrets = (
        find_secrets(docs, false_discovery_rate).filter("size(spans) > 0").distinct()
    )
    text = F.col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text, acc.reach + 1, span.start - acc.reach)
        is_disjoint = (span.start >= acc.reach) | (acc.reach == 0)
        updated_text = F.when(
            is_disjoint, F.concat(acc.text, gap_text, F.lit(mark))
        ).otherwise(acc.text)
        return F.struct(
            updated_text.alias("text"), F.greatest(acc.reach, span.end).alias("reach")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("reach"))
    redacted = F.aggregate(
        "spans",
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.reach + 1)),
    )
    return replace_text(
        join_decisions(docs, settle(secrets)), F.col("spans").isNotNull(), redacted
    )


def _split_by_encoding(matches: DataFrame) -> DataFrame:
    """Return kind, start, end and token for single-encoding matches and for long substrings of mixed ones."""
    is_mixed = F.col("found").rlike(_SYMBOL_PATTERNS[0]) & F.col("found").rlike(
        _SYMBOL_PATTERNS[1]
    )
    window = (
        Window.partitionBy(*DOCUMENT_KEY, "start", "cut")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    substrings = (
        matches.filter(is_mixed)
        .withColumn("cut", F.explode(F.lit(list(_SPLIT_PATTERNS))))
        .selectExpr(
            *DOCUMENT_KEY,
            "kind",
            "start",
            "cut",
            "posexplode(split(found, cut)) AS (number, piece)"
        )
        .withColumn(
            "end", F.col("start") + F.sum(F.length("piece") + 1).over(window) - 1
        )
        .filter(F.col("piece").rlike(PATTERNS["random"]))
        .selectExpr(
            *DOCUMENT_KEY,
            "kind",
            "end - length(piece) AS start",
            "end",
            "rtrim('=', piece) AS token"
        )
    )
    return (
        matches.filter(~is_mixed).select(substrings.columns).union(settle(substrings))
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans of a single kind, returning kind, start and end."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_new", F.col("start") >= prev_max_end)
        .withColumn("stretch", F.count_if("is_new").over(window))
        .groupBy(*DOCUMENT_KEY, "kind", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each row's `matches`: kind, number, matched text, and gap since the previous match of that kind."""

    def build_match_array(kind: str, pattern: str) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(kind))
        match_structs = F.transform(
            gaps,
            lambda gap, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                F.col(kind)[index].alias("found"),
                F.length(gap).alias("gap"),
            ),
        )
        return F.when(F.size(kind) > 0, match_structs).otherwise(F.array())

    matches_by_kind = {
        kind: F.regexp_extract_all("text", F.lit(pattern), 0)
        for kind, pattern in PATTERNS.items()
    }
    all_matches = F.concat(
        *[build_match_array(kind, pattern) for kind, pattern in PATTERNS.items()]
    )
    return (
        with_document_key(docs)
        .withColumns(matches_by_kind)
        .select(*DOCUMENT_KEY, all_matches.alias("matches"))
    )
