"""Mix sources to target weights with Pareto order sampling, using only built-in SQL functions.

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample for
the remaining 0.4. The sample ranks each document by the odds of a uniform random number divided by the odds of
its inclusion probability, then selects the lowest ranks until the source is as close as possible to its target.

Inclusion probability grows with the bit length of the document's size, so the sample slightly favours
documents that give a model more context. The sampling plan has one row per source, and applying it does not
shuffle text unless there are too many sources to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import DOCUMENT_KEY, with_document_key
from tallyloom.llm.staging import settle, materialize_with_totals
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_sequential_ids, with_running_total

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INCLUSION_PROBABILITY = "least(1D, chance_per_priority * priority)"
_RANK = f"try_divide(draw / (1 - draw) * (1 - {_INCLUSION_PROBABILITY}), {_INCLUSION_PROBABILITY})"


@dataclass(frozen=True)
class Mix:
    """The per-source plan (`sources`), per-row sampling results (`draws`) and resampled rows (`documents`).

    sources: source, source_size, target, whole_copies, chance_per_priority and last_rank.
    draws: doc_id, size, source_size, target, taken, source, copies, chance and rank.
    """

    sources: DataFrame
    draws: DataFrame
    documents: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources = docs.selectExpr("string(source) AS source").distinct()
    numbered = with_sequential_ids(sources, [F.asc_nulls_last("source")], "number")
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample `fraction` of the corpus's words from its sources, in proportion to `weights` (source, weight).

    A document's size is its word count, or 0 for null text. Each target is capped at `max_copies` times the
    source's size, and the excess is redistributed to the other sources by weight. Sources without a positive
    weight contribute nothing, and null is treated as a regular source. A source misses its target by at most
    half the size of the document at its sampling cutoff. Duplicate rows are sampled together. The result is
    deterministic for a given seed.
    """
    if fraction < 0 or max_copies < 1:
        raise ValueError(
            "the share cannot be negative, and a document must be allowed one copy"
        )
    sized_docs = settle(_with_size_and_draw(docs, seed))
    size_classes = settle(
        sized_docs.groupBy("source", "priority").agg(F.sum("size").alias("capacity"))
    )
    quotas = settle(_compute_quotas(size_classes, weights, fraction, max_copies))
    buckets = size_classes.withColumn("weight", F.expr("priority * capacity"))
    sampling_rates = _solve_water_filling(
        buckets, quotas.selectExpr("source", "remainder AS amount"), "source"
    )
    quotas = settle(
        lookup(
            quotas,
            sampling_rates.selectExpr("source", "level AS chance_per_priority"),
            ["source"],
        )
    )
    sources = settle(
        lookup(
            quotas.drop("remainder"),
            _compute_rank_cutoffs(sized_docs, quotas),
            ["source"],
        )
    )
    draws = _with_copy_counts(sized_docs, sources).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "chance",
        "rank",
    )
    rows = _with_copy_counts(
        _with_size_and_draw(docs, seed, F.struct("*").alias("row")), sources
    )
    return Mix(
        sources,
        draws,
        rows.select("row", F.expr("explode(array_repeat(true, copies))")).select(
            "row.*"
        ),
    )


def _with_size_and_draw(docs: DataFrame, seed: int, *extra_cols: Column) -> DataFrame:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2.0**52
    return (
        with_document_key(
            docs, F.col("source").cast("string").alias("source"), *extra_cols
        )
        .withColumns(
            {
                "size": F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint"),
                "draw": uniform,
            }
        )
        .withColumn("priority", F.expr("IF(size = 0, 0, length(bin(size)))"))
        .drop("text", "text_hash")
    )


def _compute_quotas(
    size_classes: DataFrame, weights: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, split into whole copies and a remainder in words."""
    # Use decimals so that sums do not depend on row order.
    source_weights = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.expr("max(try_cast(weight AS decimal(27, 12))) AS weight"))
    source_sizes = size_classes.groupBy("source").agg(
        F.sum("capacity").alias("source_size")
    )
    sources = settle(
        lookup(source_sizes, source_weights, ["source"]).selectExpr(
            "source",
            "source_size",
            "greatest(weight, 0) AS weight",
            f"{max_copies:d} * source_size AS capacity",
            "0 AS corpus",
        )
    )
    corpus_target = sources.groupBy("corpus").agg(
        (F.sum("source_size") * float(fraction)).alias("amount")
    )
    return (
        lookup(
            sources, _solve_water_filling(sources, corpus_target, "corpus"), ["corpus"]
        )
        .selectExpr(
            "source", "source_size", "least(double(capacity), level * weight) AS target"
        )
        .selectExpr(
            "*",
            "coalesce(int(floor(try_divide(target, source_size))), 0) AS whole_copies",
        )
        .selectExpr(
            "*", "greatest(target - whole_copies * source_size, 0D) AS remainder"
        )
    )


def _solve_water_filling(
    buckets: DataFrame, amounts: DataFrame, group_col: str
) -> DataFrame:
    """Find each group's `level` such that min(level * weight, capacity) sums to `amount` over its buckets."""
    is_saturated = "level * weight >= capacity"
    levels = amounts.withColumn("level", F.lit(0.0))
    n_saturated = None
    while True:
        next_levels = (
            lookup(
                buckets,
                levels.select(group_col, "amount", "level"),
                [group_col],
                "inner",
            )
            .groupBy(group_col, "amount", "level")
            .agg(
                F.expr(f"count_if({is_saturated}) AS n_full"),
                F.expr(f"sum(IF({is_saturated}, capacity, 0)) AS held"),
                F.expr(f"double(sum(IF({is_saturated}, 0, weight))) AS open_weight"),
            )
            .withColumn(
                "level",
                F.expr("greatest(level, try_divide(amount - held, open_weight))"),
            )
        )
        prev_n_saturated = n_saturated
        levels, n_saturated = materialize_with_totals(next_levels, "n_full")
        if n_saturated == prev_n_saturated:
            return levels.select(group_col, "level")


def _compute_rank_cutoffs(sized_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the highest sampled rank for each source. Large sources are sorted across multiple tasks."""
    ranked = (
        lookup(sized_docs, quotas, ["source"])
        .withColumn("rank", F.expr(_RANK))
        .filter("rank IS NOT NULL")
    )
    rank_sizes = settle(
        ranked.groupBy("source", "remainder", "rank").agg(F.sum("size").alias("size"))
    )
    running_totals = settle(
        with_running_total(rank_sizes, ["source", "rank"], F.col("size"), "reach")
    )
    source_offsets = running_totals.groupBy("source").agg(
        F.expr("min(reach - size) AS start")
    )
    sampled = lookup(running_totals, settle(source_offsets), ["source"]).filter(
        "reach - start - size / 2 <= remainder"
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))


def _with_copy_counts(sized_docs: DataFrame, sources: DataFrame) -> DataFrame:
    ranked = lookup(sized_docs, sources, ["source"]).selectExpr(
        "*", f"{_INCLUSION_PROBABILITY} AS chance", f"{_RANK} AS rank"
    )
    return ranked.selectExpr(
        "*", "whole_copies + IF(rank <= last_rank, 1, 0) AS copies"
    )
