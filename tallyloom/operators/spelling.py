"""Fuzzy-match strings within a Levenshtein distance of two, using blocking keys to limit comparisons.

Each known string is split into segments called cells. Two edits affect at most two cells, so for some pair of
cells the remaining text appears unchanged in the input: the prefix at the start, the suffix at the end and the
middle shifted by at most one position. That remaining text forms the blocking key for the join.

Names that follow a template differ in only one or two cells and produce hot keys, whose cells are bisected
repeatedly. If a key is still hot at single-character width, it is extended with the edit types. A key match
then guarantees the edit distance, so only the smallest name for that key needs to be checked.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.session import get_shuffle_partitions
from tallyloom.sinks.scratch import stage, stage_and_count

# A blocking key shared by more known strings than this is a hot key (flagged in the `crowded` column).
MAX_KNOWN_PER_KEY = 16

_MAX_CELLS = 8
_ROW_COLUMNS = ("text", "name", "size", "first_grew")


def match_within_two_edits(
    input_df: DataFrame, known_df: DataFrame, max_known_per_key: int = MAX_KNOWN_PER_KEY
) -> DataFrame:
    """Return `typed`, `name` and Levenshtein `distance` for each input's closest match within two edits.

    Unmatched inputs are omitted. Both DataFrames must be deduplicated, and every known string must have a
    `name`. Ties are broken by the smallest name.
    """
    matches = stage(
        input_df.join(
            known_df.selectExpr("known AS typed", "name", "0 AS distance"), "typed"
        )
    )
    for n_edits in (1, 2):
        best_matches = (
            generate_candidates(
                input_df.join(matches, "typed", "left_anti"),
                known_df,
                n_edits,
                max_known_per_key,
            )
            .filter(F.levenshtein("typed", "known", n_edits) >= 0)
            .groupBy("typed")
            .agg(F.min("name"), F.lit(n_edits))
        )
        matches = matches.union(stage(best_matches.toDF(*matches.columns)))
    return matches


def generate_candidates(
    input_df: DataFrame,
    known_df: DataFrame,
    n_edits: int,
    max_known_per_key: int = MAX_KNOWN_PER_KEY,
) -> DataFrame:
    """Return candidate pairs (key, typed, known, name), at most `max_known_per_key` per input string and key.

    The candidates include the smallest name at exactly `n_edits` edits, provided no known string is closer.
    """
    cells = _generate_edit_cells(
        input_df.selectExpr("typed AS text", "string(NULL) AS name"),
        n_edits,
        growths="array(-1, 0, 1)",
    )
    cells = cells.union(
        _generate_edit_cells(
            known_df.selectExpr("known AS text", "name"), n_edits, growths="array(0)"
        )
    )
    candidate_dfs, n_hot_rows = [], None
    while n_hot_rows != 0:
        cells = cells.withColumn(
            "key", F.expr(_blocking_key_sql("first + width", "second + width"))
        )
        key_counts = cells.groupBy("key").agg(
            F.expr("count(name) AS n_known"), F.expr("count(*) AS n_rows")
        )
        shared_keys = key_counts.filter("0 < n_known AND n_known < n_rows").selectExpr(
            "key", f"n_known > {max_known_per_key:d} AS crowded"
        )
        cells, n_hot_rows = stage_and_count(
            lookup(cells, stage(shared_keys), ["key"], "inner"), "crowded"
        )
        candidate_dfs.append(_pairs(cells.filter("NOT crowded")))
        if n_hot_rows:
            candidate_dfs.append(
                _pairs(
                    _generate_match_keys(cells.filter("crowded AND width = 1"), n_edits)
                )
            )
            cells = _bisect_cells(cells.filter("crowded AND width > 1"), n_edits)
    return reduce(DataFrame.union, candidate_dfs)


def _generate_edit_cells(texts: DataFrame, n_edits: int, growths: str) -> DataFrame:
    """Generate one row per combination of per-edit length change and affected cells.

    `size` is the string length before the edits. A cell spans `width` positions starting at `first` or `second`.
    An edit either changes the character at its position or inserts one before it.
    """
    return (
        _repartition_by_text(texts)
        .selectExpr("*", f"explode({growths}) AS first_grew")
        .selectExpr(
            "*", f"explode({growths if n_edits == 2 else 'array(0)'}) AS second_grew"
        )
        .selectExpr("*", "length(text) - first_grew - second_grew AS size")
        .filter("size >= 0")
        .selectExpr(
            *_ROW_COLUMNS,
            f"greatest(1, int(shiftleft(1, length(bin(size))) DIV {_MAX_CELLS})) AS width",
        )
        .selectExpr("*", "explode(sequence(0, size, width)) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, {'size' if n_edits == 2 else 'first'}, width)) AS second",
        )
    )


def _bisect_cells(cells: DataFrame, n_edits: int) -> DataFrame:
    return (
        _repartition_by_text(cells)
        .withColumn("width", F.expr("int(width DIV 2)"))
        .withColumn("first", F.expr("explode(array(first, first + width))"))
        .withColumn("second", F.expr("explode(array(second, second + width))"))
        .filter(f"first {'<=' if n_edits == 2 else '='} second AND second <= size")
        .select(*_ROW_COLUMNS, "width", "first", "second")
    )


def _generate_match_keys(cells: DataFrame, n_edits: int) -> DataFrame:
    """Generate keys that encode the edit types, keeping one known string per key.

    Each edit deletes at most one character and inserts at most one.
    """
    second_growth_sql = "length(text) - size - first_grew"
    keyed = (
        _repartition_by_text(cells)
        .selectExpr("*", "explode(array(0, 1)) AS first_cut")
        .selectExpr(
            "*",
            f"explode({'array(0, 1)' if n_edits == 2 else 'array(0)'}) AS second_cut",
        )
        .filter(
            f"first_cut + first_grew IN (0, 1) AND second_cut + {second_growth_sql} IN (0, 1)"
        )
        .withColumn("second", F.expr("greatest(second, first + first_cut)"))
        .filter("second + second_cut <= size")
        .selectExpr(
            f"{_blocking_key_sql('first + first_cut', 'second + second_cut')} AS key",
            "text",
            "name",
        )
    )
    first_known_per_key = (
        keyed.filter("name IS NOT NULL")
        .groupBy("key")
        .agg(F.min_by("text", "name"), F.min("name"))
    )
    return keyed.filter("name IS NULL").union(first_known_per_key)


def _blocking_key_sql(first_end: str, second_end: str) -> str:
    middle_sql = f"substr(text, {first_end} + first_grew + 1, greatest(second - ({first_end}), 0))"
    unchanged_parts_sql = (
        f"left(text, first), {middle_sql}, right(text, size - ({second_end}))"
    )
    return f"xxhash64(size, first, {first_end}, second, {second_end}, {unchanged_parts_sql})"


def _pairs(keyed: DataFrame) -> DataFrame:
    probes = keyed.filter("name IS NULL").selectExpr("key", "text AS typed").distinct()
    return lookup(
        probes,
        keyed.filter("name IS NOT NULL").selectExpr("key", "text AS known", "name"),
        ["key"],
        "inner",
    )


def _repartition_by_text(df: DataFrame) -> DataFrame:
    # A small input explodes into many keys, so use an explicit partition count rather than one based on size.
    return df.repartition(get_shuffle_partitions(df.sparkSession), "text")
