"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.digests import row_hash
from tallyloom.session import get_shuffle_partitions
from tallyloom.sinks.scratch import stage, stage_and_count

# Approximate number of rows from each side of the join in one tile.
TILE_SIZE = 512
# Maximum number of 64-bit words in a Bloom filter, which bounds the broadcast size.
BLOOM_FILTER_WORDS = 2**22

_HASHES_PER_WORD = 6


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, using null-safe equality.

    No broadcast is forced: Spark broadcasts the table only if it is below the session's threshold, and
    otherwise shuffles both sides and splits skewed partitions. It can only split them if the join does
    not share its partitioning with an upstream or downstream aggregate. Null-safe join keys are
    partitioned differently from plain ones, which guarantees that.
    """
    aliases = {key: f"_table_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def apply_bloom_filter(
    rows: DataFrame, hashes: DataFrame, on: str, max_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose 64-bit hash `on` is in `hashes`, plus some false positives, without shuffling the rows.

    Each hash sets four bits in one word of a Bloom filter. A filter that saturates at `max_words` has a
    higher false positive rate, but never produces false negatives.
    """
    hashes, n_hashes = stage_and_count(hashes.select(on))
    word_index = f"pmod(shiftright(`{on}`, 24), {min(n_hashes // _HASHES_PER_WORD + 1, max_words)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(`{on}`, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    bloom_filter = hashes.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Run a salted, null-safe inner join of two DataFrames of distinct rows that may both repeat a key.

    Intended for inherently many-to-many joins. Keys are counted first, and those present on only one side
    are dropped. Each key's pairs are then salted into a grid of tiles sized by its row counts, so a hot key
    is spread across all tasks. Apart from the join keys, the two sides must not share any column names.
    """
    # Keys whose hashes collide share a grid, which does not affect correctness.
    key_hash = row_hash(*on).alias("_hash")
    tagged_hashes = left.select(key_hash, F.lit(True).alias("_left")).union(
        right.select(key_hash, F.lit(False))
    )
    grid_sizes = stage(
        tagged_hashes.groupBy("_hash")
        .agg(
            F.expr(f"ceil(count_if(_left) / {tile_size}) AS _tile_rows"),
            F.expr(f"ceil(count_if(NOT _left) / {tile_size}) AS _tile_columns"),
        )
        .filter("_tile_rows > 0 AND _tile_columns > 0")
    )
    tile_key = ["_key", "_tile_row", "_tile_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        payload_cols = [name for name in df.columns if name not in on]
        return (
            lookup(df.select("*", key_hash), grid_sizes, ["_hash"], "inner").select(
                F.struct(*on).alias("_key"),
                F.pmod(F.xxhash64(*payload_cols), f"{salt_col}s").alias(salt_col),
                F.expr(f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}"),
                *payload_cols,
            )
            # Tiles are small before the join and large after it, so partitions must not be coalesced by size.
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_key)
        )

    pairs = salt_and_replicate(left, "_tile_row", "_tile_column").join(
        salt_and_replicate(right, "_tile_column", "_tile_row"), tile_key
    )
    return pairs.select(
        "_key.*", *[name for name in pairs.columns if name not in tile_key]
    )
