"""Partition a corpus into shards within a byte limit using extendible hashing.

A shard holds the documents whose id hashes start with its bit prefix. The corpus starts as a single shard, and
only shards over the limit are split on the next bit. The directory maps each slot, a longer hash prefix, to its
shard. When slots are too coarse, a page of longer prefixes is added for just those slots instead of doubling
the whole directory. Splits are computed from per-slot byte totals, so text is only shuffled for the write.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import with_document_key
from tallyloom.llm.staging import settle, materialize_with_totals, working_tables
from tallyloom.operators.joins import lookup
from tallyloom.sources.folders import Folder

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 63
_PAGE_BITS = 6


@dataclass(frozen=True)
class ShardedOutput:
    """The written `documents`, with the shard name as the last column, and the shard `directory`."""

    documents: DataFrame
    directory: DataFrame


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty slot: slot_bits, slot, shard, depth, shard_bytes and oversized.

    A shard's name is 'b' followed by its `depth`-bit prefix. Its size is the total UTF-8 bytes of its texts, with
    nulls counting as zero. Rows with the same id cannot be split, so if they alone exceed the limit, as a very
    long text can, they get a dedicated shard marked oversized. Rows with a null id are hashed by their text.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    with working_tables(docs.sparkSession) as keep:
        sizes = with_document_key(docs).select(
            _doc_id_hash("text_hash").alias("hash"),
            F.octet_length("text").alias("n_bytes"),
        )
        unassigned, n_unassigned, n_bytes = materialize_with_totals(
            sizes, "1", "n_bytes"
        )
        min_depth, slot_bits = 0, (n_bytes // max_bytes).bit_length() + 2
        pages = []
        while n_unassigned or not pages:
            doc_slots = unassigned.withColumn(
                "slot", _hash_to_slot(F.col("hash"), slot_bits)
            )
            pages.append(
                settle(
                    _resolve_shard_prefixes(doc_slots, min_depth, slot_bits, max_bytes)
                )
            )
            unassigned, n_unassigned = materialize_with_totals(
                lookup(doc_slots, pages[-1], ["slot"], "left_anti"), "1"
            )
            min_depth, slot_bits = slot_bits + 1, min(
                slot_bits + _PAGE_BITS, _HASH_BITS
            )
        return keep(reduce(DataFrame.union, pages))


def locate_shards(ids: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up the shard for each doc_id using only the directory. The shard is null if the id's slot is empty."""
    return _with_shard(
        ids.select("doc_id", _doc_id_hash("NULL").alias("hash")), directory
    ).select("doc_id", "shard")


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> ShardedOutput:
    """Write all rows to a new `documents` folder as Parquet partitioned by shard, alongside the shard `directory`.

    The partition column is `shard`, with underscores appended as needed to avoid colliding with an input column.
    """
    spark = docs.sparkSession
    output_path = Folder(spark, output_dir).path
    shard_col = "shard"
    while shard_col in map(str.lower, docs.columns):
        shard_col += "_"
    directory = build_shard_directory(docs, max_bytes)
    rows = with_document_key(docs, F.struct("*").alias("row")).select(
        "row", _doc_id_hash("text_hash").alias("hash")
    )
    sharded = _with_shard(rows, directory).select(
        "row.*", F.col("shard").alias(shard_col)
    )
    sharded.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(
        f"{output_path}/documents", compression="zstd"
    )
    directory.write.parquet(f"{output_path}/directory")
    written = spark.read.schema(sharded.schema).parquet(f"{output_path}/documents")
    return ShardedOutput(
        written, spark.read.schema(directory.schema).parquet(f"{output_path}/directory")
    )


def _doc_id_hash(fallback_sql: str) -> Column:
    return F.expr(
        f"shiftrightunsigned(xxhash64(coalesce(bigint(doc_id), {fallback_sql})), {64 - _HASH_BITS})"
    )


def _hash_to_slot(id_hash: Column, slot_bits: int) -> Column:
    return F.shiftright(id_hash, _HASH_BITS - slot_bits)


def _resolve_shard_prefixes(
    doc_slots: DataFrame, min_depth: int, slot_bits: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that needs no further split, omitting slots that have none."""
    slot_stats = doc_slots.groupBy("slot").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes = (
        settle(slot_stats)
        .selectExpr("*", f"explode(sequence({min_depth}, {slot_bits})) AS depth")
        .selectExpr("*", f"shiftright(slot, {slot_bits} - depth) AS prefix")
    )
    eligible_prefixes = (
        prefixes.groupBy("depth", "prefix")
        .agg(
            F.sum("n_bytes").alias("shard_bytes"),
            F.expr("min(lowest) = max(highest) AS one_key"),
        )
        .filter(f"shard_bytes <= {max_bytes:d} OR one_key")
    )
    return (
        lookup(prefixes, eligible_prefixes, ["depth", "prefix"], "inner")
        .groupBy("slot")
        .agg(F.expr("min(struct(depth, prefix, shard_bytes)) AS bucket"))
        .selectExpr(
            f"{slot_bits} AS slot_bits",
            "slot",
            "concat('b', lpad(bin(bucket.prefix), bucket.depth, '0')) AS shard",
            "bucket.depth",
            "bucket.shard_bytes",
            f"bucket.shard_bytes > {max_bytes:d} AS oversized",
        )
    )


def _with_shard(df: DataFrame, directory: DataFrame) -> DataFrame:
    df = df.withColumn("shard", F.lit(None).cast("string"))
    for (slot_bits,) in directory.select("slot_bits").distinct().collect():
        page = directory.filter(F.col("slot_bits") == slot_bits).selectExpr(
            "slot", "shard AS found"
        )
        df = lookup(
            df.withColumn("slot", _hash_to_slot(F.col("hash"), slot_bits)),
            page,
            ["slot"],
        )
        df = df.withColumn("shard", F.coalesce("shard", "found")).drop("found")
    return df
