"""Find duplicate and near-duplicate workbooks submitted under different file names.

Each file is represented by its set of distinct row hashes (the `figure` column), and files are compared by
Jaccard similarity. MinHash LSH finds candidates in one scan without shuffling the ledger. Identical files are
deduplicated to one canonical file, and the exact similarity is then computed for every candidate pair.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.digests import content_digest, row_hash
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.joins import lookup, tiled_join
from tallyloom.sinks.scratch import stage

# Two files collide in at least one band with probability 99.8% at similarity 0.8, and 0.02% at 0.1.
BANDS = 16
HASHES_PER_BAND = 5

# Files with up to this many row hashes are compared by array intersection. Larger ones use a join on the hash.
ARRAY_LIMIT = 10_000

_FIGURE_COLUMNS = ("account_number", "company_name", "date_text", "metric", "cost")
_PAIR_COLUMNS = ("original_a", "original_b", "size_a", "size_b")


def find_similar_files(
    ledger: DataFrame, threshold: float = 0.8, array_limit: int = ARRAY_LIMIT
) -> DataFrame:
    """Return pairs (file_a < file_b) with their exact Jaccard similarity, where it is at least `threshold`.

    Identical files are always found. The LSH bands are tuned for thresholds of 0.8 and above.
    """
    row_hashes = ledger.withColumn("cost", finite_or_null()).select(
        "file_name", row_hash(*_FIGURE_COLUMNS).alias("figure")
    )
    candidate_files = stage(_find_candidate_files(row_hashes))
    distinct_hashes = stage(
        lookup(row_hashes, candidate_files, ["file_name"], "left_semi").distinct()
    )
    files = stage(_with_canonical_file(distinct_hashes))
    canonical_files = files.filter("file_name = original")

    candidate_pairs = _find_candidate_pairs(
        canonical_files.join(candidate_files, "file_name"), threshold
    )
    scored_pairs = _count_shared_figures(
        stage(candidate_pairs), distinct_hashes, canonical_files, array_limit
    ).selectExpr(
        "original_a",
        "original_b",
        "n_shared / (size_a + size_b - n_shared) AS similarity",
    )
    self_pairs = canonical_files.select("original", "original", F.lit(1.0))
    return _expand_to_duplicate_files(
        scored_pairs.filter(F.col("similarity") >= threshold).union(self_pairs), files
    )


def _find_candidate_files(row_hashes: DataFrame) -> DataFrame:
    """Return files that share an LSH band with another file, with the colliding band hashes in `bands`."""
    minhashes = [
        f"min(xxhash64(figure ^ {seed}))" for seed in range(BANDS * HASHES_PER_BAND)
    ]
    bands = [
        f"xxhash64({', '.join(band)})" for band in batched(minhashes, HASHES_PER_BAND)
    ]
    signatures = row_hashes.groupBy("file_name").agg(
        F.expr(f"array({', '.join(bands)}) AS bands")
    )
    file_bands = signatures.select("file_name", F.explode("bands").alias("band"))
    shared_bands = file_bands.groupBy("band").count().filter("count > 1")
    return (
        lookup(file_bands, shared_bands, ["band"], "left_semi")
        .groupBy("file_name")
        .agg(F.expr("collect_set(band) AS bands"))
    )


def _with_canonical_file(distinct_hashes: DataFrame) -> DataFrame:
    """Return each file's hash count (`size`) and canonical file (`original`), the first identical file by name."""
    files = distinct_hashes.groupBy("file_name").agg(
        F.expr("count(*) AS size"), content_digest("figure").alias("digest")
    )
    canonical_names = files.groupBy("digest").agg(F.min("file_name").alias("original"))
    return lookup(files, canonical_names, ["digest"]).drop("digest")


def _find_candidate_pairs(canonical_files: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a band and pass the size-ratio filter, deduplicated on their smallest shared band."""
    file_bands = canonical_files.withColumn("band", F.explode("bands"))
    side_a, side_b = (
        file_bands.select("band", *_suffix_columns(side, "original", "size", "bands"))
        for side in "ab"
    )
    return (
        tiled_join(side_a, side_b, ["band"])
        .filter(
            f"original_a < original_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}"
        )
        .filter("band = array_min(array_intersect(bands_a, bands_b))")
        .select(*_PAIR_COLUMNS)
    )


def _count_shared_figures(
    pairs: DataFrame,
    distinct_hashes: DataFrame,
    canonical_files: DataFrame,
    array_limit: int,
) -> DataFrame:
    """Return the pairs with n_shared, the number of row hashes common to both files."""
    distinct_hashes = distinct_hashes.withColumnRenamed("file_name", "original")
    both_small = F.expr(f"greatest(size_a, size_b) <= {array_limit}")

    small_file_hashes = lookup(
        distinct_hashes,
        canonical_files.filter(f"size <= {array_limit}"),
        ["original"],
        "left_semi",
    )
    hash_arrays = small_file_hashes.groupBy("original").agg(
        F.collect_list("figure").alias("figures")
    )
    small_pairs = pairs.filter(both_small)
    for side in "ab":
        small_pairs = lookup(
            small_pairs,
            hash_arrays.select(*_suffix_columns(side, "original", "figures")),
            [f"original_{side}"],
        )
    small_pairs = with_columns_no_pushdown(
        small_pairs, n_shared=F.expr("size(array_intersect(figures_a, figures_b))")
    )

    hashes_a, hashes_b = (
        distinct_hashes.select(*_suffix_columns(side, "original"), "figure")
        for side in "ab"
    )
    probe_hashes = lookup(hashes_a, pairs.filter(~both_small), ["original_a"], "inner")
    large_pairs = (
        lookup(probe_hashes, hashes_b, ["original_b", "figure"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    return small_pairs.select(*_PAIR_COLUMNS, "n_shared").union(large_pairs)


def _expand_to_duplicate_files(similar_pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand pairs of canonical files into pairs of all their exact duplicates."""
    duplicates_a, duplicates_b = (
        files.select(*_suffix_columns(side, "original", "file_name")) for side in "ab"
    )
    pairs = tiled_join(
        stage(lookup(duplicates_a, similar_pairs, ["original_a"], "inner")),
        duplicates_b,
        ["original_b"],
    )
    return pairs.filter(
        "original_a != original_b OR file_name_a < file_name_b"
    ).selectExpr(
        "least(file_name_a, file_name_b) AS file_a",
        "greatest(file_name_a, file_name_b) AS file_b",
        "similarity",
    )


def _suffix_columns(suffix: str, *columns: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{suffix}") for name in columns]
