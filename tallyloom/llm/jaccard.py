"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping by connected components.

1. Count each document's segment signatures across the corpus. Most documents have too many unique signatures
   to match any other document and are filtered out.
2. Deduplicate the remaining shingle sets, so exact copies are processed once. Sets with enough shared shingles index
   their segments and one-deletion neighbourhoods, and probe the cheapest posting lists, as described in `segments`.
3. Verify candidate pairs against their full sets, in tiles. Each set is shuffled at most once per tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets, factorize_hashes, ranges, sum_runs
from tallyloom.llm.blocks import (
    Blocks,
    get_document_keys,
    align_response,
    build_word_blocks,
)
from tallyloom.llm.documents import DOCUMENT_KEY, join_decisions
from tallyloom.llm.exchange import Block
from tallyloom.llm.groups import generate_candidate_pairs, linked_groups
from tallyloom.llm.segments import (
    Segmentation,
    compute_fingerprints,
    compute_parity_bitmaps,
    set_sizes,
    build_shingle_sets,
    prune_by_max_partner_size,
)
from tallyloom.llm.staging import settle, materialize_with_totals, working_tables
from tallyloom.llm.texts import Texts, iter_text_chunks
from tallyloom.operators.joins import lookup
from tallyloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

_SHINGLES_PER_TILE = 1_000_000
_SCREENED_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, shingles binary"
)
_POSTINGS_SCHEMA = (
    "list bigint, node bigint, seeks boolean, listed boolean, priority bigint"
)
_PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]
_FEATURES_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("node", "size", "reach", *_PARITY_COLUMNS)
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= 32 and 0 < self.min_percent <= 100):
            raise ValueError(
                "a shingle has 1 to 32 words, and the similarity is 1 to 100 percent"
            )

    @property
    def may_link(self) -> str:
        """SQL predicate that the features of a probe set `a` and a smaller set `b` must satisfy before verification."""
        min_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in _PARITY_COLUMNS
        )
        return f"""(b.size, b.node) < (a.size, a.node) AND a.size <= b.reach AND b.size <= a.reach
                   AND ({min_distance}) * {100 + self.min_percent} <= (a.size + b.size) * {100 - self.min_percent}"""


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, group_size, is_first and text_hash for every row.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than one shingle produces a single
    shingle of all its words. A null text, or one without words, has no shingles and matches nothing.
    component_id is the smallest doc_id in the connected component, and is null only if all its ids are. is_first
    flags the rows of one document per group: the one with that id, with ties broken by the smallest text hash.
    """
    with working_tables(docs.sparkSession) as persist:
        documents, sets, postings = _build_index(docs, similarity)
        verify = partial(_verify_pairs, sets, similarity)
        roots = linked_groups(
            postings, sets.drop("shingles"), similarity.may_link, verify
        )
        members = lookup(documents.filter("node IS NOT NULL"), roots, ["node"])
        members = settle(members.withColumn("root", F.coalesce("root", "node")))
        sort_key = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash)"
        groups = members.groupBy("root").agg(
            F.expr(f"min({sort_key}) AS first"), F.expr("count(*) AS group_size")
        )
        grouped = lookup(members, groups, ["root"]).selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "group_size",
            f"first = {sort_key} AS is_first",
            DOCUMENT_KEY[1],
        )
        singletons = documents.filter("node IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "1L", "true", DOCUMENT_KEY[1]
        )
        return persist(grouped.union(singletons))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of the first document in each `find_near_duplicate_groups` group. Rows without words are all kept."""
    grouped = find_near_duplicate_groups(docs, similarity).filter("group_size > 1")
    duplicates = (
        grouped.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicates, n_repeated = materialize_with_totals(duplicates, "int(is_first)")
    deduplicated = join_decisions(docs, duplicates, "left_anti")
    if n_repeated:
        deduplicated = deduplicated.union(
            join_decisions(
                docs, duplicates.filter("is_first"), "left_semi"
            ).dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the full join as (edges, members). Output grows with the number of edges, so prefer groups where they suffice.

    Edges have set_a, set_b, n_common and n_union, with one row per pair of distinct, similar shingle sets.
    Members have the doc_id and set_id of every row; set_id is null for rows that cannot have a duplicate or a match.
    """
    with working_tables(docs.sparkSession) as persist:
        documents, sets, postings = _build_index(docs, similarity)
        edges = _verify_pairs(
            sets,
            similarity,
            generate_candidate_pairs(
                postings, sets.drop("shingles"), similarity.may_link
            ),
        )
        members = documents.selectExpr("doc_id", "node AS set_id")
        return persist(edges.toDF("set_a", "set_b", "n_common", "n_union")), persist(
            members
        )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their set's `node` (null if screened out), the sets with their features, and the postings."""
    with working_tables(docs.sparkSession) as persist:
        with working_tables(docs.sparkSession) as persist_intermediate:
            words = build_word_blocks(docs)
            counts = words.tally(
                partial(_compute_signatures, similarity), keys_per_item=1
            )
            screened = persist_intermediate(
                words.finish(
                    partial(_screen_documents, similarity), _SCREENED_SCHEMA, counts
                )
            )
        candidate_sets = (
            screened.filter("node IS NOT NULL")
            .selectExpr("shingles AS text")
            .distinct()
        )
        blocks = Blocks.of(candidate_sets, _iter_set_blocks, "shingles")
        shingle_stats = blocks.tally(
            itemgetter("shingles"), keys_per_item=1, marks_of=set_sizes
        )
        blocks = blocks.refined(
            partial(_filter_candidate_sets, similarity), "shingles", shingle_stats
        )
        counts = blocks.tally(partial(_compute_index_keys, similarity), keys_per_item=3)
        postings = settle(
            blocks.finish(
                partial(_build_postings, similarity), _POSTINGS_SCHEMA, counts
            )
        )
        probed_postings = lookup(
            postings,
            postings.filter("seeks").select("list").distinct(),
            ["list"],
            "left_semi",
        )
        tables = (
            screened.drop("shingles"),
            blocks.finish(
                _compute_set_features, f"{_FEATURES_SCHEMA}, shingles binary"
            ),
            probed_postings,
        )
        return tuple(map(persist, tables))


def _verify_pairs(
    sets: DataFrame, similarity: SimilarityConfig, pairs: DataFrame
) -> DataFrame:
    """Return a, b, n_common and n_union for the pairs that meet the similarity threshold."""
    pairs_with_size = lookup(pairs, sets.selectExpr("node AS a", "size"), ["a"])
    pairs, estimated_shingles = materialize_with_totals(pairs_with_size, "2 * size")
    n_tiles = max(
        estimated_shingles // _SHINGLES_PER_TILE,
        get_shuffle_partitions(sets.sparkSession),
    )
    # Hash-partition by pair to avoid skew: the many pairs of one pivot are spread across all tiles.
    tiled = pairs.selectExpr("a", "b", f"pmod(xxhash64(a, b), {n_tiles}) AS tile")
    tile_nodes = tiled.selectExpr(
        "tile AS set_tile", "explode(array(a, b)) AS node"
    ).distinct()
    tile_sets = lookup(tile_nodes, sets.select("node", "shingles"), ["node"], "inner")
    cogrouped = tiled.groupBy("tile").cogroup(tile_sets.groupBy("set_tile"))
    overlaps = cogrouped.applyInArrow(
        _compute_overlaps, "a bigint, b bigint, n_common bigint, n_union bigint"
    )
    return overlaps.filter(f"100 * n_common >= {similarity.min_percent:d} * n_union")


def _compute_signatures(similarity: SimilarityConfig, words: Block) -> np.ndarray:
    return Segmentation(
        build_shingle_sets(words, similarity.shingle_words), similarity.min_percent
    ).signatures


def _screen_documents(similarity: SimilarityConfig, words: Block, tally: Block) -> dict:
    sets = build_shingle_sets(words, similarity.shingle_words)
    segments = Segmentation(sets, similarity.min_percent)
    is_singleton = ~segments.may_have_partner(
        *align_response(tally, segments.signatures, "count")
    )
    return get_document_keys(words) | {
        "n_shingles": np.diff(sets["bounds"]),
        "node": pa.array(compute_fingerprints(sets), mask=is_singleton),
        "shingles": _serialize_sets(sets).take(
            pa.array(np.arange(len(is_singleton)), mask=is_singleton)
        ),
    }


def _serialize_sets(sets: Block) -> pa.Array:
    return (
        Texts(sets["shingles"].tobytes(), 8 * sets["bounds"])
        .to_arrow()
        .cast(pa.binary())
    )


def _deserialize_sets(serialized: Texts) -> Block:
    return {
        "shingles": np.frombuffer(serialized.data, np.uint64),
        "bounds": serialized.bounds // 8,
    }


def _iter_set_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        _deserialize_sets(serialized)
        for _, serialized in iter_text_chunks(batches, 2 * 2**20)
    )


def _filter_candidate_sets(
    similarity: SimilarityConfig, sets: Block, holders: Block
) -> Block:
    return prune_by_max_partner_size(
        similarity.min_percent,
        sets,
        *align_response(holders, sets["shingles"], "count", "least"),
    )


def _compute_set_features(sets: Block) -> dict:
    features = {
        "node": compute_fingerprints(sets),
        "size": np.diff(sets["bounds"]),
        "reach": sets["reach"],
    }
    return (
        features
        | dict(
            zip(_PARITY_COLUMNS, compute_parity_bitmaps(sets, len(_PARITY_COLUMNS)).T)
        )
        | {"shingles": _serialize_sets(sets)}
    )


def _compute_index_keys(similarity: SimilarityConfig, sets: Block) -> np.ndarray:
    return Segmentation(sets, similarity.min_percent).index_keys()


def _build_postings(similarity: SimilarityConfig, sets: Block, tally: Block) -> dict:
    segments = Segmentation(sets, similarity.min_percent)
    keys = segments.index_keys()
    postings = segments.postings(keys, *align_response(tally, keys, "count", "twin"))
    nodes = compute_fingerprints(sets)[postings.sets]
    return {
        "list": postings.lists,
        "node": nodes,
        "seeks": postings.seeks,
        "listed": ~postings.seeks,
        # The set with the smallest fraction of unique content is most likely the group's original.
        "priority": (postings.own_share * 2**16).astype(np.int64) << 32
        | nodes & (2**32 - 1),
    }


def _compute_overlaps(pairs: pa.Table, shipped: pa.Table) -> pa.Table:
    pairs, shipped = pairs.sort_by("a"), shipped.sort_by("node")
    sets = _deserialize_sets(Texts.of(shipped["shingles"]))
    unique_shingles, codes = factorize_hashes(sets["shingles"])
    starts = sets["bounds"]
    sizes = np.diff(sets["bounds"])
    a, b = (
        np.searchsorted(shipped["node"].to_numpy(), pairs[side].to_numpy())
        for side in "ab"
    )
    in_a = np.zeros(len(unique_shingles), np.bool_)
    n_common = np.zeros(len(a), np.int64)
    for start, stop in pairwise([*np.flatnonzero(np.diff(a, prepend=-1)), len(a)]):
        a_codes = codes[starts[a[start]] : starts[a[start] + 1]]
        candidates = b[start:stop]
        in_a[a_codes] = True
        n_common[start:stop] = sum_runs(
            in_a[codes[ranges(starts[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_a[a_codes] = False
    return pa.table(
        {
            "a": pairs["a"],
            "b": pairs["b"],
            "n_common": n_common,
            "n_union": sizes[a] + sizes[b] - n_common,
        }
    )
