"""Deduplicate lines across a corpus, treating near-duplicate lines as equal.

Lines are normalised, and identical ones become one node. Two nodes share an edge if their edit similarity meets
the threshold, and each connected component is a duplicate group. Edges are found in two passes.

The first pass splits each node's SimHash into six blocks and uses every combination of three as a join key. This
merges large clusters of near duplicates cheaply, but only guarantees a shared key up to a Hamming distance of three.
The second pass shards the lines by length (the `shelf` column), and `edit_search` exhaustively searches every pair
of shards with compatible lengths. No edge between two groups is missed, but the cost is quadratic in the amount
of text in lines of similar length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    offsets_to_run_ids,
    iter_chunk_ranges,
    ranges,
    sum_runs,
    mix64,
)
from tallyloom.llm.blocks import Blocks, gathered, align_response
from tallyloom.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    join_decisions,
    remove_lines,
)
from tallyloom.llm.edit_search import Shelf, edit_distance_lower_bounds, possible_pairs
from tallyloom.llm.edits import is_within_edit_distance
from tallyloom.llm.exchange import Block
from tallyloom.llm.groups import find_connected_components, linked_groups
from tallyloom.llm.staging import settle, materialize_with_totals, working_tables
from tallyloom.llm.texts import Texts, hash_strings, iter_text_chunks
from tallyloom.operators.joins import lookup
from tallyloom.session import pickle_module_by_value, get_shuffle_partitions
from tallyloom.sources.folders import open_in_task

pickle_module_by_value(__name__)

GRAM_BYTES = 5

_BIT_BLOCK_MASKS = [
    2**stop - 2**start for start, stop in pairwise(64 * i // 6 for i in range(7))
]
KEY_MASKS = [sum(masks) for masks in combinations(_BIT_BLOCK_MASKS, 3)]

_NODE_SCHEMA = "node bigint, simhash bigint, size bigint, line string"
_LINES_SCHEMA = f"doc_id bigint, text_hash bigint, line_no int, {_NODE_SCHEMA}"
_POSTINGS_SCHEMA = "list bigint, node bigint, priority bigint"
_LINES_PER_BLOCK = 40_000
# Small enough for a chunk's hashes to stay in the CPU cache while their bits are counted.
_SIMHASH_BYTES = 2**16
_CHARS_PER_SHARD = 2**22
_SHARDS_PER_SEARCH = 16


def find_duplicate_lines(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """Return the lines to remove: doc_id, text_hash, zero-based line_no, and their group's kept_doc_id and kept_line_no.

    Text is split on line feeds. Comparison ignores ASCII case, whitespace, punctuation and digit values, and lines
    that are empty after normalisation are never removed. Two lines match if their edit distance is at most
    100 - `min_percent` percent of the longer one's length. Each group keeps its first line in the document with the
    smallest id; null ids sort last, and ties are broken by text hash. Duplicate rows count as one document.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("the similarity must be 1 to 100 percent")
    with working_tables(docs.sparkSession) as persist:
        lines = settle(
            with_document_key(docs).mapInArrow(_hash_lines, _LINES_SCHEMA),
            compression="zstd",
        )
        sort_key = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash, line_no)"
        agg_exprs = (
            "count(*) AS n",
            f"min({sort_key}) AS first",
            "min(_metadata.file_path) AS file",
        )
        distinct_lines = lines.groupBy("node", "simhash", "size").agg(
            *map(F.expr, agg_exprs)
        )
        nodes, n_chars = materialize_with_totals(distinct_lines, "size")
        roots = _group_similar_lines(nodes, min_percent)
        roots = find_connected_components(
            _find_remaining_edges(nodes, n_chars, roots, min_percent).union(roots)
        )
        components = roots.union(roots.select("root", "root").distinct())
        duplicate_nodes = lookup(nodes, components, ["node"]).filter(
            "n > 1 OR root IS NOT NULL"
        )
        duplicate_nodes = settle(
            duplicate_nodes.selectExpr("node", "coalesce(root, node) AS root", "first")
        )
        canonical_lines = lookup(
            duplicate_nodes.drop("first"),
            duplicate_nodes.groupBy("root").agg(F.min("first").alias("kept")),
            ["root"],
        )
        duplicates = lookup(lines, canonical_lines, ["node"], "inner").filter(
            f"kept != {sort_key}"
        )
        columns = [
            *DOCUMENT_KEY,
            "line_no",
            "kept.doc_id AS kept_doc_id",
            "kept.line_no AS kept_line_no",
        ]
        return persist(duplicates.selectExpr(*columns).distinct())


def remove_duplicate_lines(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines`, keeping all rows. A text with no lines left is empty; null stays null."""
    duplicates = find_duplicate_lines(docs, min_percent)
    line_numbers = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_list(line_no)) AS numbers")
    )
    return remove_lines(join_decisions(docs, line_numbers), "numbers")


def simhashes(lines: Texts) -> np.ndarray:
    """Compute the SimHash of each non-empty line from its byte n-grams. A line shorter than `GRAM_BYTES` is one n-gram.

    Each distinct n-gram counts once per line; otherwise a language's most common syllable would dominate every hash.
    """
    sizes, starts = lines.lengths(), lines.bounds[:-1]
    n_incomplete = np.minimum(sizes, GRAM_BYTES) - 1
    grams = np.ndarray(
        len(lines.data), "<i8", lines.data + bytes(8), strides=(1,)
    ).copy()
    grams[starts] <<= 8 * (GRAM_BYTES - 1 - n_incomplete)
    grams[ranges(lines.bounds[1:] - n_incomplete, n_incomplete)] = np.repeat(
        grams[starts], n_incomplete
    )
    grams = np.sort(
        grams & 2 ** (8 * GRAM_BYTES) - 1
        | offsets_to_run_ids(lines.bounds) << 8 * GRAM_BYTES
    )
    duplicate_indices = np.flatnonzero(grams[:-1] == grams[1:])
    n_grams = sizes - np.diff(np.searchsorted(duplicate_indices, lines.bounds))
    hashes = mix64(grams.view(np.uint64) << np.uint64(64 - 8 * GRAM_BYTES))
    hashes[duplicate_indices] = 0
    # Eight bit positions are counted at once, one per byte of a uint64, so sum in chunks of at most 255 to avoid overflow.
    chunk_offsets = np.sort(np.append(lines.bounds, np.arange(0, len(hashes), 255)))
    lanes, scratch = [], np.empty_like(hashes)
    for _ in range(8):
        lanes.append(
            sum_runs(
                np.bitwise_and(hashes, np.uint64(0x0101010101010101), out=scratch),
                chunk_offsets,
                np.uint64,
            )
        )
        hashes >>= np.uint64(1)
    counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(-1, 64)
    votes = np.add.reduceat(
        counts, np.searchsorted(chunk_offsets, starts), dtype=np.int32
    )
    return np.packbits(votes > n_grams[:, None] // 2, bitorder="little").view("<i8")


def _group_similar_lines(nodes: DataFrame, min_percent: int) -> DataFrame:
    with working_tables(nodes.sparkSession) as persist:
        # The most frequent line in a posting list is most likely the original.
        ranked = nodes.selectExpr(
            "node", "simhash", "pmod(node, 1048576) - 1048576 * n AS priority"
        )
        blocks = Blocks.of(ranked, partial(gathered, n_rows=_LINES_PER_BLOCK), "node")
        postings = persist(
            blocks.finish(
                _build_shared_key_postings,
                _POSTINGS_SCHEMA,
                blocks.tally(_compute_lsh_keys, len(KEY_MASKS)),
            )
        )
    # Few lines share an LSH key. Read their text directly from the files to avoid shuffling the text of the rest.
    candidate_nodes = lookup(
        nodes.drop("n", "first"),
        postings.select("node").distinct(),
        ["node"],
        "left_semi",
    )
    texts = settle(
        candidate_nodes.groupBy("file").applyInArrow(_read_lines, _NODE_SCHEMA)
    )
    candidate_condition = f"a.node < b.node AND 100 * least(a.size, b.size) >= {min_percent:d} * greatest(a.size, b.size)"

    def verify(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = lookup(
                pairs,
                texts.selectExpr(f"node AS {side}", f"line AS line_{side}"),
                [side],
                "inner",
            )
        return pairs.mapInArrow(
            partial(_verify_pairs, min_percent), "a bigint, b bigint"
        )

    symmetric_postings = postings.selectExpr("*", "true AS seeks", "true AS listed")
    return linked_groups(
        symmetric_postings, texts.drop("line"), candidate_condition, verify
    )


def _find_remaining_edges(
    nodes: DataFrame, n_chars: int, roots: DataFrame, min_percent: int
) -> DataFrame:
    """Return enough edges (a, b) between roots to connect all groups that contain similar lines."""
    n_shards = max(
        n_chars // _CHARS_PER_SHARD + 1, get_shuffle_partitions(nodes.sparkSession)
    )
    sizes = nodes.groupBy("size").agg(F.expr("greatest(sum(size), 1) AS letters"))
    sizes = sizes.withColumn(
        "before", F.sum("letters").over(Window.orderBy("size")) - F.col("letters")
    )
    shard_expr = (
        f"(before + pmod(node, letters)) DIV {n_chars // n_shards + 1} AS shelf"
    )
    with working_tables(nodes.sparkSession) as persist:
        nodes_with_offsets = lookup(
            lookup(nodes, roots, ["node"]), settle(sizes), ["size"]
        )
        nodes_by_file = nodes_with_offsets.selectExpr(
            "node", "coalesce(root, node) AS root", "size", shard_expr, "file"
        ).groupBy("file")
        texts = nodes_by_file.applyInArrow(
            _read_lines,
            "node bigint, root bigint, size bigint, shelf bigint, line string",
        )
        sharded_lines = settle(
            texts.repartitionById(n_shards, F.col("shelf").cast("int")),
            compression="zstd",
        )
        # Tasks read shards directly from these files, so each line is shuffled once, however many shards it is compared with.
        shards = sharded_lines.groupBy(
            "shelf", F.col("_metadata.file_path").alias("file")
        )
        shards = settle(
            shards.agg(F.min("size").alias("least"), F.max("size").alias("most"))
        )
        join_condition = F.expr(
            f"a.shelf >= b.shelf AND 100 * b.most >= {min_percent:d} * a.least"
        )
        shard_pairs = shards.selectExpr("struct(*) AS a").join(
            shards.selectExpr("struct(*) AS b"), join_condition
        )
        searches = shard_pairs.groupBy(
            "b", F.expr(f"(a.shelf - b.shelf) DIV {_SHARDS_PER_SEARCH}")
        )
        searches = searches.agg(F.expr("sort_array(collect_list(a)) AS a"))
        searches, n_searches = materialize_with_totals(searches.select("a", "b"), "1")
        repartitioned = searches.repartition(max(n_searches, 1))
        return persist(
            repartitioned.mapInArrow(
                partial(_search_shards, min_percent), "a bigint, b bigint"
            )
        )


def _search_shards(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for search in (search for batch in batches for search in batch.to_pylist()):
        if parents := _merge_roots(search["a"], search["b"], min_percent):
            yield pa.record_batch({"a": list(parents), "b": list(parents.values())})


def _merge_roots(
    probe_shards: list[dict], shelf: dict, min_percent: int
) -> dict[int, int]:
    """Run union-find over matches between `probe_shards` and the shard `shelf`, mapping each merged root to a smaller one."""
    (longer, roots_a), (shorter, roots_b) = _read_shards(probe_shards), _read_shards(
        [shelf]
    )
    max_distances = longer.sizes * (100 - min_percent) // 100
    parents = {}
    for pairs in possible_pairs(
        longer, longer.sizes * (100 - min_percent) / 100, shorter
    ):
        a, b = pairs = pairs[:, roots_a[pairs[0]] != roots_b[pairs[1]]]
        for i, j in pairs.T[
            edit_distance_lower_bounds(longer, a, shorter, b, max_distances[a])
            <= max_distances[a]
        ].tolist():
            roots = (
                _find_root(int(roots_a[i]), parents),
                _find_root(int(roots_b[j]), parents),
            )
            max_distance = int(max_distances[i])
            if roots[0] != roots[1] and is_within_edit_distance(
                longer.lines[i].as_py(), shorter.lines[j].as_py(), max_distance
            ):
                parents[max(roots)] = min(roots)
    return parents


def _find_root(node: int, parents: dict[int, int]) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _read_shards(shards: list[dict]) -> tuple[Shelf, np.ndarray]:
    """Read the shards into a single `Shelf` and return it with each line's root."""
    table = pa.Table.from_batches(
        batch for shard in shards for batch in _iter_shard_batches(shard)
    ).combine_chunks()
    # Release the memory Arrow retains after reading, since the search arrays cannot reuse it.
    pa.default_memory_pool().release_unused()
    return Shelf(table["line"].chunk(0)), table["root"].to_numpy()


def _iter_shard_batches(shelf: dict) -> Iterator[pa.RecordBatch]:
    file_system, path = open_in_task(shelf["file"])
    with pq.ParquetFile(path, filesystem=file_system) as file:
        for batch in file.iter_batches(
            2_000, columns=["shelf", "root", "line"], use_threads=False
        ):
            shard_rows = batch.filter(pc.equal(batch["shelf"], shelf["shelf"]))
            yield pa.record_batch(
                {
                    "root": shard_rows["root"],
                    "line": shard_rows["line"].cast(pa.large_string()),
                }
            )


def _read_lines(wanted: pa.Table) -> pa.Table:
    """Read the text of the requested nodes from one file, replacing the `file` column with `line`."""
    file_system, path = open_in_task(wanted["file"][0].as_py())
    with pq.ParquetFile(path, filesystem=file_system) as file:
        batches = file.iter_batches(10_000, columns=["node", "line"], use_threads=False)
        matched = pa.Table.from_batches(
            batch.filter(pc.is_in(batch["node"], wanted["node"])) for batch in batches
        )
    lines = matched["line"].take(pc.index_in(wanted["node"], matched["node"]))
    return wanted.drop_columns("file").append_column("line", lines)


def _verify_pairs(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        line_pairs = zip(*(side.to_pylist() for side in pairs.columns[2:]))
        is_similar = [
            is_within_edit_distance(
                *pair, max(map(len, pair)) * (100 - min_percent) // 100
            )
            for pair in line_pairs
        ]
        yield pairs.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        raw_lines = texts.lines()
        lines = raw_lines.strings.normalised()
        non_empty = np.flatnonzero(lines.lengths())
        lines, doc_indices = (
            lines.take(non_empty),
            offsets_to_run_ids(raw_lines.bounds)[non_empty],
        )
        chunks = [
            lines.slice(*chunk_range)
            for chunk_range in iter_chunk_ranges(lines.bounds, _SIMHASH_BYTES)
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEY},
                "line_no": (non_empty - raw_lines.bounds[doc_indices]).astype(np.int32),
                "node": hash_strings(
                    lines.to_arrow().to_numpy(zero_copy_only=False).tolist()
                ).view(np.int64),
                "simhash": np.concatenate(
                    [np.empty(0, np.int64), *map(simhashes, chunks)]
                ),
                "size": lines.n_code_points(),
                "line": _decode_utf8(lines.to_arrow()),
            }
        )


def _decode_utf8(lines: pa.Array) -> pa.Array:
    """Decode lines as UTF-8, substituting the replacement character for invalid bytes."""
    try:
        return lines.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [line.decode(errors="replace") for line in lines.to_pylist()], pa.string()
        )


def _compute_lsh_keys(nodes: Block) -> np.ndarray:
    masks = np.array(KEY_MASKS, np.uint64)
    return mix64(
        (nodes["simhash"].view(np.uint64)[:, None] & masks) ^ mix64(masks)
    ).ravel()


def _build_shared_key_postings(nodes: Block, tally: Block) -> dict:
    keys = _compute_lsh_keys(nodes)
    shared_indices = np.flatnonzero(align_response(tally, keys, "count")[0] > 1)
    node_columns = {
        name: nodes[name][shared_indices // len(KEY_MASKS)]
        for name in ("node", "priority")
    }
    return {"list": keys[shared_indices].view(np.int64)} | node_columns
