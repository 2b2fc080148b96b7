"""Store documents, sets or lines as blocks of arrays and look up their keys through the `exchange` module.

Blocks are materialized first, so a block is identical when it sends requests and when it reads the responses,
even if executors are lost in between.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import factorize_hashes
from tallyloom.llm.documents import with_document_key
from tallyloom.llm.exchange import (
    PARTS_SCHEMA,
    Block,
    respond_with_aggregates,
    partition_by_range,
    concat_blocks,
    pack,
    choose_range_count,
    reassemble_parts,
    relay_requests,
    plan_route,
    aggregate_by_key,
    unpack,
)
from tallyloom.llm.staging import materialize_with_totals
from tallyloom.llm.texts import hash_strings, iter_text_chunks
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

KeyExtractor = Callable[[Block], np.ndarray]

_BLOCK_BYTES = 6 * 2**20
_PACKED_SCHEMA = "n_items bigint, body binary"


@dataclass(frozen=True)
class Blocks:
    """A materialized `table` of blocks and their total item count."""

    table: DataFrame
    n_items: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        make: Callable[[Iterator[pa.RecordBatch]], Iterable[Block]],
        items: str,
    ) -> "Blocks":
        """Build blocks by applying `make` to each partition. `items` names the array whose length is the item count."""
        return cls._settled(
            df.mapInArrow(partial(_pack_blocks, make, items), _PACKED_SCHEMA)
        )

    @classmethod
    def _settled(cls, packed_df: DataFrame) -> "Blocks":
        table, n_items = materialize_with_totals(
            packed_df.withColumn("block", F.monotonically_increasing_id()), "n_items"
        )
        return cls(table.select("block", "body"), n_items)

    def tally(
        self,
        keys_of: KeyExtractor,
        keys_per_item: float,
        marks_of: KeyExtractor | None = None,
    ) -> DataFrame:
        """Return responses with each key's global `count` and, as `twin`, that of its sibling (lowest bit flipped).

        If given, `marks_of` returns an integer for every key of a block, and `least` holds the minimum per key.
        """
        n_keys = self.n_items * keys_per_item
        route = plan_route(choose_range_count(self.table.sparkSession, n_keys))
        requests = self.table.mapInArrow(
            partial(_build_requests, partial(_count_keys, keys_of, marks_of), route[0]),
            PARTS_SCHEMA,
        )
        return relay_requests(
            requests,
            route,
            n_keys,
            lambda parts: parts.groupBy("key_range").applyInArrow(
                _aggregate_counts, PARTS_SCHEMA
            ),
        )

    def ask(
        self,
        keys_of: KeyExtractor,
        n_ranges: int,
        respond: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Send each block's distinct keys to `respond` as request parts and return the responses."""
        route = plan_route(n_ranges)
        requests = self.table.mapInArrow(
            partial(_build_requests, partial(_get_distinct_keys, keys_of), route[0]),
            PARTS_SCHEMA,
        )
        return relay_requests(requests, route, self.n_items, respond)

    def finish(
        self, compute: Callable[..., dict], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Return the columns from `compute(block, *responses)` for each block. Read responses with `align_response`."""
        if not responses:
            return self.table.mapInArrow(partial(_map_blocks, compute), schema)
        parts = [self.table.selectExpr("block", "0 AS key_range", "body"), *responses]
        tagged_parts = reduce(
            DataFrame.union,
            [part.withColumn("place", F.lit(i)) for i, part in enumerate(parts)],
        )
        n_parts = len(parts)
        return tagged_parts.groupBy("block").applyInArrow(
            lambda group: _reassemble_and_compute(compute, n_parts, group), schema
        )

    def refined(
        self, compute: Callable[..., Block], items: str, *responses: DataFrame
    ) -> "Blocks":
        """Like `finish`, but `compute` returns a new block and the results are materialized."""
        return self._settled(
            self.finish(
                lambda *args: _pack_block(compute(*args), items),
                _PACKED_SCHEMA,
                *responses
            )
        )


def align_response(response: Block, keys: np.ndarray, *names: str) -> list[np.ndarray]:
    """Return the named response arrays aligned with `keys`, which must be exactly the keys that were requested."""
    if not len(keys):
        return [np.zeros(0, np.int64) for _ in names]
    indices = factorize_hashes(keys)[1]
    return [response[name][indices] for name in names]


def build_word_blocks(docs: DataFrame) -> Blocks:
    """Encode the documents with `blocks_of_words`, counting one item per word."""
    return Blocks.of(with_document_key(docs), blocks_of_words, "places")


def blocks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield dictionary-encoded blocks where document i has word hashes `vocabulary[places[bounds[i]:bounds[i + 1]]]`.

    Text is split on ASCII whitespace, and only A-Z are lowercased.
    """
    for rows, texts in iter_text_chunks(batches, _BLOCK_BYTES):
        words = texts.lowered().words()
        distinct_words, word_ids = words.strings.distinct()
        yield {
            "doc_id": np.array(rows["doc_id"].fill_null(0)),
            "lacks_id": np.array(rows["doc_id"].is_null()),
            "text_hash": np.array(rows["text_hash"]),
            "bounds": words.bounds,
            "vocabulary": hash_strings(distinct_words),
            "places": word_ids,
        }


def get_document_keys(block: Block) -> dict:
    """Return the document key columns of a word block."""
    return {
        "doc_id": pa.array(block["doc_id"], mask=block["lacks_id"]),
        "text_hash": block["text_hash"],
    }


def gathered(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[Block]:
    """Combine batches into blocks of roughly `n_rows` rows. Columns must be numeric and non-null."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append({name: np.array(batch[name]) for name in batch.schema.names})
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield concat_blocks(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_blocks(buffer)


def _pack_blocks(
    make: Callable, items: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch(_pack_block(block, items)) for block in make(batches))


def _pack_block(block: Block, items: str) -> dict:
    return {"n_items": [len(block[items])], "body": [pack(block)]}


def _build_requests(
    question_of: Callable, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, body in zip(batch["block"], batch["body"]):
            yield partition_by_range(
                block_id.as_py(), *question_of(unpack(body.as_py())), n_ranges
            )


def _get_distinct_keys(keys_of: KeyExtractor, block: Block) -> tuple[np.ndarray, Block]:
    return _count_keys(keys_of, None, block)[0], {}


def _count_keys(
    keys_of: KeyExtractor, marks_of: KeyExtractor | None, block: Block
) -> tuple[np.ndarray, Block]:
    if marks_of is None:
        keys, counts = np.unique(keys_of(block), return_counts=True)
        return keys, {"count": counts}
    values = marks_of(block)
    return aggregate_by_key(
        keys_of(block), {"count": np.ones_like(values), "least": values}
    )[:2]


def _aggregate_counts(asked: pa.Table) -> pa.Table:
    return respond_with_aggregates(asked, _with_sibling_counts)


def _with_sibling_counts(keys: np.ndarray, totals: Block) -> Block:
    counts = totals["count"]
    pair_starts = np.flatnonzero(keys[:-1] ^ keys[1:] == 1)
    sibling_counts = np.zeros_like(counts)
    sibling_counts[pair_starts], sibling_counts[pair_starts + 1] = (
        counts[pair_starts + 1],
        counts[pair_starts],
    )
    return totals | {"twin": sibling_counts}


def _map_blocks(
    compute: Callable[[Block], dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(compute(unpack(body.as_py())))
        for batch in batches
        for body in batch["body"]
    )


def _reassemble_and_compute(
    compute: Callable[..., dict], n_parts: int, rows: pa.Table
) -> pa.Table:
    return pa.table(
        compute(
            *[
                reassemble_parts(rows.filter(pc.equal(rows["place"], i)))
                for i in range(n_parts)
            ]
        )
    )
