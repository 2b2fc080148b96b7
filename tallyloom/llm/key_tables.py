"""Numeric tables with 64-bit keys, partitioned into key ranges that are aggregated, stored and searched as arrays.

They replace a join the way `blocks` replaces a count, supporting a key lookup for every word in a corpus.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyloom.llm.arrays import argsort_hashes
from tallyloom.llm.blocks import Blocks, KeyExtractor
from tallyloom.llm.exchange import (
    PARTS_SCHEMA,
    Block,
    attach_responses,
    partition_by_range,
    concat_blocks,
    choose_group_count,
    assign_bundles,
    unpack_parts,
    plan_route,
)
from tallyloom.llm.staging import settle, write_and_reload
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class SumAggregation:
    """A by-key aggregation that sums the `added` columns. All other columns must be functionally dependent on the key."""

    added: Sequence[str]
    n_ranges: int
    n_keys: float

    def dealt(self, block: Block, n_ranges: int) -> pa.RecordBatch:
        """Pre-aggregate a block and split it into one part per range, so a hot key is shuffled only once per block."""
        sort_indices = argsort_hashes(block["key"])
        keys = block["key"][sort_indices]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        columns = {
            name: (
                np.add.reduceat(values[sort_indices], starts)
                if name in self.added
                else values[sort_indices[starts]]
            )
            for name, values in block.items()
            if name != "key"
        }
        return partition_by_range(None, keys[starts], columns, n_ranges)

    def merged(self, grouped_parts: GroupedData, n_ranges: int) -> DataFrame:
        """Merge the partial sums in each group and repartition them into `n_ranges` key ranges."""
        return grouped_parts.applyInArrow(
            lambda parts: pa.table(
                self.dealt(concat_blocks(unpack_parts(parts)), n_ranges)
            ),
            PARTS_SCHEMA,
        )


@dataclass(frozen=True)
class KeyTable:
    """A table of `n_ranges` key ranges. `parts` has one row per non-empty range: a block with a sorted, unique `key`."""

    parts: DataFrame
    n_ranges: int

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        build_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[Block]],
        aggregation: SumAggregation,
    ) -> "KeyTable":
        """Build a table by aggregating the keyed blocks that `build_blocks` produces from each partition."""
        pre_aggregate = partial(
            aggregation.dealt, n_ranges=plan_route(aggregation.n_ranges)[0]
        )
        return cls._summed(
            df.mapInArrow(
                lambda batches: map(pre_aggregate, build_blocks(batches)), PARTS_SCHEMA
            ),
            aggregation,
        )

    @classmethod
    def of_blocks(
        cls,
        blocks: Blocks,
        transform: Callable[..., Block],
        aggregation: SumAggregation,
        *responses: DataFrame,
    ) -> "KeyTable":
        """Build a table by aggregating the keyed blocks returned by `transform(block, *block_responses)`."""
        pre_aggregate = partial(
            aggregation.dealt, n_ranges=plan_route(aggregation.n_ranges)[0]
        )
        return cls._summed(
            blocks.finish(
                lambda *args: pre_aggregate(transform(*args)), PARTS_SCHEMA, *responses
            ),
            aggregation,
        )

    @classmethod
    def _summed(cls, parts: DataFrame, aggregation: SumAggregation) -> "KeyTable":
        for n_coarse, n_fine in pairwise(plan_route(aggregation.n_ranges)):
            parts = aggregation.merged(
                assign_bundles(parts, n_coarse, aggregation.n_keys).groupBy("bundle"),
                n_fine,
            )
        return cls(
            settle(
                aggregation.merged(parts.groupBy("key_range"), aggregation.n_ranges)
            ),
            aggregation.n_ranges,
        )

    def as_blocks(self, n_keys: int = 0) -> Blocks:
        return Blocks(
            self.parts.selectExpr("bigint(key_range) AS block", "body"), n_keys
        )

    def stored(self, path: str, derive_columns: Callable[[Block], Block]) -> "KeyTable":
        """Write the keys and the columns from `derive_columns` to `path`, and return the persisted table."""
        n_ranges = self.n_ranges
        parts = self.as_blocks().finish(
            lambda part: partition_by_range(
                None, part["key"], derive_columns(part), n_ranges
            ),
            PARTS_SCHEMA,
        )
        return KeyTable(write_and_reload(parts, path), n_ranges)

    def rows(self, schema: str) -> DataFrame:
        """Return one row per key, for inspection. `schema` declares the columns after `key`."""
        return self.as_blocks().finish(
            lambda part: part | {"key": part["key"].view(np.int64)},
            f"key bigint, {schema}",
        )


def fetch_columns(
    blocks: Blocks,
    extract_keys: KeyExtractor,
    dtypes: dict[str, type],
    *tables: KeyTable,
) -> DataFrame:
    """Look up each block's keys in co-partitioned tables and return the columns in `dtypes`, with 0 for missing keys.

    If a range would receive too many lookups for one task, it is replicated across several tasks.
    """
    n_ranges = tables[0].n_ranges
    n_replicas = choose_group_count(blocks.n_items / n_ranges / 2)
    replicated_tables = [
        table.parts.selectExpr("*", f"explode(sequence(0L, {n_replicas - 1}L))")
        for table in tables
    ]

    def handle_requests(requests: DataFrame) -> DataFrame:
        combined = reduce(
            DataFrame.union,
            replicated_tables,
            requests.selectExpr("*", f"pmod(xxhash64(block), {n_replicas}) AS copy"),
        )
        return combined.groupBy("key_range", "copy").applyInArrow(
            lambda parts: _look_up_range(dtypes, parts), PARTS_SCHEMA
        )

    return blocks.ask(extract_keys, n_ranges, handle_requests)


def _look_up_range(dtypes: dict[str, type], parts: pa.Table) -> pa.Table:
    requests = parts.filter(parts["block"].is_valid())
    table_parts = unpack_parts(parts.filter(parts["block"].is_null()))
    return attach_responses(
        requests,
        (
            _build_response(dtypes, table_parts, request)
            for request in unpack_parts(requests)
        ),
    )


def _build_response(
    dtypes: dict[str, type], table_parts: list[Block], request: Block
) -> Block:
    response = {
        name: np.zeros(len(request["key"]), dtype) for name, dtype in dtypes.items()
    }
    for part in table_parts:
        indices = np.searchsorted(part["key"][:-1], request["key"])
        is_found = part["key"][indices] == request["key"]
        response |= {
            name: part[name][indices] * is_found for name in dtypes if name in part
        }
    return response
