"""Shuffle 64-bit keys to their range partitions and route responses back, using a few shuffle bytes per key.

Some operators have one key per word of the corpus. Stored as rows, those would be many times the size of the corpus,
so they stay in arrays: a sender sorts its distinct keys and packs each key range into one row, called a part.
Responses come back in the same order, without the keys. Each sender deduplicates its keys, so there are no hot keys,
and the number of ranges scales with the number of keys, so every group fits in a task.

With very many ranges, parts would be almost empty. A sender therefore splits its keys into at most `MAX_FAN_OUT`
parts, and relay stages bundle parts from many senders and repartition them more finely. Each relay adds a shuffle.
"""

import json
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.arrays import factorize_hashes
from tallyloom.llm.staging import settle, working_tables
from tallyloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

Block = dict[str, np.ndarray]

KEYS_PER_RANGE = 1_000_000
MAX_FAN_OUT = 4096
PARTS_SCHEMA = "block bigint, key_range int, body binary"

_PARTS_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "key_range": pa.int32(), "body": pa.binary()}
)


def choose_group_count(n_keys: float) -> int:
    """Return the number of groups needed for each group's keys to fit in a task."""
    return int(n_keys // KEYS_PER_RANGE) + 1


def choose_range_count(spark: SparkSession, n_keys: float) -> int:
    """Return a range count of at least `choose_group_count` that keeps all tasks busy unless there are few keys."""
    return max(
        choose_group_count(n_keys),
        min(choose_group_count(100 * n_keys), get_shuffle_partitions(spark) + 1),
    )


def plan_route(n_ranges: int) -> list[int]:
    """Return the range count for each stage: the senders first, then each relay."""
    return (
        [n_ranges]
        if n_ranges <= MAX_FAN_OUT
        else [*plan_route(-(-n_ranges // MAX_FAN_OUT)), n_ranges]
    )


def assign_bundles(parts: DataFrame, n_ranges: int, n_keys: float) -> DataFrame:
    """Add a `bundle` column that salts each range's parts into task-sized groups."""
    per_range = choose_group_count(n_keys / n_ranges)
    return parts.withColumn(
        "bundle",
        F.expr(f"key_range * {per_range}L + pmod(xxhash64(block, body), {per_range})"),
    )


def relay_requests(
    asked: DataFrame,
    route: list[int],
    n_keys: float,
    handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Relay request parts along `route` and return the materialized responses.

    `asked` must be partitioned by the first stage of the route. `handler` receives the parts of the last stage.
    """
    if len(route) == 1:
        return settle(handler(asked))
    with working_tables(asked.sparkSession) as keep:
        bundles = settle(assign_bundles(asked, route[0], n_keys)).groupBy("bundle")
        forwarded = bundles.applyInArrow(
            lambda parts: _forward_requests(parts, route[1]), PARTS_SCHEMA
        )
        responses = relay_requests(forwarded, route[1:], n_keys, handler)
        return keep(
            bundles.cogroup(responses.groupBy("block")).applyInArrow(
                _return_responses, PARTS_SCHEMA
            )
        )


def aggregate_by_key(
    keys: np.ndarray, values: Block
) -> tuple[np.ndarray, Block, np.ndarray]:
    """Return the distinct keys, their sum of `count` and minimum of `least` (if present), and the inverse indices."""
    unique_keys, inverse = factorize_hashes(keys)
    aggregates = {}
    if "count" in values:
        aggregates["count"] = np.bincount(inverse, values["count"]).astype(np.int64)
    if "least" in values:
        aggregates["least"] = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(aggregates["least"], inverse, values["least"])
    return unique_keys, aggregates, inverse


def respond_with_aggregates(
    asked: pa.Table, handler: Callable[[np.ndarray, Block], Block]
) -> pa.Table:
    """Apply `handler` to the `aggregate_by_key` output of all parts, and split the result into per-part responses."""
    parts = unpack_parts(asked)
    combined = concat_blocks(parts)
    keys, aggregates, inverse = aggregate_by_key(combined["key"], combined)
    result = handler(keys, aggregates)
    indices = np.split(inverse, np.cumsum([len(part["key"]) for part in parts])[:-1])
    return attach_responses(
        asked,
        ({name: values[idx] for name, values in result.items()} for idx in indices),
    )


def attach_responses(asked: pa.Table, answers: Iterable[Block]) -> pa.Table:
    """Replace the body of each request part with its packed response."""
    return pa.table(
        [asked["block"], asked["key_range"], list(map(pack, answers))],
        schema=_PARTS_ARROW_SCHEMA,
    )


def partition_by_range(
    sender: int | None, keys: np.ndarray, values: Block, n_ranges: int
) -> pa.RecordBatch:
    """Split sorted keys and their values into one part per key range."""
    range_ids = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(
        np.int32
    )
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    bodies = [
        pack({"key": keys[part]} | {name: values[name][part] for name in values})
        for part in map(slice, starts, [*starts[1:], None])
    ]
    return pa.record_batch(
        [[sender] * len(starts), range_ids[starts], bodies], schema=_PARTS_ARROW_SCHEMA
    )


def unpack_parts(parts: pa.Table) -> list[Block]:
    return [unpack(body.as_py()) for body in parts["body"]]


def reassemble_parts(parts: pa.Table) -> Block:
    """Concatenate request or response parts in range order, reversing `partition_by_range`."""
    return concat_blocks(unpack_parts(parts.sort_by("key_range")))


def concat_blocks(blocks: list[Block]) -> Block:
    return {
        name: np.concatenate([block[name] for block in blocks])
        for name in (blocks[0] if blocks else ())
    }


def pack(block: Block) -> bytes:
    """Serialize and compress arrays, byte-shuffling them so the zero bytes of small numbers compress away.

    An array named `key` is expected to be sorted and is delta-encoded.
    """
    if "key" in block:
        block = block | {"key": np.diff(block["key"], prepend=np.uint64(0))}
    header = json.dumps(
        [(name, array.dtype.str, len(array)) for name, array in block.items()]
    ).encode()
    planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        for array in block.values()
    )
    return zstandard.compress(
        b"".join([header, b"\n", *(plane.copy().ravel() for plane in planes)]), 1
    )


def unpack(body: bytes) -> Block:
    """Deserialize a block produced by `pack`."""
    content = zstandard.decompress(body)
    block, offset = {}, content.index(b"\n") + 1
    for name, dtype, length in json.loads(content[:offset]):
        width = np.dtype(dtype).itemsize
        planes = np.frombuffer(content, np.uint8, width * length, offset).reshape(
            width, length
        )
        block[name] = np.stack(planes, axis=1).view(dtype).ravel()
        offset += width * length
    return block | {"key": np.cumsum(block["key"])} if "key" in block else block


def _forward_requests(parts: pa.Table, n_ranges: int) -> pa.Table:
    combined = concat_blocks(unpack_parts(parts))
    keys, aggregates, _ = aggregate_by_key(combined["key"], combined)
    return pa.table(
        partition_by_range(parts["bundle"][0].as_py(), keys, aggregates, n_ranges)
    )


def _return_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return respond_with_aggregates(asked, lambda *_: reassemble_parts(answers))
