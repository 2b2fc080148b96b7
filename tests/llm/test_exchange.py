from collections import Counter
from functools import partial

import numpy as np

from tallyloom.llm import exchange
from tallyloom.llm.blocks import Blocks, gathered, align_response
from tests.compare import to_multiset


def test_plan_route_respects_max_fan_out():
    assert [exchange.plan_route(n) for n in (1, 4096, 4097, 10**8)] == [
        [1],
        [4096],
        [2, 4097],
        [6, 24415, 10**8],
    ]


def test_multi_stage_exchange_counts_all_keys_including_hot_key(spark, monkeypatch):
    monkeypatch.setattr(exchange, "KEYS_PER_RANGE", 200)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)
    df = spark.range(3000, numPartitions=6).selectExpr(
        "xxhash64(IF(id < 1000, 0, id % 701)) ^ id % 2 AS hash", "id"
    )
    blocks = Blocks.of(df, partial(gathered, n_rows=1), "hash")

    def get_keys(block):
        return block["hash"].view(np.uint64)

    def attach_key_stats(block, key_stats):
        return {"hash": block["hash"]} | dict(
            zip(
                "abc",
                align_response(key_stats, get_keys(block), "count", "twin", "least"),
            )
        )

    key_stats = blocks.tally(get_keys, 1, marks_of=lambda block: block["id"])
    hashes = [row.hash for row in df.collect()]
    counts = Counter(hashes)
    expected = Counter(
        (key, counts[key], counts[key ^ 1], hashes.index(key)) for key in hashes
    )
    assert (
        to_multiset(
            blocks.finish(
                attach_key_stats, "hash bigint, a bigint, b bigint, c bigint", key_stats
            )
        )
        == expected
    )
