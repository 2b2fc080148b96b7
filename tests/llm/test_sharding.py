from collections import Counter, defaultdict

from tallyloom.llm.sharding import locate_shards, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
    generate_text,
)


def compute_reference_shards(rows, max_bytes, prefix=""):
    """Map each hash to its expected shard, given (hash bits, size) rows."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {bits: f"b{prefix}" for bits, _ in rows}
    splits = [
        (
            [row for row in rows if row[0].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    ]
    return compute_reference_shards(*splits[0]) | compute_reference_shards(*splits[1])


def test_only_oversized_buckets_split_and_every_row_is_written_once(
    spark, dice, tmp_path
):
    max_bytes = 20_000
    rows = [
        (n, generate_text(dice, dice.choice([5, 50, 2500])), "a") for n in range(90)
    ] + make_edge_case_rows()
    rows += [(7000, "a mass of repeats " * 20, "a")] * 100
    shards = write_shards(documents(spark, rows), str(tmp_path), max_bytes)
    assert Counter(
        check_and_drop_conflicting_columns(shards.documents.drop("shard_"))
    ) == Counter(rows)

    hash_bits_expr = (
        "lpad(bin(xxhash64(coalesce(doc_id, xxhash64(coalesce(text, ''))))), 64, '0')"
    )
    assignments = shards.documents.selectExpr(
        hash_bits_expr, "coalesce(octet_length(text), 0)", "shard_", "doc_id"
    ).collect()
    assert {row[0]: row[2] for row in assignments} == compute_reference_shards(
        [row[:2] for row in assignments], max_bytes
    )

    sizes = defaultdict(int)
    for _, size, shard, _ in assignments:
        sizes[shard] += size
    directory = shards.directory.collect()
    assert {row.shard: row.shard_bytes for row in directory} == sizes
    assert len({row.slot_bits for row in directory}) > 1
    oversized = {row.shard for row in directory if row.oversized}
    assert {row.doc_id for row in assignments if row.shard_ in oversized} == {
        7000,
        9006,
        9007,
    }

    locations_df = locate_shards(spark.range(90).toDF("doc_id"), shards.directory)
    assert dict(locations_df.collect()) == {
        row.doc_id: row.shard_ for row in assignments if row.doc_id in range(90)
    }
