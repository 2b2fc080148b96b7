"""Test the queries against their reference SQL on sample data, and check that they handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloom.llm import queries, sql
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows
from tests.llm.corpora import SCHEMA

SQL_BY_QUERY = {
    queries.benchmark_contamination: sql.BENCHMARK_HITS,
    queries.katz_scores: sql.UNIGRAM_BASELINE,
    queries.shingle_components: sql.SHINGLE_COMPONENTS,
    queries.quality_verdicts: sql.TEXT_MEASURES,
}
OTHER_QUERIES = [
    *(
        queries.hash_shards,
        queries.token_counts,
        queries.fuzzy_line_dedup,
        queries.packed_token_ids,
    ),
    *(queries.secret_spans, queries.source_mix, corpus_pipeline.run),
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_shared_columns(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(
        query(spark, sample_dir).select(*expected.column_names).toArrow(), expected
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    pq.write_table(make_arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    pq.write_table(
        make_arrow_table("item_id bigint, text string", []),
        tmp_path / "benchmark.parquet",
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), str(tmp_path)).collect(),
            [*OTHER_QUERIES[::-1], *SQL_BY_QUERY],
        )
        assert not any(results)
