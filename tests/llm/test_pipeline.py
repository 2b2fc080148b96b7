from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallyloom.llm.staging import settle
from tests.builders import make_arrow_table
from tests.compare import to_multiset
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def test_each_stage_takes_effect_and_full_run_matches_stepwise_run(
    spark, dice, tmp_path
):
    benchmark_text = generate_text(dice, 15)
    footer = generate_text(dice, 6)
    clean_texts = {n: generate_text(dice, 90) for n in range(30)}
    rows = [(n, f"{text}\n{footer}", "ab"[n % 2]) for n, text in clean_texts.items()]
    rows += [
        (100, "too short", "a"),
        (101, f"{clean_texts[3]} indeed", "c"),
        (102, f"{generate_text(dice, 70)} {benchmark_text}", "a"),
    ]
    docs = documents(spark, rows + make_edge_case_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, benchmark_text)]),
        tmp_path / "benchmark.parquet",
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduplicated, decontaminated, mixed, tokens = (
        result.collect() for result in results[1:]
    )

    assert {
        row.doc_id: row.text for row in filtered if row.doc_id in range(101)
    } == clean_texts
    assert Counter(row.doc_id for row in filtered) - Counter(
        row.doc_id for row in deduplicated
    ) == Counter([101, 9020])
    assert [row.doc_id for row in set(decontaminated) - set(deduplicated)] == [
        102
    ] and len(decontaminated) == len(deduplicated)
    assert all(
        benchmark_text not in row.text and row.n_chars == len(row.text)
        for row in decontaminated
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 3
    assert Counter(row.doc_id for row in tokens) == Counter(row.doc_id for row in mixed)
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == Counter(
        map(tuple, tokens)
    )
