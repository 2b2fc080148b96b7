from collections import Counter

from tallyloom.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    evaluate_documents,
)
from tests.compare import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
    generate_text,
    split_words,
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark, dice):
    parts = ["a", "A", "b", "é#", "<|>", " ", " ", " ", "\n", "\n", "\r\n", " "]
    rows = [
        (n, "".join(dice.choices(parts, k=n * 3)), f"host {n}") for n in range(150)
    ] + make_edge_case_rows()
    expected = Counter()
    for doc_id, text, _ in rows:
        n_words, *_, n_repeated = metrics = compute_reference_metrics(text)
        failed = n_words < 50 or 2 * n_repeated > n_words
        expected[doc_id, *metrics, failed, not failed] += 1
    assert (
        to_multiset(
            evaluate_documents(documents(spark, rows)),
            "doc_id",
            *METRIC_COLUMNS,
            "base_failed",
            "kept",
        )
        == expected
    )


def test_removes_host_boilerplate_and_documents_dominated_by_it(spark, dice):
    menu = generate_text(dice, 70)
    bodies = [generate_text(dice, 100) for _ in range(14)]
    with_boilerplate = [
        (n, f"{menu}\n{bodies[n]}\n\nCopyright 20{n}0, Example{'!' * n}", None)
        for n in range(6)
    ]
    mostly_boilerplate = [(10, f"{menu}\n{generate_text(dice, 60)}", None)]
    at_threshold = [(20 + n, f"{menu}\n{bodies[6 + n]}", "other") for n in range(5)]
    duplicates = [(30 + n, f"{bodies[12]}\n{bodies[13]}", "other") for n in range(40)]
    docs = documents(
        spark,
        [
            *with_boilerplate,
            with_boilerplate[0],
            *mostly_boilerplate,
            *at_threshold,
            *duplicates,
            *make_edge_case_rows(),
        ],
    )
    cleaned = [(n, f"{bodies[n]}\n", None) for n in (0, *range(6))]
    valid_edge_cases = [
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 50
    ]
    assert Counter(
        check_and_drop_conflicting_columns(apply_quality_rules(docs))
    ) == Counter(cleaned + at_threshold + duplicates + valid_edge_cases)

    lenient_df = evaluate_documents(docs, rules=QualityRules(max_line_share=0.9))
    assert lenient_df.filter("n_removed_words > 0").isEmpty()


def test_repeated_passage_is_filtered_identically_for_small_and_large_hosts(
    spark, dice
):
    passage = generate_text(dice, 70)
    texts = [
        f"{passage}\n{generate_text(dice, n_words)}\nRead more"
        for n_words in (20, 20, 20, 100, 100, 100)
    ]
    rows = [
        (n, text, host) for n, text in enumerate(texts) for host in ("small", "large")
    ]
    rows += [(100 + n, generate_text(dice, 10), "large") for n in range(3000)]
    trimmed_df = evaluate_documents(documents(spark, rows)).filter(
        "n_removed_words > 0"
    )
    expected = Counter(
        (n, host, 72, n >= 3) for n in range(6) for host in ("small", "large")
    )
    assert (
        to_multiset(trimmed_df, "doc_id", "host", "n_removed_words", "kept") == expected
    )
