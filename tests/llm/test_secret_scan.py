"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import re
import statistics
from collections import Counter
from itertools import groupby, pairwise

import pytest

from tallyloom.llm import queries
from tallyloom.llm.randomness import (
    ENCODINGS,
    filter_random_strings,
    run_randomness_tests,
)
from tallyloom.llm.secret_scan import find_secrets, redact_secrets
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    check_and_drop_conflicting_columns,
)

FAKE_SECRET = "q7Rk2ZpV9xLm4TfB8sYc1NwH6dJg3Ae5"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regex_search(spark, dice):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f511",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "ABCDEFGH", "token=token", "secret = "]
    rows = [
        (n, "".join(dice.choices(parts, k=60)), "a") for n in range(150)
    ] + make_edge_case_rows()
    rows += [
        rows[0],
        (None, "token=abcdef " * 3000, None),
        (500, "AKIA" + "Q" * 16 + " " + "a" * 23, None),
    ]
    results = find_secrets(documents(spark, rows)).collect()
    pattern_spans = Counter(
        (row.doc_id, *[span for span in row.spans if span.kind != "random"])
        for row in results
    )
    assert pattern_spans == Counter(
        (doc_id, *find_pattern_spans(text)) for doc_id, text, _ in rows
    )


def test_sample_corpus_scan_finds_pattern_spans_without_flagging_plain_words(
    spark, sample_dir, sample_texts
):
    for row in queries.secret_spans(spark, sample_dir).collect():
        text = sample_texts[row.doc_id]
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert not any(
            re.fullmatch("[A-Z]?[a-z]+|[A-Z]+", text[start:end])
            for kind, start, end in spans
            if kind == "random"
        )


def test_randomness_statistics_match_reference_formulas(spark):
    alphabet = next(alphabet for name, alphabet, _ in ENCODINGS if name == "base62")
    codes = [alphabet.index(symbol) for symbol in FAKE_SECRET]
    n = len(FAKE_SECRET)
    centred = [code - statistics.mean(codes) for code in codes]
    class_predicates = str.isdigit, str.isupper, str.islower
    class_counts = [
        (sum(map(predicate, FAKE_SECRET)), n * sum(map(predicate, alphabet)) / 62)
        for predicate in class_predicates
    ]
    [row] = run_randomness_tests(
        make_df(
            spark,
            "token string",
            [(FAKE_SECRET,), ("two+kinds-of_base64/at0nce",), (None,)],
        )
    ).collect()
    assert row[1:6] == pytest.approx(
        (
            "base62",
            sum(
                (FAKE_SECRET.count(symbol) - n / 62) ** 2 / (n / 62)
                for symbol in alphabet
            ),
            sum(
                (observed - expected) ** 2 / expected
                for observed, expected in class_counts
            ),
            len(list(groupby(code >= 31 for code in codes))),
            sum(a * b for a, b in pairwise(centred)) / sum(a * a for a in centred),
        )
    )
    assert math.log(0.01) < row.log_p <= 0


def test_filter_keeps_random_strings_in_every_encoding_and_rejects_non_random_ones(
    spark, dice
):
    random_strings = {
        "".join(dice.choices(alphabet, k=length))
        for _, alphabet, _ in ENCODINGS
        for length in (20, 32, 40, 64, 200)
        for _ in range(20)
    }
    parts = [
        "inter",
        "national",
        "isation",
        "counter",
        "factory",
        "abstract",
        "manager",
        "request",
        "handler",
    ]
    names = [dice.choices(parts, k=dice.randint(4, 7)) for _ in range(200)]
    non_random_strings = {
        join(name)
        for name in names
        for join in ("".join, "_".join, "/".join, lambda n: "".join(n).upper())
    }
    non_random_strings |= {
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "0" * 40,
        "a1" * 16,
        "00000000000000001111222233334444",
    }
    tokens = make_df(spark, "token string", [*zip(random_strings | non_random_strings)])
    passed = {
        row.token
        for row in filter_random_strings(tokens, false_discovery_rate=0.01).collect()
    }
    assert (
        len(passed & random_strings) >= 0.98 * len(random_strings)
        and not passed & non_random_strings
    )


def test_redaction_merges_overlapping_spans(spark):
    rows = [(1, f"token={FAKE_SECRET} é {FAKE_SECRET}.", "a")] * 2
    redacted = redact_secrets(documents(spark, rows + make_edge_case_rows()), mark="#")
    assert Counter(check_and_drop_conflicting_columns(redacted)) == Counter(
        [(1, "# é #.", "a")] * 2 + make_edge_case_rows()
    )


def test_detects_keys_in_tokens_that_mix_symbols_from_two_encodings(spark):
    # The keys and URLs are fake.
    cases = [
        (
            "é host.com/my-internationalisation-request-handler/" + "manager/" * 12,
            FAKE_SECRET,
            " x",
        ),
        (
            "sk_live_",
            f"{FAKE_SECRET[:11]}+{FAKE_SECRET[11:22]}/{FAKE_SECRET[22:]}==",
            "",
        ),
        (
            "host.com/app/",
            f"{FAKE_SECRET[:11]}-{FAKE_SECRET[11:22]}_{FAKE_SECRET[22:]}",
            "/edit",
        ),
        ("my-" + "manager/" * 12, FAKE_SECRET, "-handler" * 12),
        # A short adjacent word that is valid in the same encoding may be part of the key, so the span includes it.
        ("host.com/my-", f"app/{FAKE_SECRET}", ""),
        ("", f"sk_live_{FAKE_SECRET}+x9/Q", "."),
    ]
    rows = [(n, "".join(case), "a") for n, case in enumerate(cases)]
    rows += [
        rows[1],
        (10, "host.com/my-app/internationalisation_request_handler/manager", "a"),
    ]
    actual = {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_secrets(documents(spark, rows)).collect()
    }
    expected = {
        n: [("random", len(prefix), len(prefix + key))]
        for n, (prefix, key, _) in enumerate(cases)
    }
    assert actual == expected | {10: []}
