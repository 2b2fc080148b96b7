import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallyloom.llm import exchange
from tallyloom.llm.katz import (
    KatzModel,
    compute_good_turing_discounts,
    get_model_table,
    score_documents,
    train_katz,
)
from tests.llm.corpora import documents, lowered, make_edge_case_rows, split_words

START = "<start mark>"
END = "<end token>"
UNKNOWN = "<unknown word>"


def get_ngrams(text, order):
    tokens = [*[START] * (order - 1), *split_words(lowered(text)), END]
    return [
        (tuple(tokens[end - order + 1 : end]), tokens[end])
        for end in range(order - 1, len(tokens))
    ]


def build_reference_katz_model(texts, order):
    """Return a P(word | history) function and the unigram counts. Backoff weights are computed from their definition."""
    counts_by_history = defaultdict(Counter)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in get_ngrams(text, n))
        count_of_counts = Counter(counts.values())
        discounts[n] = dict(
            enumerate(
                compute_good_turing_discounts(
                    [count_of_counts[count] for count in range(1, 7)]
                ),
                start=1,
            )
        )
        for (history, word), count in counts.items():
            counts_by_history[history][word] = count

    @cache
    def get_probs_and_backoff(history):
        discounted_counts = {
            word: count * discounts[len(history) + 1].get(count, 1)
            for word, count in counts_by_history[history].items()
        }
        total = counts_by_history[history].total() + (
            discounted_counts == counts_by_history[history]
        )
        seen_probs = {
            word: discounted_count / total
            for word, discounted_count in discounted_counts.items()
        }
        lower_order_mass = (
            math.fsum(get_probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def get_probability(history, word):
        seen_probs, backoff = get_probs_and_backoff(history)
        return (
            seen_probs[word]
            if word in seen_probs
            else backoff * (get_probability(history[1:], word) if history else 1)
        )

    return get_probability, counts_by_history[()]


def generate_markov_text(rng, n_words):
    """Generate text with heavily skewed word frequencies, where each word usually determines the next."""
    word_ids = [1]
    for _ in range(n_words):
        word_ids.append(
            word_ids[-1] * 7 % 31 if rng.random() < 0.6 else int(rng.paretovariate(0.6))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[1:])


def test_discounts_match_good_turing_formula_and_reserve_singleton_mass():
    count_of_counts = [1000, 300, 150, 90, 60, 42]
    discounts = compute_good_turing_discounts(count_of_counts)
    assert discounts[0] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
    assert sum(
        n * count_of_counts[n - 1] * (1 - discount)
        for n, discount in enumerate(discounts, start=1)
    ) == pytest.approx(1000)
    assert (
        compute_good_turing_discounts([0] * 6)
        == compute_good_turing_discounts([9, 0, 0, 0, 0, 0])
        == [1.0] * 5
    )


@pytest.mark.parametrize("order, fan_out", [(1, 100), (2, 3), (3, 100)])
def test_scores_match_reference_model(
    spark, dice, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr(exchange, "KEYS_PER_RANGE", 10_000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    training_rows = [
        (n, generate_markov_text(dice, 60), "a") for n in range(60)
    ] + make_edge_case_rows()
    rows = (
        training_rows
        + [(100 + n, generate_markov_text(dice, 60), "a") for n in range(10)]
        + [(200, "never seen at all", None)]
    )
    get_probability, unigram_counts = build_reference_katz_model(
        [text for _, text, _ in training_rows], order
    )
    assert math.fsum(
        get_probability(("w7", "w18")[3 - order :], word)
        for word in [*unigram_counts, UNKNOWN]
    ) == pytest.approx(1)

    model = train_katz(documents(spark, training_rows), str(tmp_path), order)
    assert KatzModel.load(spark, str(tmp_path)) == model
    ngrams_df = get_model_table(spark, model, "ngrams", order).rows("count bigint")
    assert ngrams_df.groupBy().sum("count").first()[0] == unigram_counts.total()
    expected = []
    for doc_id, text, _ in rows:
        ngrams = get_ngrams(text, order)
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        unigram_score = math.fsum(
            math.log10((unigram_counts[word] + 1) / smoothed_total)
            for _, word in ngrams
        )
        score = math.fsum(math.log10(get_probability(*ngram)) for ngram in ngrams)
        expected.append(
            (
                doc_id,
                len(ngrams),
                sum(word in unigram_counts for _, word in ngrams),
                unigram_score,
                score,
            )
        )
    actual = map(tuple, score_documents(documents(spark, rows), model).collect())
    actual, expected = (
        sorted(results, key=lambda row: (str(row[:3]), row[4]))
        for results in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_context_lowers_held_out_perplexity(spark, dice, tmp_path):
    training_rows, held_out_rows = (
        [(n, generate_markov_text(dice, 80), "a") for n in range(size)]
        for size in (150, 30)
    )
    model = train_katz(documents(spark, training_rows), str(tmp_path))
    totals = (
        score_documents(documents(spark, held_out_rows), model)
        .groupBy()
        .sum("score", "unigram_score")
        .first()
    )
    assert 0.75 * totals[1] < totals[0] < 0


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark, tmp_path):
    model = train_katz(documents(spark, []), str(tmp_path))
    assert score_documents(
        documents(spark, [(1, "two words", None)]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
