"""An n-gram language model with Katz backoff, trained on a full corpus and stored in tables.

The probability of a word observed after a history is its count, Good-Turing discounted if small, divided by the
history's total. For any other word, it is the history's backoff weight times the word's probability given the
history without its first word. The weight redistributes exactly the discounted mass, so the probabilities for
each history sum to one. The mass discounted from unigrams is assigned to the unknown word.

Text is split on ASCII whitespace and A to Z are lowercased. Each text ends with one end token, and histories
are left-padded with start tokens. No n-gram is pruned, and no table is broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.arrays import followed_by, sum_runs
from tallyloom.llm.blocks import (
    blocks_of_words,
    get_document_keys,
    align_response,
    build_word_blocks,
)
from tallyloom.llm.documents import with_document_key
from tallyloom.llm.exchange import PARTS_SCHEMA, Block, choose_range_count
from tallyloom.llm.key_tables import KeyTable, SumAggregation, fetch_columns
from tallyloom.llm.staging import write_and_reload, working_tables
from tallyloom.llm.texts import hash_strings
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Words never contain whitespace, so whitespace hashes are safe to use as the start and end tokens.
_START, _END = hash_strings([b" ", b"\n"])
_TYPICAL_TOKEN_BYTES = 6
_COUNT_DTYPES = {"count": np.int64}
_WEIGHT_DTYPES = {"total": np.int64, "backoff": np.float64}
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A model's `folder` and summary statistics. `discounts[n - 1][count - 1]` is the fraction of its count an n-gram retains.

    The folder has two `KeyTable`s of `n_ranges` partitions for each order n. `ngrams/order=n` holds the count of
    every n-gram, and for n >= 2, `histories/order=n` holds the total and backoff weight of its first n - 1 words.
    """

    folder: str
    n_ranges: int
    n_tokens: int
    n_different: int
    word_total: int
    unknown_chance: float
    discounts: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        return cls(
            model_dir, **spark.read.parquet(f"{model_dir}/summary").first().asDict()
        )

    @property
    def order(self) -> int:
        return len(self.discounts)


def get_model_table(
    spark: SparkSession, model: KatzModel, table_name: str, order: int
) -> KeyTable:
    """Load the model's 'ngrams' or 'histories' table for the given order."""
    return KeyTable(
        spark.read.schema(PARTS_SCHEMA).parquet(_path(model.folder, table_name, order)),
        model.n_ranges,
    )


def train_katz(docs: DataFrame, model_dir: str, order: int = 2) -> KatzModel:
    """Count the n-grams of all rows, including duplicates, and write the model to a new directory on shared storage.

    A null or empty text contributes one end token. If discounting frees no mass for a history, its total is
    incremented by one so that no word has zero probability. A model trained on no rows scores every text as 0.
    """
    if order < 1:
        raise ValueError("a model needs an order of at least 1")
    spark = docs.sparkSession
    keyed_docs = with_document_key(docs)
    estimated_tokens = (
        keyed_docs.selectExpr(
            f"sum(octet_length(text) / {_TYPICAL_TOKEN_BYTES})"
        ).first()[0]
        or 0
    )
    n_ranges = choose_range_count(spark, estimated_tokens)
    aggregation = SumAggregation(["count"], n_ranges, estimated_tokens)
    with working_tables(spark):
        ngrams = {
            order: KeyTable.of_rows(
                keyed_docs, partial(_iter_token_ngrams, order), aggregation
            )
        }
        for n in range(order - 1, 0, -1):
            ngrams[n] = KeyTable.of_blocks(
                ngrams[n + 1].as_blocks(), _to_lower_order, aggregation
            )
        spectra = {
            n: _compute_frequency_spectrum(
                table.stored(_path(model_dir, "ngrams", n), _select_counts)
            )
            for n, table in ngrams.items()
        }
        discounts = [
            compute_good_turing_discounts(spectra[n][2:]) for n in range(1, order + 1)
        ]

        n_tokens, vocab_size, *count_of_counts = spectra[1]
        discounted_mass = float(
            _compute_discounted_mass(
                np.arange(1, MAX_DISCOUNTED_COUNT + 2), discounts[0]
            )
            @ count_of_counts
        )
        word_total = n_tokens + (discounted_mass == 0)
        model = KatzModel(
            model_dir,
            n_ranges,
            n_tokens,
            vocab_size,
            word_total,
            (discounted_mass or 1) / word_total,
            discounts,
        )
        for n in range(2, order + 1):
            _write_histories(model, n, ngrams[n], n_keys=spectra[n][1])
    summary_columns = [
        F.lit(value).alias(name)
        for name, value in vars(model).items()
        if name != "folder"
    ]
    write_and_reload(
        spark.range(1, numPartitions=1).select(*summary_columns), f"{model_dir}/summary"
    )
    return model


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), unigram_score and score for every row.

    score is the log10 probability of the text, including its end token, under the model. unigram_score is a
    baseline from a unigram model with add-one smoothing. A null or empty text is scored as a single end token.
    """
    spark = docs.sparkSession
    with working_tables(spark) as persist:
        blocks, responses = build_word_blocks(docs), []
        for n in range(model.order, 0, -1):
            # The n-gram ending at a token is also the next token's history, so one lookup serves both.
            dtypes, tables = _COUNT_DTYPES, [get_model_table(spark, model, "ngrams", n)]
            if n < model.order:
                dtypes, tables = _COUNT_DTYPES | _WEIGHT_DTYPES, [
                    *tables,
                    get_model_table(spark, model, "histories", n + 1),
                ]
            responses.insert(
                0,
                fetch_columns(
                    blocks,
                    lambda block, n=n: _build_lookup_keys(n, block)[0],
                    dtypes,
                    *tables,
                ),
            )
        return persist(
            blocks.finish(partial(_score_block, model), _SCORES_SCHEMA, *responses)
        )


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return the Katz discount factors for counts 1..k, given the number of n-grams with each count 1..k + 1.

    If sparse or irregular data gives a factor outside (0, 1], that count is not discounted.
    """
    mass = [count * n_ngrams for count, n_ngrams in enumerate(count_of_counts, start=1)]
    if mass[0] <= mass[-1]:
        return [1.0] * (len(mass) - 1)
    cutoff_ratio = mass[-1] / mass[0]
    factors = [
        (
            (next_mass / current_mass - cutoff_ratio) / (1 - cutoff_ratio)
            if current_mass
            else 1.0
        )
        for current_mass, next_mass in zip(mass, mass[1:])
    ]
    return [factor if 0 < factor <= 1 else 1.0 for factor in factors]


def _path(model_dir: str, table_name: str, order: int) -> str:
    return f"{model_dir}/{table_name}/order={order}"


def _compute_frequency_spectrum(ngrams: KeyTable) -> list[int]:
    """Return the total count, the number of distinct n-grams, and the count-of-counts starting at 1."""

    def summarize_partition(part: Block) -> dict:
        count_of_counts = np.bincount(
            np.minimum(part["count"], MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )[1:-1]
        return {
            "figures": [[part["count"].sum(), len(part["count"]), *count_of_counts]]
        }

    sum_exprs = [
        f"coalesce(sum(figures[{i}]), 0)" for i in range(MAX_DISCOUNTED_COUNT + 3)
    ]
    return list(
        ngrams.as_blocks()
        .finish(summarize_partition, "figures array<bigint>")
        .selectExpr(*sum_exprs)
        .first()
    )


def _write_histories(
    model: KatzModel, order: int, ngrams: KeyTable, n_keys: int
) -> None:
    spark = ngrams.parts.sparkSession
    blocks = ngrams.as_blocks(n_keys)
    responses = [
        fetch_columns(
            blocks,
            _suffix_keys,
            _COUNT_DTYPES,
            get_model_table(spark, model, "ngrams", order - 1),
        )
    ]
    if order > 2:
        shorter_histories = get_model_table(spark, model, "histories", order - 1)
        responses.append(
            fetch_columns(blocks, _middle_keys, {"total": np.int64}, shorter_histories)
        )
    aggregation = SumAggregation(
        ["seen", "freed", "shorter_seen", "shorter_freed"], model.n_ranges, n_keys
    )
    masses = KeyTable.of_blocks(
        blocks, partial(_compute_masses, model), aggregation, *responses
    )
    masses.stored(_path(model.folder, "histories", order), _compute_backoff_weights)


def _compute_masses(
    model: KatzModel,
    ngrams: Block,
    shorter: Block,
    shorter_histories: Block | None = None,
) -> Block:
    """Return each n-gram's count and discounted mass, and those of its lower-order suffix, keyed by history."""
    words, (lower_order_count,) = _decode_ngram_words(ngrams), align_response(
        shorter, _suffix_keys(ngrams), "count"
    )
    if shorter_histories is None:
        lower_order_total = np.broadcast_to(model.word_total, lower_order_count.shape)
    else:
        (lower_order_total,) = align_response(
            shorter_histories, _middle_keys(ngrams), "total"
        )
    return {
        "key": reduce(followed_by, words[:-1]),
        "seen": ngrams["count"],
        "freed": _compute_discounted_mass(
            ngrams["count"], model.discounts[len(words) - 1]
        ),
        "shorter_seen": lower_order_count,
        "shorter_freed": _compute_discounted_mass(
            lower_order_count, model.discounts[len(words) - 2]
        ),
        "shorter_total": lower_order_total,
    }


def _compute_backoff_weights(masses: Block) -> Block:
    """Compute each history's backoff weight: its discounted mass divided by the lower-order mass of its unseen words."""
    total = masses["seen"] + (masses["freed"] == 0)
    lower_order_total = masses["shorter_total"]
    lower_order_unseen_mass = (
        lower_order_total - masses["shorter_seen"] + masses["shorter_freed"]
    ) / lower_order_total
    return {
        "total": total,
        "backoff": (total - masses["seen"] + masses["freed"])
        / total
        / lower_order_unseen_mass,
    }


def _compute_discounted_mass(
    counts: np.ndarray, discounts: Sequence[float]
) -> np.ndarray:
    mass_by_count = [
        0,
        *(count * (1 - factor) for count, factor in enumerate(discounts, start=1)),
        0,
    ]
    return np.array(mass_by_count)[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def _select_counts(ngrams: Block) -> Block:
    return {"count": ngrams["count"]}


def _encode_ngrams(words: list[np.ndarray], counts: np.ndarray) -> Block:
    """Encode n-grams as key, count and history words. The last word is recoverable from the key and history."""
    return {"key": reduce(followed_by, words), "count": counts} | {
        f"w{n}": word for n, word in enumerate(words[:-1])
    }


def _decode_ngram_words(ngrams: Block) -> list[np.ndarray]:
    history = [words for name, words in ngrams.items() if name not in ("key", "count")]
    return [*history, reduce(followed_by, [*history, ngrams["key"]])]


def _to_lower_order(ngrams: Block) -> Block:
    return _encode_ngrams(_decode_ngram_words(ngrams)[1:], ngrams["count"])


def _suffix_keys(ngrams: Block) -> np.ndarray:
    return reduce(followed_by, _decode_ngram_words(ngrams)[1:])


def _middle_keys(ngrams: Block) -> np.ndarray:
    return reduce(followed_by, _decode_ngram_words(ngrams)[1:-1])


def _iter_token_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    for block in blocks_of_words(batches):
        words = _get_token_ngram_words(order, block)
        yield _encode_ngrams(words, np.ones(len(words[0]), np.int64))


def _token_offsets(block: Block) -> np.ndarray:
    return block["bounds"] + np.arange(len(block["bounds"]))


def _get_token_ngram_words(order: int, block: Block) -> list[np.ndarray]:
    """Return the words of the n-gram ending at each token in the block."""
    vocabulary, indices = _build_lookup_keys(1, block)
    words = [vocabulary[indices]]
    for _ in range(1, order):
        words.insert(0, _lag_within_document(words[0], block, _START))
    return words


def _lag_within_document(values: np.ndarray, block: Block, at_start: int) -> np.ndarray:
    lagged = np.roll(values, 1)
    lagged[_token_offsets(block)[:-1]] = at_start
    return lagged


def _build_lookup_keys(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's n-gram keys and each token's index into them. The last key is the n-gram of only start tokens."""
    if order == 1:
        keys = np.append(block["vocabulary"], [_END, _START])
        return keys, np.insert(block["places"], block["bounds"][1:], len(keys) - 2)
    keys = reduce(
        followed_by,
        [np.append(words, _START) for words in _get_token_ngram_words(order, block)],
    )
    return keys, np.arange(len(keys) - 1)


def _score_block(model: KatzModel, block: Block, *answers: Block) -> dict:
    counts = {}
    weights = {1: (np.array([model.word_total]), np.array([model.unknown_chance]))}
    for order, response in enumerate(answers, start=1):
        keys, indices = _build_lookup_keys(order, block)
        count, *next_order_weights = align_response(response, keys, *response)
        counts[order] = count[indices]
        weights[order + 1] = [
            column[_lag_within_document(indices, block, at_start=-1)]
            for column in next_order_weights
        ]

    def compute_probabilities(order: int, tokens: np.ndarray) -> np.ndarray:
        count = counts[order][tokens]
        total, backoff = (
            np.broadcast_to(column, counts[order].shape)[tokens]
            for column in weights[order]
        )
        probs = (
            count - _compute_discounted_mass(count, model.discounts[order - 1])
        ) / np.maximum(total, 1)
        is_unseen = count == 0
        probs[is_unseen] = np.where(total, backoff, 1)[is_unseen] * (
            compute_probabilities(order - 1, tokens[is_unseen]) if order > 1 else 1
        )
        return probs

    offsets = _token_offsets(block)
    return {
        "doc_id": get_document_keys(block)["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_runs(counts[1] > 0, offsets),
        "unigram_score": sum_runs(
            np.log10((counts[1] + 1) / (model.n_tokens + model.n_different + 1)),
            offsets,
            float,
        ),
        "score": sum_runs(
            np.log10(compute_probabilities(model.order, np.arange(offsets[-1]))),
            offsets,
            float,
        ),
    }
