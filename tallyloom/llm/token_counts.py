"""Count BPE tokens without materializing them, as the number of initial symbols minus the number of merges.

Each word's symbols form a linked list, and a heap orders adjacent pairs by rank. Merges never cross word
boundaries, so a worker processes each distinct word once and sums the counts. No shuffle is needed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyloom.llm.arrays import sum_runs
from tallyloom.llm.documents import with_document_key
from tallyloom.llm.memo import WordCache
from tallyloom.llm.texts import TextSpans, Texts, iter_text_chunks
from tallyloom.llm.workers import broadcast_worker_resource, read_vocabulary
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
_PROBE_TEXT = (
    "Unbelievably, the 12 counterrevolutionaries  weren't\nüberrascht: \U0001f9ee"
)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for every row, using a SentencePiece BPE model with byte fallback.

    BOS and EOS tokens are not counted, and strings such as `<s>` are ordinary text. A null or empty text has
    no tokens. Texts are never truncated, and a word of n characters takes O(n log n) time.
    """
    model = read_vocabulary(model_path)
    BpeTokenCounter(model).check()
    counter = broadcast_worker_resource(docs.sparkSession, _build_cached_counter, model)
    rows = with_document_key(docs).select("doc_id", "text")
    return rows.mapInArrow(
        partial(_count_batch_tokens, counter),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


class BpeTokenCounter:
    """Counts tokens from a model's merge ranks. SentencePiece only loads the model and normalizes text."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._ranks = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): -processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }

    def check(self) -> None:
        """Raise ValueError unless the model builds its tokens by merging pairs within words."""
        words, indices = self.words(
            Texts.joined([_PROBE_TEXT.encode()])
        ).strings.distinct()
        n_tokens = sum(self.count(words[i].decode()) for i in indices)
        if any(" " in piece.lstrip(" ") for piece in self._ranks) or n_tokens != len(
            self._model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "the model must be BPE with byte fallback, and none of its pieces may span two words"
            )

    def words(self, texts: Texts) -> TextSpans:
        """Normalize the texts and split them before each run of spaces."""
        marker = _SPACE_MARK.encode()
        raw = texts.to_arrow().to_pylist()
        texts = Texts.joined(
            [
                self._model.normalize(text).replace(marker, b" ") if text else b""
                for text in raw
            ]
        )
        is_space = texts.is_among(b" ")
        return texts.cut_before(np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1)

    def count(self, word: str) -> int:
        """Count a word's tokens by merging the lowest-rank pair (leftmost on ties) until no merge applies."""
        get_rank, size = self._ranks.get, len(word)
        # A symbol is identified by its start offset and ends at next_pos, which is None once it is merged away.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        initial_ranks = enumerate(map(get_rank, map(add, word, word[1:])))
        heap = [
            (rank, left, left + 1, left + 2)
            for left, rank in initial_ranks
            if rank is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_pos[left] != right or next_pos[right] != end:
                continue
            n_merges += 1
            next_pos[left], next_pos[right], prev_pos[end] = end, None, left
            if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
                heappush(heap, (rank, prev_pos[left], left, end))
            if (
                end < size
                and (rank := get_rank(word[left : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_pos[end]))
        n_symbols = size
        if None in map(get_rank, word):
            # Byte fallback: an out-of-vocabulary character counts as one symbol per byte.
            unmerged = (char for i, char in enumerate(word) if next_pos[i] == i + 1)
            n_symbols += sum(
                len(char.encode()) - 1 for char in unmerged if get_rank(char) is None
            )
        return n_symbols - n_merges


def _build_cached_counter(model: bytes) -> tuple[BpeTokenCounter, WordCache]:
    bpe = BpeTokenCounter(model)
    return bpe, WordCache(
        lambda words: Texts.joined(
            [bpe.count(word.decode()).to_bytes(4) for word in words]
        )
    )


def _count_batch_tokens(
    counter: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bpe, count_cache = counter()
    for rows, texts in iter_text_chunks(batches):
        words = bpe.words(texts)
        n_tokens = sum_runs(
            np.frombuffer(count_cache(words.strings).data, ">u4"), words.bounds
        )
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], "n_bytes": texts.lengths(), "n_tokens": n_tokens}
        )
