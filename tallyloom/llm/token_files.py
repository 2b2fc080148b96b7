"""Write a corpus as bit-packed token ids ordered by document id, and read it back.

One range shuffle sorts the documents. Each task then encodes its partition and streams it to its own files,
in the format described in `bit_packing`. A manifest, written last, lists each file with its global token
offset. Readers use the manifest, so they never see files from a failed task or an interrupted run.
"""

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm.arrays import lengths_to_offsets, iter_chunk_ranges
from tallyloom.llm.bit_packing import TokenFile, TokenFileWriter, required_bit_width
from tallyloom.llm.documents import DOCUMENT_KEY, with_document_key
from tallyloom.llm.memo import WordCache
from tallyloom.llm.staging import settle
from tallyloom.llm.texts import TextSpans, Texts, iter_text_chunks
from tallyloom.llm.workers import broadcast_worker_resource, read_vocabulary
from tallyloom.operators.numbering import with_running_total
from tallyloom.session import pickle_module_by_value, get_shuffle_partitions
from tallyloom.sources.folders import Folder, open_in_task

pickle_module_by_value(__name__)

TOKENS_PER_FILE = 2**27

_IDS_PER_BATCH = 2**21
_WORDS_PER_RUN = 200
_PUNCTUATION = ".,;:!?"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Encode every row with a `tokenizers` file, append `end_id` and write the ids. Returns the manifest.

    The manifest has file, n_documents, n_tokens and start. A task rolls over to a new file after reaching
    `file_tokens` ids, and documents never span files. A null or empty text encodes to just `end_id`. Null
    document ids sort first, ties are broken by text hash, and rows are not deduplicated.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder).create()
    if Folder(spark, f"{target.path}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a finished set of token files")
    encoder = broadcast_worker_resource(
        spark, partial(TextEncoder, end_id=end_id), read_vocabulary(tokenizer_path)
    )
    write = partial(_write_token_partition, encoder, target.uri, file_tokens)
    files = settle(
        with_document_key(docs)
        .orderBy(*DOCUMENT_KEY)
        .mapInArrow(write, "file string, n_documents bigint, n_tokens bigint")
    )
    with_offsets = with_running_total(files, ["file"], F.col("n_tokens"), "stop")
    manifest = with_offsets.selectExpr(*files.columns, "stop - n_tokens AS start")
    manifest.write.parquet(f"{target.path}/manifest")
    return spark.read.parquet(f"{target.path}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens, and ids as little-endian uint32."""
    source = Folder(spark, folder)
    files = (
        spark.read.parquet(f"{source.path}/manifest")
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return files.mapInArrow(
        partial(_read, source.uri),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TextEncoder:
    """A caching tokenizer that encodes each distinct word only once, provided its tokens never span words."""

    def __init__(self, tokenizer_json: bytes, end_id: int) -> None:
        # Each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_words = _splits_on_whitespace(json.loads(tokenizer_json))
        self._ids_of = WordCache(
            self._encode_words if self._by_words else self._encode_texts
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self.bits = required_bit_width(max(end_id + 1, len(self._token_bytes)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the token count per text."""
        spans = (
            _pretokenize(texts) if self._by_words else texts.cut_before(texts.bounds)
        )
        encoded = self._ids_of(spans.strings)
        bounds = encoded.bounds[spans.bounds] // 4
        return (
            np.insert(np.frombuffer(encoded.data, "<u4"), bounds[1:], self._end_id),
            np.diff(bounds) + 1,
        )

    def _encode_texts(self, texts: list[bytes]) -> Texts:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return Texts.joined(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
        )

    def _encode_words(self, words: list[bytes]) -> Texts:
        """Encode words, concatenating plain ones to amortize call overhead and splitting their ids by byte length."""
        is_plain = np.array(
            [
                word[0] in b" \n" and word[1:].decode(errors="replace").isalnum()
                for word in words
            ],
            bool,
        )
        plain = list(compress(words, is_plain))
        others = list(compress(words, ~is_plain))
        runs = [
            b"".join(plain[start : start + _WORDS_PER_RUN])
            for start in range(0, len(plain), _WORDS_PER_RUN)
        ]
        ids = self._encode_texts(runs + others)
        token_bounds = lengths_to_offsets(
            self._token_bytes[np.frombuffer(ids.data, "<u4")]
        )
        starts = 4 * np.searchsorted(token_bounds, Texts.joined(plain).bounds[:-1])
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return Texts(ids.data, np.append(starts, ids.bounds[len(runs) :])).take(indices)


def _splits_on_whitespace(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which always ends a token where whitespace begins."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and set(ByteLevel.alphabet()) <= set(dict(config["model"]["vocab"]))
        and not any(
            token["rstrip"] or re.search(rf"[\s{_PUNCTUATION}]|\A\w", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _pretokenize(texts: Texts) -> TextSpans:
    """Split at guaranteed token boundaries: a space or line feed after non-whitespace, or punctuation after a-z."""
    padded = np.frombuffer(b"   " + texts.data, np.uint8)
    spaces, punct = (
        np.flatnonzero(texts.is_among(byte_set))
        for byte_set in (b" \n", _PUNCTUATION.encode())
    )
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1, E2 or E3.
    lead, prev = padded[spaces], padded[punct + 2]
    ambiguous = (
        (padded[spaces + 2] <= 0x20)
        | (padded[spaces + 1] == 0xC2)
        | ((lead >= 0xE1) & (lead <= 0xE3))
    )
    return texts.cut_before(
        np.concatenate(
            [spaces[~ambiguous], punct[(prev >= ord("a")) & (prev <= ord("z"))]]
        )
    )


def _write_token_partition(
    encoder: Callable[[], TextEncoder],
    uri: str,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_in_task(uri)
    chunks = iter_text_chunks(batches)
    for file_index, first_chunk in enumerate(chunks):
        name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.bin"
        with file_system.open_output_stream(
            f"{root}/{name}", buffer_size=2**20
        ) as stream:
            writer = TokenFileWriter(stream, encoder().bits)
            for rows, texts in chain([first_chunk], chunks):
                doc_ids = rows["doc_id"]
                writer.add(
                    *encoder().encode(texts),
                    np.array(doc_ids.fill_null(0)),
                    np.array(doc_ids.is_null()),
                )
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, root = open_in_task(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
            file = TokenFile(stream)
            for start, stop in iter_chunk_ranges(file.bounds, _IDS_PER_BATCH):
                bounds = file.bounds[start : stop + 1]
                ids = Texts(
                    file.ids(bounds[0], bounds[-1]).tobytes(), 4 * (bounds - bounds[0])
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            file.doc_ids[start:stop], mask=file.is_null[start:stop]
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ids.to_arrow().cast(pa.binary()),
                    }
                )
