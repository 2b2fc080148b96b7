"""Split a task's texts into words and lines in chunks of a few megabytes, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.arrays import lengths_to_offsets, iter_chunk_ranges
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Word separator bytes: either whitespace only, or all non-alphanumeric ASCII.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 4 * 2**20

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    (string.ascii_lowercase + "0" * 10).encode(),
)


class TextSpans(NamedTuple):
    """Substrings grouped by text. Text i has spans `strings[bounds[i]:bounds[i + 1]]`; `starts` holds byte offsets."""

    strings: "Texts"
    bounds: np.ndarray
    starts: np.ndarray


class Texts:
    """UTF-8 strings in one contiguous buffer: string i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, data: bytes, bounds: np.ndarray) -> None:
        self.data = data
        self.bounds = bounds

    @classmethod
    def joined(cls, strings: list[bytes]) -> "Texts":
        return cls(
            b"".join(strings),
            lengths_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings))),
        )

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string column, which must not contain nulls."""
        return cls.joined(column.cast(pa.large_binary()).to_pylist())

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the strings at the given indices."""
        _, offsets, data = self.to_arrow().take(indices).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(indices) + 1)
        return Texts(data.to_pybytes()[: bounds[-1]], bounds)

    def slice(self, start: int, stop: int) -> "Texts":
        bounds = self.bounds[start : stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(self.data.lower(), self.bounds)

    def normalised(self) -> "Texts":
        """Lowercase A-Z, replace digits with 0 and remove other ASCII, including whitespace and punctuation."""
        lengths = self.lengths() - self.count(NOT_ALPHANUMERIC)
        return Texts(
            self.data.translate(_NORMALIZATION_TABLE, NOT_ALPHANUMERIC),
            lengths_to_offsets(lengths),
        )

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        return np.frombuffer(
            self.data.translate(bytes(code in byte_set for code in range(256))),
            np.bool_,
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each string that are in `byte_set`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_among(byte_set)), self.bounds)
        )

    def n_code_points(self) -> np.ndarray:
        return self.lengths() - self.count(bytes(range(0x80, 0xC0)))

    def words(self, separators: bytes = WHITE_SPACE) -> TextSpans:
        """Split each string into maximal runs of non-separator bytes."""
        is_separator = self.is_among(separators)
        is_boundary = np.zeros(len(is_separator) + 1, np.bool_)
        is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = ~is_separator[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        strings = Texts(
            self.data.translate(None, separators),
            lengths_to_offsets(np.diff(boundaries)[is_word]),
        )
        return TextSpans(strings, np.searchsorted(starts, self.bounds), starts)

    def lines(self) -> TextSpans:
        """Split on line feeds, keeping empty lines. Every string has at least one line."""
        newlines = np.flatnonzero(self.is_among(b"\n"))
        starts = np.sort(np.concatenate([self.bounds, newlines + 1]))
        strings = Texts(
            self.data.replace(b"\n", b""), starts - np.searchsorted(newlines, starts)
        )
        return TextSpans(
            strings,
            np.arange(len(self.bounds)) + np.searchsorted(newlines, self.bounds),
            starts[:-1],
        )

    def cut_before(self, offsets: np.ndarray) -> TextSpans:
        """Split the strings at the given byte offsets. No bytes are dropped and no span is empty."""
        is_boundary = np.zeros(len(self.data) + 1, np.bool_)
        is_boundary[offsets] = is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextSpans(
            Texts(self.data, boundaries),
            np.searchsorted(boundaries, self.bounds),
            boundaries[:-1],
        )

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        distinct_strings, indices = self.distinct()
        return hash_strings(distinct_strings)[indices]


def hash_strings(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their `text` column in chunks of about `size` bytes. A text is never split across chunks."""
    for batch in batches:
        for start, stop in iter_chunk_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), size
        ):
            rows = batch.slice(start, stop - start)
            yield rows, Texts.of(rows["text"])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
