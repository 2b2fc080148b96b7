"""Token file format: blocks of bit-packed ids of a fixed, minimal width, indexed by block and by document.

File layout (all little-endian):

1. Blocks of `block_size` ids (the last may be shorter), least significant bit first and padded to a byte boundary.
2. The byte offset of each block, followed by the end offset of the last block (int64).
3. The position of each document's first token, followed by the total token count (int64).
4. The document ids (int64), followed by a null mask with one byte per document.
5. Footer: block count, document count, block size and bit width (int64), followed by `MAGIC`.
"""

import struct
from typing import BinaryIO

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAGIC = b"TLTOKEN1"
BLOCK_SIZE = 16_384

_FOOTER = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to store any id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits. Each group of eight fills `bits` bytes, so offsets within a group are fixed."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit in {bits} bits")
    id_groups = np.zeros((-(-len(ids) // 8), 8), "<u8")
    id_groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(id_groups), bits + 8), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= id_groups[
            :, lane
        ] << np.uint64(shift)
    return packed[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack_ids(packed: bytes, bits: int, n_ids: int) -> np.ndarray:
    """Unpack the output of `pack_ids` into little-endian unsigned 32-bit integers."""
    id_groups = np.empty((-(-n_ids // 8), 8), "<u4")
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(id_groups), "<u8", padded, byte_offset, (bits,))
        id_groups[:, lane] = (words >> np.uint64(shift)) & np.uint64(2**bits - 1)
    return id_groups.ravel()[:n_ids]


class TokenFileWriter:
    """Streams documents to a token file, buffering less than one block of token ids between calls."""

    def __init__(
        self, stream: BinaryIO, bits: int, block_size: int = BLOCK_SIZE
    ) -> None:
        self._stream = stream
        self._bits = bits
        self._block_size = block_size
        self._waiting = np.empty(0, "<u4")
        self._block_offsets = [0]
        self._documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_tokens = self.n_documents = 0

    def add(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        is_null: np.ndarray,
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._documents.append((lengths, doc_ids, is_null))
        self.n_tokens += len(ids)
        self.n_documents += len(lengths)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_size:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        if len(self._waiting):
            self._write_block()
        lengths, doc_ids, is_null = map(np.concatenate, zip(*self._documents))
        self._stream.write(
            np.concatenate(
                [self._block_offsets, lengths_to_offsets(lengths), doc_ids], dtype="<i8"
            ).tobytes()
        )
        self._stream.write(is_null.tobytes())
        n_blocks = len(self._block_offsets) - 1
        self._stream.write(
            struct.pack(
                _FOOTER, n_blocks, self.n_documents, self._block_size, self._bits, MAGIC
            )
        )

    def _write_block(self) -> None:
        packed = pack_ids(self._waiting[: self._block_size], self._bits)
        self._stream.write(packed)
        self._block_offsets.append(self._block_offsets[-1] + len(packed))
        self._waiting = self._waiting[self._block_size :]


class TokenFile:
    """Random-access token file reader over a seekable stream. Only the requested blocks are read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := self._read(footer_offset, _FOOTER_BYTES)
        ).endswith(MAGIC):
            raise ValueError("this is no token file, or it is cut off")
        n_blocks, n_documents, self.block_size, self.bits, _ = struct.unpack(
            _FOOTER, footer
        )
        n_entries = n_blocks + 2 * n_documents + 2
        index_bytes = self._read(
            footer_offset - 8 * n_entries - n_documents, 8 * n_entries + n_documents
        )
        entries = np.frombuffer(index_bytes, "<i8", n_entries)
        self._block_offsets, self.bounds, self.doc_ids = np.split(
            entries, [n_blocks + 1, n_entries - n_documents]
        )
        self.is_null = np.frombuffer(index_bytes, np.bool_, offset=8 * n_entries)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position `start` (inclusive) to `stop` (exclusive)."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the file has no positions {start} to {stop}")
        start_block = start // self.block_size
        stop_block = -(-stop // self.block_size)
        offsets = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        )
        packed = self._read(self._block_offsets[start_block], offsets[-1])
        sizes = np.minimum(
            self.block_size,
            self.bounds[-1] - np.arange(start_block, stop_block) * self.block_size,
        )
        blocks = [
            unpack_ids(packed[offset:end], self.bits, size)
            for offset, end, size in zip(offsets, offsets[1:], sizes)
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            start - start_block * self.block_size :
        ][: stop - start]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.ids(self.bounds[index], self.bounds[index + 1])

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
