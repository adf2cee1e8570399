"""Flat byte buffers for Arrow text columns, with vectorized word tokenization."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.arrays import explode_indices, mix64, sizes_to_offsets, slice_by_size
from skyledger.shipping import ship_package

# Intermediate arrays are tens of times larger than the input text, and are fastest when kept small.
CHUNK_BYTES = 1 << 18

WHITESPACE = b" \t\n\x0b\x0c\r"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, ignore_case: bool) -> bytes:
    """Build a byte translation table mapping separators to spaces and, optionally, A-Z to a-z."""
    uppercase = string.ascii_uppercase.encode() if ignore_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text `i` has the word indices `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self, start_idx: int, stop_idx: int) -> list[bytes]:
        """Return the words in the range `start_idx:stop_idx` as byte strings."""
        spans = zip(
            self.starts[start_idx:stop_idx].tolist(),
            self.ends[start_idx:stop_idx].tolist(),
        )
        return [self.data[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_idx = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_word_idx] - 1) // 8
        parent_idx, chunk_idx = explode_indices(extra_chunk_counts)
        word_idx = long_word_idx[parent_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = uint64_view[self.starts[word_idx] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        chunks = mix64(mix64(chunks) + byte_offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            chunks, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes + sizes.view(np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each is followed by a newline, and the buffer is space-padded."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*values, b" " * 8]),
            sizes_to_offsets(get_byte_lengths(column) + 1),
        )

    @property
    def array(self) -> np.ndarray:
        """A uint8 view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets) - 1

    def words(self, translation_table: bytes) -> TokenizedTexts:
        """Tokenize with a table from `build_translation_table`. Newline must be a separator."""
        data = self.data.translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return TokenizedTexts(data, starts, ends, np.searchsorted(starts, self.offsets))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def get_byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `CHUNK_BYTES` of `text`, or a single oversized text."""
    for batch in batches:
        for rows in slice_by_size(get_byte_lengths(batch["text"]) + 1, CHUNK_BYTES):
            yield batch[rows]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(get_byte_lengths(columns[0]) + 1, CHUNK_BYTES)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    ship_package()
    return arrow_udf(apply_in_chunks, return_type)
