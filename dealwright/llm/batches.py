"""Helpers for processing Arrow batches in bounded chunks within a task and for tokenizing text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate chunk size. Limits memory use, as derived arrays are many times larger than the text.
CHUNK_BYTES = 2**20

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWERCASE_TABLE = bytes(range(256)).lower()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts. Text ``i`` has the words ``values[borders[i]:borders[i + 1]]``.

    ``values`` are lowercased (ASCII only). ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes, with their offsets in ``borders``."""

    data: bytes
    borders: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.borders) - 1

    @property
    def codes(self) -> np.ndarray:
        """The bytes as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a mask marking the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(c in byte_values for c in range(256))), bool
        )

    def words(self, separators: bytes) -> WordBatch:
        """Split into non-empty words on any byte in ``separators``. Words never span two texts."""
        is_separator = self.is_any_of(separators)
        is_boundary = np.ones(len(is_separator) + 1, dtype=bool)
        is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
        is_boundary[self.borders] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        word_bytes = self.data.translate(_LOWERCASE_TABLE, separators)
        values = to_binary_array(word_bytes, sizes_to_offsets(ends - starts))
        return WordBatch(values, starts, ends, np.searchsorted(starts, self.borders))


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield the row slice and texts for each chunk of a column.

    Texts are never split, so a chunk can exceed ``chunk_bytes`` by up to one text.
    """
    chunk_starts = np.flatnonzero(is_run_start(_byte_offsets(column) // chunk_bytes))
    for start, end in pairwise([*chunk_starts.tolist(), len(column)]):
        yield slice(start, end), Texts.of(column[start:end])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    payload_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, keeping rows with the same key together.

    Groups are never split, so a batch's payload can exceed ``chunk_bytes`` by up to one group.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(is_run_start(combined[key].to_numpy()))
        chunk_starts = group_starts[
            is_run_start(
                _byte_offsets(combined[payload_col])[group_starts] // chunk_bytes
            )
        ].tolist()
        for start, end in pairwise(chunk_starts):
            yield combined[start:end]
        pending = [combined[chunk_starts[-1] :]]
    yield from pending


def _byte_offsets(column: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
