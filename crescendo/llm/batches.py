"""Words, hashes and rolling windows of a whole Arrow batch of texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio and the two of the SplitMix64 finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Cut ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """The rows of an Arrow list column; a null is an empty row."""
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: str) -> RaggedArray:
        """The rows of an Arrow binary or string column read as numbers; a null is an empty row."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each value, the number of its row."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def positions(self) -> np.ndarray:
        """For each value, its place within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Add up one amount per value by row."""
        totals = np.zeros(
            len(self), np.float64 if amounts.dtype.kind == "f" else np.int64
        )
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            amounts, self.bounds[:-1][filled], dtype=totals.dtype
        )
        return totals

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        """The rows as an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self, dtype: str) -> pa.Array:
        """The rows as an Arrow binary column of packed numbers."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.bounds * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces with about ``max_bytes`` in one column, to bound the working arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy()
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The bytes of each text; none for a null."""
    return RaggedArray.from_binary(texts, "u1")


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words: the space, and tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_word_offsets(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word, and the byte after its last."""
    inside = ~is_space(text.values)
    edge = np.ones(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[text.bounds] = True
    return np.flatnonzero(edge[:-1] & inside), np.flatnonzero(edge[1:] & inside) + 1


def hash_words(text: RaggedArray) -> RaggedArray:
    """A 64-bit hash of every word of each text. A word is a run of anything but ASCII white space."""
    return span_hashes(text, *find_word_offsets(text))


def span_hashes(text: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """A 64-bit hash of each of the ordered, non-empty byte spans, in the row of its text."""
    padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hashed(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (eight_from[at] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * GOLDEN
        )

    sizes = ends - starts
    hashes = hashed(starts, sizes)
    long = np.flatnonzero(sizes > 8)
    extra = (sizes[long] - 1) // 8
    owner = np.repeat(long, extra)
    at = starts[owner] + 8 * concat_ranges(np.ones_like(extra), extra)
    np.add.at(hashes, owner, hashed(at, ends[owner] - at))
    return RaggedArray(hashes, np.searchsorted(starts, text.bounds))


def join_words(text: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's words among the given extents, joined by one space."""
    edges = np.append(np.column_stack([starts, ends]), len(text.values))
    words = strings_from_offsets(text.values, edges).take(
        np.arange(0, len(edges) - 1, 2)
    )
    by_text = pa.LargeListArray.from_arrays(np.searchsorted(starts, text.bounds), words)
    return pc.binary_join(by_text, pa.scalar(" ", pa.large_string())).cast(pa.string())


def normalize_whitespace(text: RaggedArray) -> pa.Array:
    """All of each text's words, joined by one space."""
    space = is_space(text.values)
    # Of a run of white space only the first byte stays, and not even that at either end of a text.
    is_extra = np.append(True, space)
    is_extra[text.bounds] = True
    is_extra = is_extra[:-1] & space
    data = np.maximum(text.values, space * np.uint8(32))[~is_extra]
    bounds = text.bounds - np.searchsorted(np.flatnonzero(is_extra), text.bounds)
    return pc.ascii_rtrim(strings_from_offsets(data, bounds), " ")


def strings_from_offsets(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The strings from each byte offset to the next, without copying them."""
    return pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )


def hash_windows(
    words: RaggedArray, width: int, multiplier: np.uint64 = GOLDEN
) -> RaggedArray:
    """A hash of every ``width`` consecutive words within a row, in order. Shorter rows have none."""
    count = max(len(words.values) - width + 1, 0)
    rolling = words.values[:count].copy()
    for shift in range(1, width):
        rolling *= multiplier
        rolling += words.values[shift : shift + count]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return RaggedArray.of_sizes(
        mix64(rolling[concat_ranges(words.bounds[:-1], sizes)]), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values ^= values >> np.uint64(27)
    values *= MIX_B
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` of each pair, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns differ from the row before."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once, their first occurrence included."""
    order = np.argsort(values)
    later = np.flatnonzero(~is_run_start(values[order]))
    repeated = np.zeros(len(values), bool)
    repeated[order[later]] = repeated[order[later - 1]] = True
    return repeated


def salt_by_row(hashes: RaggedArray) -> np.ndarray:
    """Hashes that agree only where both the hash and the row do."""
    return hashes.values + hashes.rows().view(np.uint64) * GOLDEN
