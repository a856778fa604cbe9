"""Executor-side NumPy helpers for contiguous runs, hashing and batch word tokenization."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Bit masks that select the low 0 to 8 bytes of a 64-bit integer.
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers using the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the runs that ``offsets`` splits ``values`` into. Empty runs sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20, rows: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``rows`` rows and ``max_bytes`` bytes of ``text``.

    A row that exceeds the byte limit is emitted as its own batch.
    """
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_in_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            size = int(np.clip(rows_in_limit, 1, rows))
            yield batch.slice(start, size)
            start += size


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``rows`` rows. The last may be smaller."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


class WordBatch:
    """A batch of non-null texts tokenized into words, defined as runs of non-separator bytes.

    Attributes:
        data: Concatenated bytes of the texts, each followed by a line feed.
        text_starts: Byte offsets of the texts in ``data``.
        starts, ends: Byte offsets of the words in ``data``.
        offsets: Offsets of each text's words in ``starts`` and ``ends``.
    """

    def __init__(self, texts: pa.Array, is_separator: np.ndarray = IS_WHITESPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.data, self.text_starts = get_utf8_buffers(terminated_texts)
        separator_mask = np.frombuffer(
            self.data.tobytes().translate(is_separator.tobytes()), bool
        )
        boundaries = np.flatnonzero(np.diff(separator_mask, prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        self._eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=1)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._bytes_between(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        sizes = self.ends - self.starts
        hashes = mix64(self.heads()) + sizes.view(np.uint64)
        long_word_ids = np.flatnonzero(sizes > 8)
        n_lanes = (sizes[long_word_ids] - 1) >> 3
        lane_ids = concat_ranges(np.ones_like(n_lanes), n_lanes)
        word_ids = np.repeat(long_word_ids, n_lanes)
        lanes = self._bytes_between(
            self.starts[word_ids] + 8 * lane_ids, self.ends[word_ids]
        )
        hashes[long_word_ids] += sum_runs(
            mix64(lanes ^ mix64(lane_ids)), sizes_to_offsets(n_lanes)
        )
        return mix64(hashes)

    def _bytes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
