"""Sharded n-gram tables, with one array of word ids per position: ``w0`` is the last word.

Most n-grams occur once, and one row per n-gram would take several times the size of the data, so
each row holds all of a block's n-grams for one shard. The shard key is a hash of the last two
words, which spreads a frequent word across all shards and co-locates an n-gram with its suffixes of
two or more words. N-grams are deduplicated within a block, so even the most frequent one has at
most one entry per block.

Spark's processing time for an array depends on its element count, not its byte size. With 32-bit
ids, the last two words are therefore packed into a single key ``w0_w1``: w0 * 2**32 + w1. Two
counts are packed the same way.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import mix64, run_offsets, sum_runs
from ledgerloom.llm.language_model.blocks import (
    EncodedBlock,
    ArrowRows,
    to_list_array,
    partition_by_shard,
    iter_rows,
    flat,
)


def word_columns(order: int) -> list[str]:
    return [f"w{i}" for i in range(order)]


def packed_types(names: Sequence[str], element_type: str) -> dict[str, str]:
    """Return the column names and Spark types of integer arrays after ``pack_columns``."""
    if len(names) > 1 and element_type == "int":
        return {"_".join(names[:2]): "array<bigint>"} | dict.fromkeys(
            names[2:], "array<int>"
        )
    return dict.fromkeys(names, f"array<{element_type}>")


def pack_columns(
    names: Sequence[str], columns: Sequence[np.ndarray]
) -> dict[str, np.ndarray]:
    """Map names to id or count columns, packing the first two into one if they are 32-bit."""
    if len(names) > 1 and columns[0].dtype == np.int32:
        return {"_".join(names[:2]): _pack_pair(*columns[:2])} | dict(
            zip(names[2:], columns[2:])
        )
    return dict(zip(names, columns))


def unpack_columns(rows: ArrowRows, names: Sequence[str]) -> list[np.ndarray]:
    """Flatten and unpack columns produced by ``pack_columns``."""
    if not names or names[0] in rows.column_names:
        return [flat(rows, name) for name in names]
    packed = flat(rows, "_".join(names[:2]))
    return [
        (packed >> 32).astype(np.int32),
        packed.astype(np.int32),
        *unpack_columns(rows, names[2:]),
    ]


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.int64) << 32) ^ low


def unpack_word_ids(rows: ArrowRows, order: int) -> list[np.ndarray]:
    return unpack_columns(rows, word_columns(order))


@dataclass(frozen=True)
class ShardLayout:
    """Sharding scheme and column types for the n-grams of a model of the given ``order``."""

    count: int
    order: int
    word_type: str
    count_type: str

    def word_types(self, order: int) -> dict[str, str]:
        return packed_types(word_columns(order), self.word_type)

    def schema(self, order: int, *extra_fields: str) -> str:
        return ", ".join(
            ["shard int", *map(" ".join, self.word_types(order).items()), *extra_fields]
        )

    @property
    def ending_counts(self) -> list[str]:
        """Names of the columns holding a block's n-gram suffix counts, for orders 2 and up."""
        return [f"count{n}" for n in range(2, self.order + 1)]

    @property
    def ending_types(self) -> dict[str, str]:
        return packed_types(self.ending_counts, self.count_type)

    def arrange(
        self, words: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition n-grams by shard, returning the shard ids, sort indices and shard offsets."""
        shard_key = words[0] if len(words) == 1 else _pack_pair(*words[:2])
        return partition_by_shard(mix64(shard_key), self.count)

    def rows(self, words: Sequence[np.ndarray], **values: np.ndarray) -> pa.RecordBatch:
        """Group the n-grams and their values into one row per non-empty shard."""
        shard_ids, sort_indices, offsets = self.arrange(words)
        columns = pack_columns(word_columns(len(words)), words) | values
        return pa.record_batch(
            {"shard": shard_ids}
            | {
                name: to_list_array(column[sort_indices], offsets)
                for name, column in columns.items()
            }
        )

    def of_blocks(self, blocks: DataFrame, counted: bool) -> DataFrame:
        """Shard the distinct n-grams of each ``block``, adding their ``count`` if ``counted``."""

        def shard_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                words, ngram_indices = EncodedBlock(row).ngrams(self.order)
                values = (
                    {"count": np.bincount(ngram_indices).astype(np.int32)}
                    if counted
                    else {}
                )
                rows = self.rows(words, **values)
                yield rows.append_column("block", pa.repeat(row["block"][0], len(rows)))

        schema = self.schema(
            self.order, *["count array<int>"] * counted, "block bigint"
        )
        return blocks.select("block", "words", "tokens").mapInArrow(
            shard_ngrams, schema
        )


class NgramShard:
    """A shard's highest-order n-grams and counts within a task, sorted by last word first.

    N-grams that share a suffix form a contiguous run, whose counts sum to the count of that suffix.
    """

    def __init__(self, row: ArrowRows, order: int):
        self.words = unpack_word_ids(row, order)
        self._counts = flat(row, "count")

    def runs(self, order: int) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return the run start index and count of each n-gram of the given order."""
        offsets = run_offsets(*self.words[:order])
        if len(offsets) > len(self._counts):
            return slice(None), self._counts
        return offsets[:-1], sum_runs(self._counts, offsets)

    def ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-grams of the given order and their counts."""
        starts, counts = self.runs(order)
        return [column[starts] for column in self.words[:order]], counts

    def find(self, words: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield suffix indices into ``ngrams`` for orders 2 and up; one past the end if unseen."""
        stored_keys, query_keys = self.words[0], words[0]
        if stored_keys.dtype == np.int64:
            # Combining two 64-bit ids could overflow the composite key.
            stored_keys, query_keys = _index_keys(stored_keys, query_keys)
        for stored_ids, query_ids in zip(self.words[1:], words[1:]):
            radix = (
                np.int64(max(stored_ids.max(initial=0), query_ids.max(initial=0))) + 1
            )
            stored_keys, query_keys = _index_keys(
                stored_keys * radix + stored_ids, query_keys * radix + query_ids
            )
            yield query_keys


def _index_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map both arrays to indices into the distinct sorted ``keys``; one past the end if missing."""
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    indices = np.searchsorted(keys, query_keys)
    indices[np.append(keys, -1)[indices] != query_keys] = len(keys)
    return np.repeat(np.arange(len(keys)), np.diff(offsets)), indices
