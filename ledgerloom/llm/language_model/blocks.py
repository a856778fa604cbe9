"""Encode documents as blocks of word ids.

A block stores several megabytes of whole documents, dictionary-encoded as ``tokens`` that index
into its own ``words`` array. Only these dictionaries are joined to the vocabulary, so frequent
words do not become hot keys and the vocabulary is never broadcast. Words are identified by 64-bit
hashes and assigned ids in frequency order.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import (
    WordBatch,
    sizes_to_offsets,
    run_offsets,
    split_batches,
)
from ledgerloom.operators.ranking import with_rank
from ledgerloom.storage.scratch import Workspace

# Reserved ids for the start-of-document token and for out-of-vocabulary words.
START, UNKNOWN = 0, 1
# Sentinel hashes for the start and end of a document. The end token is counted as a word.
_START_HASH, _END_HASH = 0, 1

MIN_BLOCK_BYTES, MAX_BLOCK_BYTES = 2**23, 2**27
_BLOCK_GROWTH_FACTOR = 256
# Block bytes per shard entry, chosen so that shards and blocks are roughly the same size.
_BYTES_PER_ENTRY = 8

# Array rows are megabytes each. By default, Parquet would buffer 100 of them before flushing.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.size.statistics.enabled": "false",
}

_BLOCK_SCHEMA = """training boolean, size bigint, doc_ids array<bigint>, words array<bigint>,
    counts array<bigint>, tokens array<int>"""

ArrowRows = pa.RecordBatch | pa.Table


def choose_block_bytes(corpus_bytes: int) -> int:
    """Choose a block size that limits the rows per frequent n-gram while fitting in task memory.

    A frequent n-gram produces a row in every block, so block size and block count both scale with
    the square root of the corpus size: blocks are 8 MB up to 270 GB, and 128 MB from 70 TB.
    """
    target_bytes = math.isqrt(corpus_bytes * _BLOCK_GROWTH_FACTOR)
    return min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def choose_shard_count(entries: int, block_bytes: int) -> int:
    return max(1, math.ceil(entries * _BYTES_PER_ENTRY / block_bytes))


def build_hashed_blocks(
    documents: DataFrame, training_predicate: str, block_bytes: int
) -> DataFrame:
    """Build blocks of word hashes and counts, keeping training and non-training rows separate."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_hash_block, _fill_blocks(batches, block_bytes))

    return (
        documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            "coalesce(text, '') AS text",
            f"({training_predicate}) IS TRUE AS training",
        )
        .mapInArrow(hash_partition, _BLOCK_SCHEMA)
        .selectExpr("monotonically_increasing_id() AS block", "*")
    )


@dataclass(frozen=True)
class WordFrequencies:
    """Run-length encoded frequencies: descending ``counts`` and the number of ``words`` with each.

    Ids are assigned in frequency order, so this is enough to look up the count of any id. N tokens
    produce fewer than sqrt(2N) distinct counts, regardless of vocabulary size.
    """

    counts: np.ndarray
    words: np.ndarray
    documents: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        last_ids = np.concatenate([[START, UNKNOWN], UNKNOWN + np.cumsum(self.words)])
        return np.concatenate([[self.documents, 0], self.counts])[
            np.searchsorted(last_ids, ids)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from ``word`` hash to ``id``."""

    words: DataFrame
    frequencies: WordFrequencies

    @property
    def size(self) -> int:
        return int(self.frequencies.words.sum())

    @property
    def id_type(self) -> str:
        return "int" if UNKNOWN + self.size < 2**31 else "bigint"

    @property
    def count_type(self) -> str:
        """SQL type for n-gram counts, which never exceed the count of the most frequent word."""
        return "int" if self.frequencies.counts.max(initial=0) < 2**31 else "bigint"

    @classmethod
    def of(
        cls, blocks: DataFrame, num_documents: int, shards: int, workspace: Workspace
    ) -> "Vocabulary":
        def sum_word_counts(rows: pa.Table) -> pa.Table:
            words = pa.table(
                {"word": flat(rows, "words"), "count": flat(rows, "counts")}
            )
            totals = words.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            return totals.rename_columns({"count_sum": "count"})

        word_counts = workspace.table(
            _words_by_shard(blocks, shards, counted=True)
            .groupBy("shard")
            .applyInArrow(sum_word_counts, "word bigint, count bigint")
            .filter(f"word != {_START_HASH}")
        )
        ranked = with_rank(word_counts, [], ["-count", "word"])
        histogram = (
            word_counts.groupBy("count")
            .agg(*aliased_columns(words="count(*)"))
            .collect()
        )
        histogram_columns = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
        )
        word_ids = ranked.selectExpr("word", f"rank + {UNKNOWN} AS id")
        return cls(word_ids, WordFrequencies(*histogram_columns, num_documents))

    def encode(
        self, blocks: DataFrame, block_bytes: int, workspace: Workspace
    ) -> DataFrame:
        """Replace the word hashes in ``blocks`` with vocabulary ids."""
        start_token = blocks.sparkSession.sql(
            f"SELECT {_START_HASH}L AS word, {START} AS id"
        )
        id_lookup = self.words.union(start_token).selectExpr(
            "word", f"{self.id_type}(id) AS value"
        )
        num_tokens = blocks.selectExpr("coalesce(sum(size), 0)").first()[0]
        num_shards = choose_shard_count(num_tokens + self.size, block_bytes)
        word_ids = lookup_word_values(blocks, id_lookup, UNKNOWN, num_shards).toDF(
            "block", "words"
        )
        word_ids = workspace.table(word_ids, **LARGE_ROW_WRITE_OPTIONS).hint("merge")
        return blocks.drop("words", "counts").join(word_ids, "block")


def lookup_word_values(
    blocks: DataFrame, lookup_df: DataFrame, default: int, shards: int
) -> DataFrame:
    """Return each ``block`` with the ``values`` of its words from a (``word``, ``value``) table."""

    def lookup_in_shard(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
        if not len(requests):
            return pa.table({})
        indices = pc.index_in(
            flat(requests, "words"), lookup_table["word"].combine_chunks()
        )
        values = lookup_table["value"].combine_chunks().take(indices).fill_null(default)
        values = to_list_array(values, array_offsets(requests, "words"))
        return requests.select(["block", "places"]).append_column("values", values)

    def merge_shard_results(rows: pa.Table) -> pa.Table:
        values = flat(rows, "values")
        ordered_values = np.empty_like(values)
        ordered_values[flat(rows, "places")] = values
        return pa.table(
            {"block": rows["block"][:1], "values": to_list_array(ordered_values)}
        )

    values_ddl = f"values array<{lookup_df.schema['value'].dataType.simpleString()}>"
    lookup_df = lookup_df.selectExpr(
        f"int(pmod(word, {shards})) AS shard", "bigint(word) AS word", "value"
    )
    return (
        _words_by_shard(blocks, shards, counted=False)
        .groupBy("shard")
        .cogroup(lookup_df.groupBy("shard"))
        .applyInArrow(lookup_in_shard, f"block bigint, places array<int>, {values_ddl}")
        .groupBy("block")
        .applyInArrow(merge_shard_results, f"block bigint, {values_ddl}")
    )


def _words_by_shard(blocks: DataFrame, num_shards: int, counted: bool) -> DataFrame:
    """Return one row of ``words`` per block and shard.

    Each row includes the words' ``counts`` if ``counted``, otherwise their indices in the block
    (``places``). These arrays are much cheaper than one row per block and word.
    """
    value_column, element_type = ("counts", "bigint") if counted else ("places", "int")

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words = flat(row, "words").astype(np.int64)
            values = (
                flat(row, value_column)
                if counted
                else np.arange(len(words), dtype=np.int32)
            )
            shard_ids, sort_indices, offsets = partition_by_shard(words, num_shards)
            arrays = (
                to_list_array(column[sort_indices], offsets)
                for column in (words, values)
            )
            columns = [pa.repeat(row["block"][0], len(shard_ids)), shard_ids, *arrays]
            yield pa.record_batch(columns, ["block", "shard", "words", value_column])

    schema = f"block bigint, shard int, words array<bigint>, {value_column} array<{element_type}>"
    return blocks.select("block", "words", *["counts"] * counted).mapInArrow(
        split_by_shard, schema
    )


def partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty shard ids, the indices that sort ``keys`` by shard, and shard offsets."""
    shard_ids = (keys % num_shards).astype(np.min_scalar_type(num_shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[sort_indices])
    return shard_ids[sort_indices[offsets[:-1]]].astype(np.int32), sort_indices, offsets


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def flat(rows: ArrowRows, name: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return pc.list_flatten(rows[name]).to_numpy()


def array_offsets(rows: ArrowRows, name: str) -> np.ndarray:
    """Return the row offsets into an array column's flattened values."""
    return sizes_to_offsets(pc.list_value_length(rows[name]).to_numpy())


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build an array column by splitting ``values`` at ``offsets``, or as one row by default."""
    bounds = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class EncodedBlock:
    """In-memory view of an encoded block within a task.

    Attributes:
        words: The block's dictionary of word ids, indexed by ``tokens``.
        offsets: Document offsets into ``tokens``. Each document begins with ``START``.
    """

    def __init__(self, row: ArrowRows):
        self.words, self.tokens = (
            row[name][0].values.to_numpy() for name in ("words", "tokens")
        )
        # START is the first token, so it is also the first entry in the block's dictionary.
        self.offsets = np.append(np.flatnonzero(self.tokens == START), len(self.tokens))

    def ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct n-grams and the index of the n-gram ending at each token.

        N-grams are stored last word first. Contexts that would cross a document boundary are
        padded with ``START``.
        """
        ids, ranks = np.unique(self.words, return_inverse=True)
        columns = [ranks.astype(np.int32).take(self.tokens)]
        for _ in range(order - 1):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][self.offsets[:-1]] = START
        sort_indices, offsets = sort_into_runs(columns)
        unique_indices = sort_indices[offsets[:-1]]
        return [ids.take(column[unique_indices]) for column in columns], assign_run_ids(
            sort_indices, offsets
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document, excluding the ``START`` token."""
        bounds = self.offsets[:-1, None] + [0, 1]
        return np.add.reduceat(values, bounds.ravel())[1::2]


def sort_into_runs(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of ids and the offsets of each run of equal rows."""
    keys = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(unique_keys)
        keys *= radix
        keys += column
        key_range *= radix
    sort_indices = np.argsort(keys)
    return sort_indices, run_offsets(keys[sort_indices])


def assign_run_ids(sort_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each row's run id, given the output of ``sort_into_runs``."""
    run_ids = np.empty(len(sort_indices), np.int32)
    run_ids[sort_indices] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return run_ids


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group a partition's rows into blocks by ``training`` flag, buffering across input batches."""
    buffers = {True: [], False: []}
    for batch in batches:
        for is_training, buffer in buffers.items():
            buffer.append(batch.filter(pc.equal(batch["training"], is_training)))
            if sum(chunk["text"].nbytes for chunk in buffer) > block_bytes:
                blocks = list(split_batches([pa.concat_batches(buffer)], block_bytes))
                buffer[:] = blocks[-1:]
                yield from blocks[:-1]
    yield from split_batches(
        map(pa.concat_batches, filter(None, buffers.values())), block_bytes
    )


def _hash_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    token_hashes = []
    for chunk in split_batches([batch]):
        words = WordBatch(pc.ascii_lower(chunk["text"]))
        sentinels = np.tile(np.array([_START_HASH, _END_HASH], np.uint64), len(chunk))
        token_hashes.append(
            np.insert(words.hashes(), np.repeat(words.offsets, 2)[1:-1], sentinels)
        )
    encoded = pa.array(np.concatenate(token_hashes)).dictionary_encode()
    array_columns = {
        "doc_ids": batch["doc_id"],
        "words": encoded.dictionary.view(pa.int64()),
        "counts": pa.array(np.bincount(encoded.indices.to_numpy())),
        "tokens": encoded.indices,
    }
    return pa.record_batch(
        {"training": batch["training"][:1], "size": [len(encoded)]}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in array_columns.items()
        }
    )
