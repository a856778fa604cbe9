"""Line signatures for prefix filtering: similar lines must share one of their rarest words.

Under a global word ordering, two sets with a Jaccard similarity of t or more have a common word
among the first n - ceil(t n) + 1 of each. Any ordering gives exact results; sorting rare words
first produces the fewest candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import (
    WordBatch,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from ledgerloom.llm.corpus import DOCUMENT_KEY_TYPE

# Words are hashed into 2^22 counters, so the broadcast frequency table is 4 MB for any corpus.
COUNTER_BITS = 22
# Each task emits its counts as arrays, with one row per block of 2^12 counters.
_BLOCK_BITS = 12
# A word's sort key packs its line index in the batch, its log-scale frequency and part of its hash.
_LINE_BITS, _LEVEL_BITS, _HASH_BITS = 12, 8, 44
_LEVELS_PER_DOUBLING = 5


def compute_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Compute the log-scale word frequency of each hashed counter across all texts."""
    levels = np.zeros(2**COUNTER_BITS, np.uint8)
    level_expr = f"least({_LEVELS_PER_DOUBLING} * log2(sum(counts[i]) + 1), {2**_LEVEL_BITS - 1})"
    counter_levels = (
        texts.select("text")
        .mapInArrow(
            _count_words, "block int, counters array<int>, counts array<bigint>"
        )
        .repartition("block")
        .selectExpr("*", "posexplode(counters) AS (i, counter)")
        .groupBy("block", "counter")
        .agg(*aliased_columns(level=f"smallint({level_expr})"))
        .drop("block")
        .toArrow()
    )
    levels[counter_levels["counter"].to_numpy()] = counter_levels["level"].to_numpy()
    return levels


def compute_line_signatures(
    texts: DataFrame, levels: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Compute the location (``place``), 128-bit hash and signature of each line that has words.

    The signature holds what the filters need: the word set's ``size``, its ``prefix`` as 32-bit
    hashes, and a 128-bit ``bitmap``. Each word flips one bit, so the Hamming distance between two
    bitmaps is at most the size of the symmetric difference of their sets.
    """
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            map(_split_lines, split_batches(batches)), rows=2**_LINE_BITS
        ):
            yield _compute_batch_signatures(batch, broadcast_levels.value, threshold)

    schema = (
        f"document {DOCUMENT_KEY_TYPE}, line int, hash bigint, second_hash bigint, "
        "size bigint, bitmap struct<low bigint, high bigint>, prefix array<int>"
    )
    # The words must match those Spark extracts later, and its split replaces invalid UTF-8 bytes.
    return (
        texts.selectExpr("document", "make_valid_utf8(text) AS text")
        .mapInArrow(compute_signatures, schema)
        .selectExpr(
            "struct(document.doc_id IS NULL AS no_id, document, line) AS place", "*"
        )
        .drop("document", "line")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**COUNTER_BITS, np.int64)
    for batch in split_batches(batches):
        np.add.at(
            counts,
            _counter_indices(WordBatch(pc.ascii_lower(batch["text"])).hashes()),
            1,
        )
    nonzero_indices = np.flatnonzero(counts)
    counters = nonzero_indices.astype(np.int32)
    offsets = run_offsets(counters >> _BLOCK_BITS)
    yield pa.record_batch(
        {
            "block": counters[offsets[:-1]] >> _BLOCK_BITS,
            "counters": pa.ListArray.from_arrays(offsets, counters),
            "counts": pa.ListArray.from_arrays(offsets, counts[nonzero_indices]),
        }
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - COUNTER_BITS).view(np.int64)


def _split_lines(texts: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(texts["text"], "\n")
    parent_indices = lines.value_parent_indices().to_numpy()
    line_numbers = (
        np.arange(len(parent_indices)) - lines.offsets.to_numpy()[parent_indices]
    ).astype(np.int32)
    return pa.record_batch(
        {
            "document": texts["document"].take(parent_indices),
            "line": line_numbers,
            "text": lines.flatten(),
        }
    )


def _compute_batch_signatures(
    batch: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    words = WordBatch(pc.ascii_lower(batch["text"]))
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    line_indices = np.repeat(np.arange(len(batch), dtype=np.uint64), word_counts)
    keys = (
        line_indices << _LEVEL_BITS | levels[_counter_indices(hashes)]
    ) << _HASH_BITS
    keys = np.sort(keys | hashes & 2**_HASH_BITS - 1)
    keys = keys[run_offsets(keys)[:-1]]
    offsets = run_offsets(keys >> _LEVEL_BITS + _HASH_BITS)
    starts, sizes = offsets[:-1], np.diff(offsets)

    bits = np.uint64(1) << (keys >> 32 & 63)
    is_high = keys >> 38 & 1
    bitmap_halves = [
        np.bitwise_xor.reduceat(bits * mask, starts) for mask in (1 - is_high, is_high)
    ]
    prefix_sizes = sizes * (1 - threshold).numerator // threshold.denominator + 1
    prefixes = (
        keys[concat_ranges(starts, prefix_sizes)].astype(np.uint32).view(np.int32)
    )
    signatures = batch.filter(word_counts > 0)
    texts = signatures["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), np.int64)
    for name, column in {
        "hash": pa.array(digests[::2]),
        "second_hash": pa.array(digests[1::2]),
        "size": pa.array(sizes),
        "bitmap": pa.StructArray.from_arrays(
            [half.view(np.int64) for half in bitmap_halves], ["low", "high"]
        ),
        "prefix": pa.ListArray.from_arrays(sizes_to_offsets(prefix_sizes), prefixes),
    }.items():
        signatures = signatures.append_column(name, column)
    return signatures.drop_columns("text")
