"""N-gram counting and backoff weight estimation.

Given a context h, a seen word w has probability kept(hw) / count(h), where kept is the discounted
count and freed is the amount discounted. The remaining mass goes to the unseen words, in proportion
to their probability given h', which is h without its first word. The distribution sums to exactly 1
if that probability is multiplied by

    weight(h) = (sum of freed(hw) / count(h)) / (1 - sum of kept(h'w) / count(h')),

with both sums over the words seen after h. N-grams are stored last word first, so h'w is an n-gram
without its last field and h is the n-gram without its first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import run_offsets, sum_runs
from ledgerloom.llm.language_model.blocks import (
    START,
    WordFrequencies,
    array_offsets,
    to_list_array,
    iter_rows,
    flat,
    assign_run_ids,
    sort_into_runs,
)
from ledgerloom.llm.language_model.discounts import (
    HISTOGRAM_SIZE,
    DISCOUNT_SCALE,
    Discounts,
    count_histogram,
)
from ledgerloom.llm.language_model.tables import (
    NgramShard,
    ShardLayout,
    pack_columns,
    word_columns,
    unpack_word_ids,
)


@dataclass(frozen=True)
class ModelParameters:
    """Small set of model parameters needed by every task. ``discounts`` has one entry per order."""

    train_tokens: int
    vocabulary_size: int
    discounts: dict[int, Discounts]
    frequencies: WordFrequencies


def count_ngrams(
    blocks: DataFrame, layout: ShardLayout, num_partitions: int
) -> DataFrame:
    """Count the n-grams in ``blocks``, returning two kinds of rows per shard.

    The row with a null ``block`` holds the shard's highest-order n-grams, their ``count``, and
    count histograms for orders 2 and up in ``census``. Each per-block row holds the suffix counts
    (``ending_counts``) of that block's n-grams in input order, so they never need a lookup.
    """
    count_type = np.int32 if layout.count_type == "int" else np.int64

    def count_shard(rows: pa.Table) -> pa.Table:
        words = unpack_word_ids(rows, layout.order)
        sort_indices, offsets = sort_into_runs(words)
        first_indices = sort_indices[offsets[:-1]]
        run_ids = assign_run_ids(sort_indices, offsets)
        words = [column[first_indices] for column in words]
        counts = sum_runs(flat(rows, "count")[sort_indices].astype(count_type), offsets)

        histograms = np.zeros((layout.order - 1, HISTOGRAM_SIZE), np.int64)
        suffix_counts = []
        # The n-gram of start tokens is counted only as a context.
        start = int(words[0][0] == START)
        for order in range(2, layout.order + 1):
            offsets = run_offsets(*words[:order])
            totals = sum_runs(counts, offsets)
            histograms[order - 2] = count_histogram(totals[start:])
            suffix_counts.append(np.repeat(totals, np.diff(offsets)).take(run_ids))

        columns = pack_columns(word_columns(layout.order), words) | {"count": counts}
        columns["census"] = histograms.ravel()
        shard_row = {"shard": rows["shard"][:1]} | {
            name: to_list_array(values) for name, values in columns.items()
        }
        block_rows = rows.select(["shard", "block"])
        block_offsets = array_offsets(rows, "count")
        for name, column in pack_columns(layout.ending_counts, suffix_counts).items():
            block_rows = block_rows.append_column(
                name, to_list_array(column, block_offsets)
            )
        # Sort by block so that readers filtering on it can skip row groups.
        tables = [pa.table(shard_row), block_rows.sort_by("block")]
        return pa.concat_tables(tables, promote_options="default")

    schema = layout.schema(
        layout.order,
        f"count array<{layout.count_type}>, census array<bigint>, block bigint",
        *map(" ".join, layout.ending_types.items()),
    )
    rows = layout.of_blocks(blocks, counted=True)
    return (
        rows.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(count_shard, schema)
    )


def estimate_parameters(
    counts: DataFrame, order: int, frequencies: WordFrequencies, train_tokens: int
) -> ModelParameters:
    histograms = np.zeros((order, HISTOGRAM_SIZE), np.int64)
    histograms[0] = count_histogram(frequencies.counts, frequencies.words)
    bins = counts.selectExpr("posexplode(census) AS (cell, ngrams)")
    for bin_index, num_ngrams in bins.groupBy("cell").sum("ngrams").collect():
        histograms.flat[HISTOGRAM_SIZE + bin_index] = num_ngrams
    discounts = dict(
        enumerate(map(Discounts.good_turing, histograms.tolist()), start=1)
    )
    return ModelParameters(train_tokens, discounts[1].ngrams, discounts, frequencies)


def compute_backoff_weights(
    counts: DataFrame, layout: ShardLayout, params: ModelParameters
) -> DataFrame:
    """Compute the log10 backoff weights of all orders in one pass, returning one row per shard.

    ``weight1`` holds the weights of ``words``, the shard's unigrams that occur as a context.
    ``weight2`` and up hold the weights of the shard's n-grams of that order.
    """
    max_context_order = layout.order - 1

    def compute_partial_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            shard = NgramShard(row, layout.order)
            for order in range(1, layout.order):
                contexts, (freed, covered) = _sum_context_masses(shard, order, params)
                contexts += [np.zeros_like(contexts[0])] * (max_context_order - order)
                rows = layout.rows(contexts, freed=freed, covered=covered)
                yield rows.append_column("length", pa.repeat(order, len(rows)))

    def compute_shard_weights(
        key: tuple[pa.Scalar, ...], row: pa.Table, masses: pa.Table
    ) -> pa.Table:
        shard = NgramShard(row, max(max_context_order, 2))
        columns = {}
        for order in range(1, layout.order):
            rows = masses.filter(pc.equal(masses["length"], order))
            contexts = unpack_word_ids(rows, max_context_order)[:order]
            partial_sums = flat(rows, "freed"), flat(rows, "covered")
            if order == 1:
                (columns["words"],), sums = _sum_by_ngram(contexts, *partial_sums)
                totals = params.frequencies.of(columns["words"])
                suffix_totals = params.train_tokens
            else:
                words, totals = shard.ngrams(order)
                suffix_totals = _suffix_counts(words, totals, params)
                *_, indices = shard.find(contexts)
                sums = np.zeros((2, len(totals)), np.int64)
                for total, partial_sum in zip(sums, partial_sums):
                    np.add.at(total, indices, partial_sum)
            columns[f"weight{order}"] = _log_weights(*sums, totals, suffix_totals)
        arrays = {name: to_list_array(column) for name, column in columns.items()}
        return pa.table({"shard": pa.repeat(key[0], 1)} | arrays)

    schema = layout.schema(
        max_context_order, "freed array<bigint>, covered array<bigint>, length bigint"
    )
    masses = counts.select(*layout.word_types(layout.order), "count").mapInArrow(
        compute_partial_masses, schema
    )
    weight_fields = ", ".join(
        f"weight{order} array<float>" for order in range(1, layout.order)
    )
    return (
        counts.select("shard", *layout.word_types(max(max_context_order, 2)), "count")
        .groupBy("shard")
        .cogroup(masses.groupBy("shard"))
        .applyInArrow(
            compute_shard_weights,
            f"shard int, words array<{layout.word_type}>, {weight_fields}",
        )
    )


def _log_weights(
    freed: np.ndarray,
    covered: np.ndarray,
    totals: np.ndarray,
    suffix_totals: np.ndarray | int,
) -> np.ndarray:
    """Compute log10 of weight(h) from its two sums, count(h) and count(h')."""
    scaled_totals = np.int64(DISCOUNT_SCALE) * totals
    scaled_suffix_totals = np.int64(DISCOUNT_SCALE) * suffix_totals
    weights = (
        freed
        / scaled_totals
        * (scaled_suffix_totals / (scaled_suffix_totals - covered))
    )
    # An n-gram that only occurs at the end of a text is never a context.
    weights[freed == 0] = 1
    return np.log10(weights).astype(np.float32)


def _sum_context_masses(
    shard: NgramShard, order: int, params: ModelParameters
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the contexts h of one order, with this shard's sums of freed(hw) and kept(h'w)."""
    words, counts = shard.ngrams(order + 1)
    start = np.searchsorted(words[0], START, "right")
    words, counts = [column[start:] for column in words], counts[start:]
    freed = params.discounts[order + 1].freed(counts)
    covered = params.discounts[order].kept(_suffix_counts(words, counts, params))
    return _sum_by_ngram(words[1:], freed, covered)


def _suffix_counts(
    words: list[np.ndarray], counts: np.ndarray, params: ModelParameters
) -> np.ndarray:
    """Return the count of the suffix h'w for each of a shard's n-grams hw of one order."""
    if len(words) == 2:
        return params.frequencies.of(words[0])
    offsets = run_offsets(*words[:-1])
    return np.repeat(sum_runs(counts, offsets), np.diff(offsets))


def _sum_by_ngram(
    words: list[np.ndarray], *values: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Group by n-gram, returning the sorted distinct n-grams and the sums of their values."""
    sort_indices, offsets = sort_into_runs(words)
    first_indices = sort_indices[offsets[:-1]]
    sums = [
        np.add.reduceat(column[sort_indices], offsets[:-1], dtype=np.int64)
        for column in values
    ]
    return [column[first_indices] for column in words], sums
