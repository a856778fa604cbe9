"""Train a Katz backoff model and score documents token by token."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.language_model.blocks import (
    LARGE_ROW_WRITE_OPTIONS,
    START,
    EncodedBlock,
    Vocabulary,
    array_offsets,
    to_list_array,
    choose_block_bytes,
    iter_rows,
    flat,
    build_hashed_blocks,
    choose_shard_count,
    lookup_word_values,
)
from ledgerloom.llm.language_model.discounts import DISCOUNT_SCALE
from ledgerloom.llm.language_model.tables import (
    NgramShard,
    ShardLayout,
    pack_columns,
    unpack_columns,
    word_columns,
    unpack_word_ids,
)
from ledgerloom.llm.language_model.training import (
    ModelParameters,
    compute_backoff_weights,
    estimate_parameters,
    count_ngrams,
)
from ledgerloom.sources.tables import create_literal_df
from ledgerloom.storage.scratch import Workspace, materialize

# Pseudocount for additive smoothing of the baseline unigram score.
SMOOTHING_COUNT = 0.1

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)

_MAX_BUCKETS = 2**16
# Score large inputs in multiple passes so that only one pass's shuffle files are on disk at a time.
_MAX_PASSES, _MIN_PASS_BLOCKS = 3, 8


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. Scoring returns one row per input row, with these columns:

    - ``doc_id``: The document id.
    - ``n_tokens``: Number of words, plus one end token.
    - ``n_known``: Number of those tokens that are in the training vocabulary.
    - ``score``: Log10 probability of the whole document.
    - ``unigram_score``: Baseline log10 probability from unigram counts with additive smoothing.

    ``ngrams`` holds one row of counts and backoff weights per shard. It is bucketed, so scoring
    shuffles the documents' n-grams but not the model. Training documents skip this lookup
    entirely: ``block_counts`` stores their n-gram counts from training.
    """

    estimates: ModelParameters
    vocabulary: Vocabulary
    shards: ShardLayout
    ngrams: DataFrame
    block_counts: DataFrame
    word_weights: DataFrame
    corpus: DataFrame
    block_bytes: int

    @property
    def tables(self) -> dict[int, DataFrame]:
        """Tables keyed by order, with each n-gram's ``count`` and log backoff ``weight``."""
        tables = {
            n: _ngram_rows(self.ngrams, self.shards, n)
            for n in self.estimates.discounts
        }
        unigram_counts = (
            tables[1].groupBy("w0").agg(*aliased_columns(count="sum(count)"))
        )
        return tables | {
            1: unigram_counts.join(self.word_weights, "w0", "left").fillna(0, "weight")
        }

    def score_corpus(self) -> DataFrame:
        """Score the model's entire input corpus, including held-out documents."""
        return self._score_blocks(self.corpus)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents."""
        with Workspace(documents.sparkSession) as workspace:
            blocks = workspace.table(
                build_hashed_blocks(documents, "false", self.block_bytes),
                **LARGE_ROW_WRITE_OPTIONS,
            )
            blocks = self.vocabulary.encode(blocks, self.block_bytes, workspace)
            return self._score_blocks(
                workspace.table(blocks, **LARGE_ROW_WRITE_OPTIONS)
            )

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        spark, scores = blocks.sparkSession, []
        train_blocks = blocks.filter("training")
        held_out_blocks = blocks.filter("NOT training")
        with Workspace(spark) as workspace:
            for predicate, _ in self._passes(train_blocks):
                ngram_stats = self.block_counts.filter(predicate)
                scores.append(
                    workspace.table(
                        self._scores(train_blocks.filter(predicate), ngram_stats)
                    )
                )
            if passes := self._passes(held_out_blocks):
                weights = self._block_weights(
                    held_out_blocks, sum(num_tokens for _, num_tokens in passes)
                )
                weighted_blocks = held_out_blocks.join(
                    workspace.table(weights, **LARGE_ROW_WRITE_OPTIONS).hint("merge"),
                    "block",
                )
                for predicate, num_tokens in passes:
                    ngram_stats = self._looked_up(
                        held_out_blocks.filter(predicate), num_tokens
                    )
                    scores.append(
                        workspace.table(
                            self._scores(weighted_blocks.filter(predicate), ngram_stats)
                        )
                    )
            return materialize(
                reduce(
                    DataFrame.union,
                    scores or [create_literal_df(spark, _SCORES_SCHEMA)],
                )
            )

    def _passes(self, blocks: DataFrame) -> list[tuple[str, int]]:
        """Return the block filter predicate and approximate token count for each scoring pass."""
        num_blocks, num_tokens = blocks.selectExpr("count(*)", "sum(size)").first()
        if not num_blocks:
            return []
        num_passes = math.ceil(
            _MAX_PASSES * num_tokens / max(num_tokens, self.estimates.train_tokens)
        )
        if num_passes == 1 or num_blocks < num_passes * _MIN_PASS_BLOCKS:
            return [("true", num_tokens)]
        quantiles = ", ".join(str(n / num_passes) for n in range(1, num_passes))
        split_points = blocks.selectExpr(
            f"percentile_approx(block, array({quantiles}))"
        ).first()[0]
        bounds = pairwise([-1, *split_points, 2**63 - 1])
        return [
            (f"block > {lower} AND block <= {upper}", num_tokens // num_passes)
            for lower, upper in bounds
        ]

    def _block_weights(self, blocks: DataFrame, num_tokens: int) -> DataFrame:
        """Look up the unigram backoff ``weights`` for each block's words."""
        weight_lookup = self.word_weights.selectExpr("w0 AS word", "weight AS value")
        num_shards = choose_shard_count(
            num_tokens + self.vocabulary.size, self.block_bytes
        )
        return lookup_word_values(blocks, weight_lookup, 0, num_shards).toDF(
            "block", "weights"
        )

    def _looked_up(self, blocks: DataFrame, num_tokens: int) -> DataFrame:
        """Look up the blocks' n-grams, replicating shards if the input is far larger than the model."""
        layout = self.shards
        num_replicas = choose_shard_count(num_tokens, self.block_bytes) // layout.count
        model_shards = self.ngrams
        requests = layout.of_blocks(blocks, counted=False)
        group_keys = ["shard"]
        if num_replicas > 1:
            model_shards = model_shards.selectExpr(
                "*", f"explode(sequence(0L, {num_replicas - 1}L)) AS copy"
            )
            requests = requests.selectExpr(
                "*", f"pmod(xxhash64(block), {num_replicas}) AS copy"
            )
            group_keys.append("copy")
        schema_fields = [
            "block bigint, shard int",
            *map(" ".join, layout.ending_types.items()),
            *(f"weight{n} array<float>" for n in range(2, layout.order)),
        ]
        return (
            model_shards.groupBy(*group_keys)
            .cogroup(requests.groupBy(*group_keys))
            .applyInArrow(
                lambda shard_row, request_rows: _lookup_ngrams(
                    layout, shard_row, request_rows
                ),
                ", ".join(schema_fields),
            )
        )

    def _scores(self, blocks: DataFrame, ngram_stats: DataFrame) -> DataFrame:
        params, layout = self.estimates, self.shards
        return (
            blocks.groupBy("block")
            .cogroup(ngram_stats.groupBy("block"))
            .applyInArrow(
                lambda block_row, stats: _score_documents(
                    params, layout, block_row, stats
                ),
                _SCORES_SCHEMA,
            )
        )


@contextmanager
def katz_model(
    documents: DataFrame,
    training: str = "true",
    order: int = 3,
    block_bytes: int | None = None,
) -> Iterator[KatzModel]:
    """Train a model on all n-grams up to ``order`` in documents matching the ``training`` predicate.

    The model's tables are dropped when the ``with`` block exits; scores remain readable. Tokens are
    a document's ASCII-lowercased words plus an end token. No pruning or sampling is applied. Each
    task processes ``block_bytes`` of text at a time. This does not affect the model, and by default
    scales from 8 to 128 MB with corpus size. Blocks never span input partitions.

    Null or empty text yields only the end token. Duplicate rows are each counted, rows where
    ``training`` is null are scored but not trained on, and ids and other columns do not affect the
    model. All out-of-vocabulary words map to one unknown token, which receives the probability mass
    discounted from the unigrams, or all of the mass if the training set is empty.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = documents.sparkSession
    if block_bytes is None:
        corpus_bytes = documents.selectExpr("sum(octet_length(text))").first()[0]
        block_bytes = choose_block_bytes(corpus_bytes or 0)
    with Workspace(spark) as workspace:
        with Workspace(spark) as staging:
            hashed_blocks = build_hashed_blocks(documents, training, block_bytes)
            hashed_blocks = staging.table(hashed_blocks, **LARGE_ROW_WRITE_OPTIONS)
            train_blocks = hashed_blocks.filter("training")
            totals = train_blocks.selectExpr(
                "sum(size - size(doc_ids))", "sum(size(doc_ids))"
            ).first()
            train_tokens, train_documents = (total or 0 for total in totals)
            num_shards = choose_shard_count(train_tokens, block_bytes)
            vocabulary = Vocabulary.of(
                train_blocks, train_documents, num_shards, staging
            )
            corpus = workspace.table(
                vocabulary.encode(hashed_blocks, block_bytes, staging),
                **LARGE_ROW_WRITE_OPTIONS,
            )
        layout = ShardLayout(
            num_shards, order, vocabulary.id_type, vocabulary.count_type
        )
        num_buckets = min(layout.count, _MAX_BUCKETS)
        counts = count_ngrams(corpus.filter("training"), layout, num_buckets)
        counts = workspace.bucketed_table(
            counts, num_buckets, "shard", **LARGE_ROW_WRITE_OPTIONS
        )
        suffix_columns = list(layout.ending_types)
        block_counts = counts.filter("block IS NOT NULL").select(
            "block", "shard", *suffix_columns
        )
        counts = counts.filter("block IS NULL").drop("block", *suffix_columns)
        params = estimate_parameters(
            counts, order, vocabulary.frequencies, train_tokens
        )
        ngrams = counts.drop("census")
        if order > 1:
            weights = compute_backoff_weights(counts, layout, params)
            weights = workspace.bucketed_table(
                weights, num_buckets, "shard", **LARGE_ROW_WRITE_OPTIONS
            )
            ngrams = ngrams.join(
                weights.drop("words", "weight1").hint("merge"), "shard"
            )
            word_weights = weights.selectExpr(
                "inline(arrays_zip(words, weight1)) AS (w0, weight)"
            )
        else:
            word_weights = create_literal_df(
                spark, f"w0 {layout.word_type}, weight float"
            )
        yield KatzModel(
            params,
            vocabulary,
            layout,
            ngrams,
            block_counts,
            word_weights,
            corpus,
            block_bytes,
        )


def _ngram_rows(ngrams: DataFrame, layout: ShardLayout, order: int) -> DataFrame:
    """Explode each shard into one row per n-gram of the given order."""
    column_names = [*word_columns(order), "count"]
    weight_column = f"weight{order}"

    def explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words, counts = NgramShard(row, layout.order).ngrams(order)
            has_weights = weight_column in row.column_names
            weights = (
                flat(row, weight_column)
                if has_weights
                else np.zeros(len(counts), np.float32)
            )
            yield pa.record_batch(
                [*np.int64([*words, counts]), weights], [*column_names, "weight"]
            )

    return ngrams.mapInArrow(
        explode_shards,
        ", ".join([*(f"{name} bigint" for name in column_names), "weight float"]),
    )


def _lookup_ngrams(
    layout: ShardLayout, shard_row: pa.Table, asked: pa.Table
) -> pa.Table:
    """Look up counts and log backoff weights for each block's n-gram suffixes; zero if unseen."""
    if not len(asked):
        return pa.table({})
    shard = NgramShard(shard_row, layout.order)
    counts = []
    weights = {}
    for n, indices in enumerate(
        shard.find(unpack_word_ids(asked, layout.order)), start=2
    ):
        counts.append(np.pad(shard.runs(n)[1], (0, 1))[indices])
        if n < layout.order:
            weights[f"weight{n}"] = np.pad(flat(shard_row, f"weight{n}"), (0, 1))[
                indices
            ]
    ngram_stats = asked.select(["block", "shard"])
    offsets = array_offsets(asked, next(iter(layout.word_types(layout.order))))
    for name, column in (pack_columns(layout.ending_counts, counts) | weights).items():
        ngram_stats = ngram_stats.append_column(name, to_list_array(column, offsets))
    return ngram_stats


def _score_documents(
    params: ModelParameters,
    layout: ShardLayout,
    block_row: pa.Table,
    ngram_stats: pa.Table,
) -> pa.Table:
    block = EncodedBlock(block_row)
    order = layout.order
    indices, ngram_stats = _ngram_indices(layout, block), ngram_stats.sort_by("shard")
    word_counts = params.frequencies.of(block.words)
    counts = {1: word_counts.take(block.tokens)}
    counts |= {
        n: column[indices]
        for n, column in enumerate(
            unpack_columns(ngram_stats, layout.ending_counts), start=2
        )
    }
    if block_row["training"][0].as_py():
        # Every n-gram in a training document has been observed, so no backoff is needed.
        context_counts = (
            np.roll(counts[order - 1], 1) if order > 1 else params.train_tokens
        )
        log_probs = params.discounts[order].log_share(counts[order], context_counts)
    else:
        weights = {1: flat(block_row, "weights").take(block.tokens)}
        weights |= {
            n: flat(ngram_stats, f"weight{n}")[indices] for n in range(2, order)
        }
        log_probs = np.zeros(len(indices))
        positions = np.flatnonzero(block.tokens != START)
        log_probs[positions] = _log_probabilities(
            params, counts, weights, order, positions
        )

    smoothed_total = params.train_tokens + SMOOTHING_COUNT * (
        params.vocabulary_size + 1
    )
    unigram_log_probs = np.log10((word_counts + SMOOTHING_COUNT) / smoothed_total)
    scores = {
        "doc_id": block_row["doc_ids"][0].values,
        "n_tokens": np.diff(block.offsets) - 1,
        "n_known": block.sums(np.sign(counts[1])),
        "unigram_score": block.sums(unigram_log_probs.take(block.tokens)),
        "score": block.sums(log_probs),
    }
    return pa.table(scores)


def _ngram_indices(layout: ShardLayout, block: EncodedBlock) -> np.ndarray:
    """Return the index of the n-gram ending at each token, with the block's n-grams in shard order."""
    ngrams, indices = block.ngrams(layout.order)
    _, shard_order, _ = layout.arrange(ngrams)
    inverse_permutation = np.empty_like(shard_order)
    inverse_permutation[shard_order] = np.arange(len(shard_order))
    return inverse_permutation.take(indices)


def _log_probabilities(
    params: ModelParameters,
    counts: dict[int, np.ndarray],
    weights: dict[int, np.ndarray],
    order: int,
    positions: np.ndarray,
) -> np.ndarray:
    """Compute log10 probabilities for the tokens at ``positions`` using recursive Katz backoff.

    Each token's context ends at the previous position.
    """
    discounts = params.discounts[order]
    is_seen = counts[order][positions] > 0
    seen_positions = positions[is_seen]
    unseen_positions = positions[~is_seen]
    if order > 1:
        context_counts = counts[order - 1][seen_positions - 1]
        lower_order_log_probs = _log_probabilities(
            params, counts, weights, order - 1, unseen_positions
        )
        backoff_log_probs = (
            weights[order - 1][unseen_positions - 1] + lower_order_log_probs
        )
    else:
        context_counts = params.train_tokens
        backoff_log_probs = (
            math.log10(discounts.total / (DISCOUNT_SCALE * context_counts))
            if context_counts
            else 0.0
        )
    log_probs = np.empty(len(positions))
    log_probs[is_seen] = discounts.log_share(
        counts[order][seen_positions], context_counts
    )
    log_probs[~is_seen] = backoff_log_probs
    return log_probs
