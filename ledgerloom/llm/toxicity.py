"""Toxicity scoring with multiple-instance learning: sentence scores from document-level labels.

A logistic model scores each sentence from its words and their stems. A document is toxic if any of
its sentences is, so its score is their noisy-OR, 1 - (1 - p1)(1 - p2)..., and training maximises
the likelihood of the document labels under that score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import (
    IS_WHITESPACE,
    WordBatch,
    mix64,
    run_offsets,
    sum_runs,
    split_batches,
)
from ledgerloom.llm.corpus import select_keyed_texts, select_texts

FEATURE_BITS = 22
# Prefix lengths in bytes, hashed alongside the full word so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)

_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_HARMLESS_BIAS = -8.0


@dataclass(frozen=True)
class SentenceModel:
    """Logistic model with 2^22 hashed feature weights (16 MB) and a bias in log-odds."""

    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 2**24,
    penalty: float = 0.5,
    steps: int = 80,
) -> SentenceModel:
    """Train on the full text of documents that ``labels`` marks as ``toxic`` 1 or 0.

    The model is fitted on a pseudo-random sample of at most ``max_documents`` labelled documents
    and ``max_bytes`` of text. ``penalty`` is the L1 regularisation strength. Weights are
    non-negative, so benign words cannot offset toxic ones.

    Null labels and ids are ignored, rows are deduplicated, and conflicting labels resolve to
    toxic. With no toxic examples, the model scores everything as non-toxic.
    """
    sample = _sample_training_data(documents, labels, max_documents, max_bytes)
    sentences = _Sentences(sample["text"].combine_chunks())
    return _fit(sentences, sample["toxic"].to_numpy() > 0, penalty, steps)


def score_toxicity(
    documents: DataFrame, model: SentenceModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1 and ``offending`` sentences.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, each with its
    ``score`` and code point offsets ``start`` (inclusive) and ``end`` (exclusive). Texts are not
    truncated and scores depend only on their words; a null text or one without words scores 0.
    Each input row produces one output row, regardless of its id.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences = _Sentences(batch["text"])
            hazards = sentences.hazards(
                broadcast_weights.value[sentences.features], bias
            )
            scores = -np.expm1(-hazards)
            toxic_indices = np.flatnonzero(scores >= sentence_threshold)
            spans = pa.StructArray.from_arrays(
                [*sentences.code_points(toxic_indices), scores[toxic_indices]],
                ["start", "end", "score"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": -np.expm1(-sum_runs(hazards, sentences.offsets)),
                    "offending": pa.ListArray.from_arrays(
                        toxic_indices.searchsorted(sentences.offsets), spans
                    ),
                }
            )

    span_schema = "struct<start bigint, end bigint, score double>"
    return select_texts(documents).mapInArrow(
        score_batches,
        f"doc_id bigint, score double, offending array<{span_schema}>",
    )


class _Sentences:
    """Sentence boundaries and hashed features for a batch of texts.

    A sentence ends at the end of a line, or at ``.``, ``!`` or ``?`` followed by whitespace.

    Attributes:
        features: Matrix of feature indices, with one column per distinct word.
        word_ids: Column indices of each sentence's distinct words, concatenated in sentence order.
        word_offsets: Offset of each sentence into ``word_ids``.
        offsets: Offset of each text into the sentences.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = WordBatch(pc.utf8_lower(texts), _IS_SEPARATOR)
        terminators = np.flatnonzero(
            np.logical_or.reduce([words.data == byte for byte in b".!?"])
        )
        boundaries = [
            [0],
            terminators[IS_WHITESPACE[words.data[terminators + 1]]],
            np.flatnonzero(words.data == ord("\n")),
        ]
        self._first_words = np.unique(
            words.starts.searchsorted(np.concatenate(boundaries))
        )
        self.offsets = self._first_words.searchsorted(words.offsets)

        encoded = pa.array(words.hashes()).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        word_counts = np.diff(self._first_words)
        packed_ids = np.sort(
            np.repeat(np.arange(len(word_counts)) << 32, word_counts) | vocab_ids
        )
        packed_ids = packed_ids[run_offsets(packed_ids)[:-1]]
        self.word_ids = packed_ids & 2**32 - 1
        self.word_offsets = run_offsets(packed_ids >> 32)

        prefixes = np.empty(len(encoded.dictionary), np.uint64)
        prefixes[vocab_ids] = words.heads()
        stem_hashes = [mix64(prefixes << 64 - 8 * size | size) for size in STEM_BYTES]
        hashes = np.array([encoded.dictionary.to_numpy(), *stem_hashes])
        self.features = (hashes >> 64 - FEATURE_BITS).astype(np.intp)

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each sentence's hazard, -log(1 - p), which is additive under noisy-OR.

        ``weights`` holds one weight per entry of ``features``.
        """
        word_weights = weights.sum(axis=0, dtype=float)[self.word_ids]
        return np.logaddexp(0, bias + sum_runs(word_weights, self.word_offsets))

    def code_points(self, sentence_indices: np.ndarray) -> np.ndarray:
        """Return the start and end code point offsets of the given sentences within their texts."""
        words = self._words
        positions = np.array(
            [
                words.text_starts[
                    self.offsets.searchsorted(sentence_indices, "right") - 1
                ],
                words.starts[self._first_words[sentence_indices]],
                words.ends[self._first_words[sentence_indices + 1] - 1],
            ]
        )
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
        positions -= continuation_bytes.searchsorted(positions)
        return positions[1:] - positions[0]


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a training sample with ``text`` and ``toxic`` columns.

    Text sizes are collected first so that the sample stays within ``max_bytes``.
    """
    texts = select_keyed_texts(documents)
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(int(toxic))"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    candidates = (
        texts.selectExpr(
            "document", "document.doc_id", "bigint(octet_length(text)) AS size"
        )
        .filter(f"size <= {max_bytes}")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "document")
        .limit(max_documents)
        .toArrow()
    )
    num_selected = int((np.cumsum(candidates["size"].to_numpy()) <= max_bytes).sum())
    selected_df = documents.sparkSession.createDataFrame(
        candidates.slice(0, num_selected)
    )
    sample = texts.join(F.broadcast(selected_df), "document").select(
        "doc_id", "text", "toxic"
    )
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )


def _fit(
    sentences: _Sentences, is_toxic: np.ndarray, penalty: float, steps: int
) -> SentenceModel:
    """Minimise the L1-penalised negative log-likelihood with Adam, keeping weights non-negative."""
    feature_ids, features = np.unique(sentences.features, return_inverse=True)
    features = features.reshape(sentences.features.shape)
    sentence_counts = np.diff(sentences.offsets)
    word_counts = np.diff(sentences.word_offsets)

    def sum_by_feature(sentence_values: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(
            sentences.word_ids, np.repeat(sentence_values, word_counts)
        )
        return np.bincount(features.ravel(), np.tile(word_totals, len(features)))

    # The bias is the last parameter. Features of common words get lower learning rates because
    # they affect most sentences.
    params = np.append(np.zeros(len(feature_ids)), _HARMLESS_BIAS)
    learning_rates = np.append(
        (1 + sum_by_feature(np.repeat(~is_toxic, sentence_counts))) ** -0.35, 0.1
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        hazards = sentences.hazards(params[features], params[-1])
        doc_hazards = np.clip(sum_runs(hazards, sentences.offsets), 1e-12, 100)
        doc_grad = np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)
        sentence_grad = np.repeat(doc_grad, sentence_counts) * -np.expm1(-hazards)
        gradient = np.append(
            sum_by_feature(sentence_grad) + penalty, sentence_grad.sum()
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        # An epsilon of 1 damps updates to features that occur in few documents.
        params -= (
            learning_rates
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[feature_ids] = params[:-1]
    return SentenceModel(weights, float(params[-1]))
