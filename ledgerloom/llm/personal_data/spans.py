"""PII span detection: collect votes in one text scan, then fit and apply models on the results."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import sizes_to_offsets, split_batches
from ledgerloom.llm.corpus import select_texts
from ledgerloom.llm.personal_data.labelers import KINDS, LABELERS, candidates
from ledgerloom.llm.personal_data.learning import (
    estimate_accuracies,
    fit_classifier,
    compute_soft_labels,
)
from ledgerloom.storage.scratch import materialize

_SPAN_SCHEMA = "kind string, start bigint, end bigint, is_certain boolean"
_VOTES_SCHEMA = "votes array<int>, features array<string>"
_SPAN_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "is_certain": "bool",
}
_VOTE_FIELDS = {"votes": pa.list_(pa.int32()), "features": pa.list_(pa.string())}


def find_personal_data(documents: DataFrame, max_examples: int = 50_000) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    Each span has a ``kind`` and code point offsets ``start`` (inclusive) and ``end`` (exclusive).
    ``is_certain`` marks valid email addresses, IPv4 addresses, card numbers and international phone
    numbers in standard format. These are always reported; the classifier decides on the remaining
    candidates. Spans are sorted by start offset, then in ``KINDS`` order, and may overlap.

    Labeler accuracies are estimated from all votes in the corpus. The classifier is trained on a
    sample of at most ``max_examples`` spans, stratified evenly by PII type and vote pattern.

    Null or empty texts have no spans. Each input row produces one output row regardless of its id,
    and other columns are ignored.
    """
    candidates_df = materialize(
        select_texts(documents).mapInArrow(
            _collect_votes,
            f"doc_id bigint, spans array<struct<{_SPAN_SCHEMA}, {_VOTES_SCHEMA}>>",
        )
    )
    weights = _train_classifier(
        candidates_df.selectExpr("doc_id", "inline(spans)"), max_examples
    )
    return candidates_df.mapInArrow(
        partial(_classify, weights),
        f"doc_id bigint, spans array<struct<{_SPAN_SCHEMA}>>",
    )


def _collect_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prefilter = "|".join(pii_type.hint for pii_type in KINDS.values())
    for batch in split_batches(batches, 2**22):
        lines_by_doc = pc.split_pattern(batch["text"], "\n")
        lines = lines_by_doc.flatten()
        doc_indices = lines_by_doc.value_parent_indices().to_numpy()
        starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        starts = starts[:-1] - starts[lines_by_doc.offsets.to_numpy()[doc_indices]]
        matches = _filter_matching_lines(
            pa.table({"owner": doc_indices, "start": starts, "line": lines}), prefilter
        )
        spans = [[] for _ in range(len(batch))]
        for name, pii_type in KINDS.items():
            for doc_index, start, line in zip(
                *_filter_matching_lines(matches, pii_type.hint).to_pydict().values()
            ):
                spans[doc_index] += (
                    span | {"start": start + span["start"], "end": start + span["end"]}
                    for span in candidates(name, line)
                )
        sorted_spans = [
            sorted(doc_spans, key=lambda span: span["start"]) for doc_spans in spans
        ]
        yield _build_span_batch(batch, sorted_spans, _SPAN_FIELDS | _VOTE_FIELDS)


def _filter_matching_lines(lines: pa.Table, pattern: str) -> pa.Table:
    return lines.filter(pc.match_substring_regex(lines["line"], pattern))


def _train_classifier(spans: DataFrame, max_examples: int) -> dict[str, float]:
    spans = spans.filter("exists(votes, vote -> vote != 0)")
    # Safe to collect: three labelers produce at most 27 vote patterns per PII type.
    patterns = spans.groupBy("kind", "votes").count().toArrow()
    accuracies = estimate_accuracies(
        _vote_matrix(patterns), patterns["count"].to_numpy()
    )
    examples_per_pattern = max(1, max_examples // max(1, len(patterns)))
    examples = (
        spans.join(
            F.broadcast(spans.sparkSession.createDataFrame(patterns)), ["kind", "votes"]
        )
        .selectExpr(
            "pmod(xxhash64(doc_id, start, features), count) AS draw",
            "features",
            "votes",
        )
        .filter(f"draw < {examples_per_pattern}")
        .orderBy("draw", "features")
        .limit(max_examples)
        .toArrow()
    )
    labels = compute_soft_labels(_vote_matrix(examples), accuracies)
    return fit_classifier(examples["features"].to_pylist(), labels)


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELERS))


def _classify(
    weights: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_pii(span: dict) -> bool:
        return (
            span["is_certain"]
            or sum(weights.get(name, 0) for name in span["features"]) > 0
        )

    for batch in batches:
        spans = [
            list(filter(is_pii, doc_spans)) for doc_spans in batch["spans"].to_pylist()
        ]
        yield _build_span_batch(batch, spans, _SPAN_FIELDS)


def _build_span_batch(
    batch: pa.RecordBatch, spans: list[list[dict]], fields: dict
) -> pa.RecordBatch:
    column = pa.array(spans, pa.list_(pa.struct(fields)))
    return pa.record_batch({"doc_id": batch["doc_id"], "spans": column})
