"""Sequence packing: concatenate document tokens and split into fixed-length training sequences.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the partition totals then give every document an offset in one global token stream, which the
second pass splits at sequence boundaries. No tokens are shuffled.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import sizes_to_offsets, split_batches
from ledgerloom.llm.corpus import select_texts
from ledgerloom.llm.tokenization import TextEncoder
from ledgerloom.storage.scratch import materialize

SEQUENCE_LENGTH = 2048
# Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
ID_BYTES = 4
# Partition offsets (two integers each) are broadcast up to this many partitions, else shuffled.
MAX_BROADCAST_PARTITIONS = 2**22


def default_tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Pack documents into sequences, returning the boundaries and ``ids`` of each segment.

    A document consists of its tokens followed by ``eos_id``, ``doc_tokens`` in total. Each row is a
    segment of ``length`` tokens from ``start``, located at ``offset`` in sequence ``sequence_id``.
    Every sequence but the last is full. ``tokenizer_file`` is read on the driver and defaults to
    the byte-level BPE tokenizer in ``TOKENIZER_DIR``.

    Rows are packed in partition order, each as a separate document even if it is a duplicate or has
    no ``doc_id``. A null or empty text produces only ``eos_id``, a long text spans as many
    sequences as needed, and an empty table produces no segments. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    # Materialize so that both passes see the same partitions even if executors are lost.
    tokenized = materialize(_tokenize_documents(documents, tokenizer_json, eos_id))
    totals = tokenized.groupBy("part").agg(*aliased_columns(tokens="sum(doc_tokens)"))
    totals = totals.toArrow().sort_by("part")
    # One row per task of the first pass.
    partition_offsets = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "part": totals["part"],
                "base": sizes_to_offsets(totals["tokens"].to_numpy())[:-1],
            }
        )
    )
    if len(totals) <= MAX_BROADCAST_PARTITIONS:
        partition_offsets = F.broadcast(partition_offsets)
    first_sequence, last_sequence = (
        f"({position}) DIV {sequence_length}"
        for position in ("at", "at + doc_tokens - 1")
    )
    return (
        tokenized.join(partition_offsets, "part")
        .selectExpr("*", "base + tokens_before AS at")
        .selectExpr(
            "*", f"explode(sequence({first_sequence}, {last_sequence})) AS sequence_id"
        )
        .selectExpr("*", f"sequence_id * {sequence_length} - at AS window_start")
        .selectExpr(
            "doc_id",
            "greatest(window_start, 0) AS start",
            f"least(window_start + {sequence_length}, doc_tokens) - start AS length",
            "doc_tokens",
            "sequence_id",
            "start - window_start AS offset",
            f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine segments into one row per sequence, with ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    padded_size = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {ID_BYTES})"
    )
    boundary = "struct(offset, length, doc_id, start)"
    return (
        segments.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                n_tokens="sum(length)",
                pieces=f"sort_array(collect_list(struct({boundary} AS boundary, ids)))",
            )
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad(aggregate(pieces.ids, X'', (a, b) -> a || b), {padded_size}, X'{pad_hex}') AS ids",
            "pieces.boundary AS boundaries",
        )
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer_json: str, eos_id: int
) -> DataFrame:
    """Return each document's token ``ids``, partition id and token offset within the partition."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, tokens_before = None, 0
        for batch in filter(len, batches):
            encoder = encoder or TextEncoder(broadcast_tokenizer.value)
            chunks = list(split_batches([batch]))
            for chunk, (ids, offsets) in zip(
                chunks, encoder.encode([c["text"] for c in chunks])
            ):
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                offsets = offsets + np.arange(len(offsets))
                buffers = [None, pa.py_buffer(offsets * ID_BYTES), pa.py_buffer(ids)]
                id_bytes = pa.Array.from_buffers(pa.large_binary(), len(chunk), buffers)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "tokens_before": tokens_before + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": id_bytes.cast(pa.binary()),
                    }
                )
                tokens_before += len(ids)

    return (
        select_texts(documents)
        .mapInArrow(
            tokenize,
            "doc_id bigint, tokens_before bigint, doc_tokens bigint, ids binary",
        )
        .selectExpr("*", "spark_partition_id() AS part")
    )
