"""Near-duplicate document detection using SimHash fingerprints and pivot-based pruning.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to
any third differ by at most r. Each fingerprint's distances to fixed pivots are precomputed. A pair
is pruned if any of these differ by more than r, and only the remaining pairs are compared exactly.

Comparisons are limited to fingerprints that match on some blocks of bits, as any pair within
distance r must. This blocking distributes the search across the cluster without missing any pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import run_offsets, split_batches
from ledgerloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_find_roots,
    build_star_edges,
)
from ledgerloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    unnest_rows,
    nest_rows,
)
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import shuffle_tasks
from ledgerloom.storage.scratch import Workspace, materialize

BITS = 64
HASH_SEED = 42
# The first rows of a Hadamard matrix. Any two differ in half their bits, so none is redundant.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(32)
    ],
    np.uint64,
)
# Fingerprints per chunk. A task searches at most two chunks at a time; larger cells are split.
CHUNK_SIZE = 4096

_SHINGLES_PER_BATCH = 2**16


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    part_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its group's ``first`` document key.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    A group's first document has the smallest ``doc_id``, with nulls last and ties broken by text
    hash. Null or blank texts have fingerprint zero and are matched like any other. Long texts are
    not truncated, duplicate rows each produce an output row, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS // 4:
        raise ValueError(
            f"shingle_words must be positive and max_distance below {BITS // 4}"
        )
    with Workspace(documents.sparkSession) as workspace:
        fingerprints = workspace.table(
            select_keyed_texts(documents).mapInArrow(
                partial(_compute_fingerprints, shingle_words),
                f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint",
            )
        )
        distinct = workspace.table(fingerprints.select("fingerprint").distinct())
        roots = connected_components(
            link_similar_fingerprints(distinct, max_distance, part_size), workspace
        )
        members = materialize(
            lookup(
                fingerprints, roots, [("fingerprint", "node")], root="root"
            ).selectExpr(
                "document", "fingerprint", "coalesce(root, fingerprint) AS root"
            )
        )
    first_doc_expr = "min(struct(document.doc_id IS NULL, document)).document"
    first_docs = members.groupBy("root").agg(*aliased_columns(first=first_doc_expr))
    return lookup(members, first_docs, ["root"], first="first").drop("root")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, taken from its first document.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    first_docs = find_near_duplicate_groups(documents, **options).filter(
        "document = first"
    )
    rows = nest_rows(documents).join(
        first_docs.select("document"), "document", "left_semi"
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return unnest_rows(
        rows.groupBy("document").agg(F.min_by("row", tiebreaker).alias("row"))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of shingle hashes after ASCII lowercasing."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, part_size: int = CHUNK_SIZE
) -> DataFrame:
    """Build edges that connect similar fingerprints, given a DataFrame of distinct fingerprints.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    count = fingerprints.count()
    masks = block_masks(count, max_distance)
    num_cells = max(
        4 * shuffle_tasks(fingerprints.sparkSession),
        2 * count * len(masks) // part_size,
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint",
        f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask",
    ).selectExpr(
        "fingerprint",
        "xxhash64(mask, fingerprint & mask) AS bucket",
        f"pmod(bucket, {num_cells}) AS cell",
    )
    chunk_counts = bucketed.groupBy("cell").agg(
        *aliased_columns(parts=f"ceil(count(*) / {part_size})")
    )
    # A tile is a pair of chunks, so any two fingerprints in a cell share at least one tile.
    tiles_expr = """transform(
        array_remove(sequence(0, parts - 1), part),
        other -> least(part, other) * parts + greatest(part, other))"""

    def search_tile(tile: pa.Table) -> pa.Table:
        edges = _search_buckets(
            tile["fingerprint"].to_numpy(), tile["bucket"].to_numpy(), max_distance
        )
        return pa.table(edges)

    return (
        lookup(
            bucketed,
            materialize(chunk_counts.filter("parts > 2")),
            ["cell"],
            parts="parts",
        )
        .selectExpr("*", "pmod(xxhash64(fingerprint), parts) AS part")
        .selectExpr(
            "cell", f"explode_outer({tiles_expr}) AS tile", "bucket", "fingerprint"
        )
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, EDGE_SCHEMA)
    )


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that any pair within ``max_distance`` matches under at least one.

    Each mask excludes ``max_distance`` blocks of bits. More blocks mean more masks but smaller
    buckets. The block count is chosen so that ``count`` random fingerprints have an expected
    bucket size of at most 256.
    """
    num_blocks = max_distance + 2
    while math.log2(count + 1) - BITS * (1 - max_distance / num_blocks) > 8:
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected)
        for selected in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": fingerprints}
        )


def _search_buckets(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return star graph edges connecting the similar fingerprints in each bucket.

    Fingerprints are sorted by distance to the first pivot. Each is compared with its successors
    until that distance differs by more than ``max_distance``, skipping already connected pairs.
    """
    pivot_dists = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ PIVOTS
    ).astype(np.int8)
    order = np.lexsort([pivot_dists[:, 0], buckets])
    fingerprints = fingerprints[order]
    pivot_dists = pivot_dists[order]
    sizes = np.diff(run_offsets(buckets[order]))
    sort_keys = np.repeat(np.arange(len(sizes)) * 2 * BITS, sizes) + pivot_dists[:, 0]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    active, offset = roots, 1
    while len(active := active[active + offset < window_ends[active]]):
        left = active[roots[active] != roots[active + offset]]
        left = left[
            np.abs(pivot_dists[left] - pivot_dists[left + offset]).max(axis=1)
            <= max_distance
        ]
        left = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance]
        roots = union_find_roots(roots, left, left + offset)
        offset += 1
    return build_star_edges(fingerprints, roots)
