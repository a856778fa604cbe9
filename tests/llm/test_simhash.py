import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from ledgerloom.llm.components import EDGE_SCHEMA, connected_components
from ledgerloom.llm.simhash import (
    block_masks,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerloom.storage.scratch import Workspace
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    split_lowercase_words,
    generate_text,
)


def compute_reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_fingerprints_brute_force(fingerprints):
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]
    )


def test_near_duplicate_groups_match_brute_force(documents, sample_rows):
    original = generate_text(300, seed=11)
    edited = [
        (5000 + n, f"{original[: 9 * n]} Edit {original[11 * n :]}") for n in range(40)
    ]
    rows = sample_rows + edited + EDGE_CASE_ROWS
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = cluster_fingerprints_brute_force({fp for _, fp in fingerprints})

    def get_min_doc_id(fp):
        return min(
            (
                n
                for n, other_fp in fingerprints
                if other_fp in groups[fp] and n is not None
            ),
            default=None,
        )

    result = find_near_duplicate_groups(
        documents(rows, "fingerprint", *CONFLICTING_COLUMN_NAMES)
    ).collect()
    actual = Counter(
        (row.document.doc_id, row.fingerprint % 2**64, row.first.doc_id)
        for row in result
    )
    assert actual == Counter(
        (doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints
    )


def test_splitting_oversized_buckets_preserves_components(frame):
    rng = random.Random(4)
    fingerprints = {
        -5 ^ sum(1 << bit for bit in rng.sample(range(26), 6)) for _ in range(120)
    }
    edges_df = link_similar_fingerprints(
        frame("fingerprint bigint", [(fp,) for fp in fingerprints]), 4, part_size=1000
    )
    split_edges_df = link_similar_fingerprints(
        frame("fingerprint bigint", [(fp,) for fp in fingerprints]), 4, part_size=4
    )
    expected = cluster_fingerprints_brute_force(fingerprints)
    assert (
        find_connected_components(fingerprints, edges_df.collect())
        == find_connected_components(fingerprints, split_edges_df.collect())
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


@pytest.mark.parametrize("count", [0, 10**6, 10**11])
def test_similar_fingerprints_match_under_at_least_one_mask(count):
    rng = random.Random(count)
    masks = block_masks(count, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_long_chain_across_partitions_is_one_component(spark, frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(1).sample(range(-100, 100), 200)
    with Workspace(spark) as workspace:
        roots_df = connected_components(
            frame(EDGE_SCHEMA, [*zip(nodes, nodes[1:]), (501, 500)]), workspace
        )
        assert dict(roots_df.collect()) == dict.fromkeys(nodes, -100) | {
            500: 500,
            501: 500,
        }


def test_keeps_one_row_per_near_duplicate_group(documents):
    docs_df = documents(
        [*EDGE_CASE_ROWS, (7, generate_text(50, seed=3).upper().replace("É", "é"))],
        *CONFLICTING_COLUMN_NAMES,
    )
    dropped_ids = {9002, 9003, None}
    expected = {row for row in docs_df.collect() if row.doc_id not in dropped_ids}
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(expected)


def test_other_columns_break_ties_on_id_and_text(frame):
    docs_df = frame(
        "doc_id bigint, text string, source string",
        [(1, "same", source) for source in "bac"],
    )
    tagged_df = docs_df.selectExpr("*", "map('from', source) AS tags")
    assert drop_near_duplicates(tagged_df).collect() == [
        (1, "same", "a", {"from": "a"})
    ]


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []
