import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "rows, shards",
    [(EDGE_CASE_ROWS, 5), (EDGE_CASE_ROWS, 24), ([], 3)],
    ids=["5", "24", "empty"],
)
def test_rows_get_unique_slots_in_balanced_shards(documents, rows, shards):
    result = shuffle_into_shards(
        documents(rows, "shard", "Slot", *CONFLICTING_COLUMN_NAMES), shards
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert sorted(row.slot * shards + row.shard for row in result) == list(
        range(len(rows))
    )
    assert all(
        row[name] == "mine" for row in result for name in CONFLICTING_COLUMN_NAMES
    )


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def get_shuffled_ids(seed):
        rows = shuffle_into_shards(spark.range(0, 6000, 1, 4), 3, seed).collect()
        return np.array(
            [row.id for row in sorted(rows, key=lambda r: (r.shard, r.slot))]
        )

    ids = get_shuffled_ids(seed=1)
    assert (ids == get_shuffled_ids(seed=1)).all() and (
        ids != get_shuffled_ids(seed=2)
    ).any()
    bin_counts, _, _ = np.histogram2d(np.arange(6000), ids, bins=12)
    # Chi-square with 121 degrees of freedom.
    assert 70 < ((bin_counts - bin_counts.mean()) ** 2).sum() / bin_counts.mean() < 190
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = np.array([4 * 10**9, 0, 7, 3 * 10**9])
    matrix = sample_communication_matrix(sizes, 24, np.random.default_rng(0))
    assert (matrix >= 0).all() and (matrix.sum(axis=1) == sizes).all()
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    empirical_pmf = (
        np.bincount([sample_hypergeometric(5, 7, 4, rng) for _ in range(10_000)])
        / 10_000
    )
    expected_pmf = [
        math.comb(5, k) * math.comb(7, 4 - k) / math.comb(12, 4) for k in range(5)
    ]
    assert empirical_pmf == pytest.approx(expected_pmf, abs=0.015)
