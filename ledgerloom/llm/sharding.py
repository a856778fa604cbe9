"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

In a uniform permutation, the row counts that each partition sends to each shard follow a
multivariate hypergeometric distribution. It is therefore enough to sample that small matrix,
permute each partition, split it according to its matrix row, exchange the splits and permute each
shard again.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.llm.corpus import unnest_rows
from ledgerloom.session import shuffle_tasks
from ledgerloom.storage.scratch import materialize

# Partitions are coalesced to keep the broadcast matrix within this many cells (32 MB).
MATRIX_CELLS = 2**22
# Approximate row limit per lane (shard sub-partition), so no task has to permute a whole shard.
LANE_ROWS = 50_000


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    All permutations are equally likely. Shard sizes differ by at most one row, with larger shards
    first. Assignment ignores column values, so nulls, long texts and duplicates are treated like
    any other row, and duplicates are not kept together. The result is deterministic for the same
    seed, rows and partitioning. Existing ``shard`` and ``slot`` columns are overwritten. Empty
    input produces empty output.
    """
    if not 0 < num_shards <= MATRIX_CELLS:
        raise ValueError(f"shards must lie between 1 and {MATRIX_CELLS}")
    # Materialize so that retried tasks see the same permutation the matrix was sampled for.
    permuted = materialize(
        df.coalesce(MATRIX_CELLS // num_shards)
        .selectExpr(
            "struct(*) AS row",
            f"xxhash64({seed}L, monotonically_increasing_id()) AS draw",
        )
        .sortWithinPartitions("draw")
        .selectExpr(
            "row",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    partitions = permuted.groupBy("part").agg(
        *aliased_columns(size="count(*)", first="min(serial)")
    )
    partitions = partitions.toArrow().sort_by("part")
    sizes = partitions["size"].to_numpy()
    matrix = sample_communication_matrix(sizes, num_shards, np.random.default_rng(seed))
    ends = partitions["first"].to_numpy()[:, None] + matrix.cumsum(axis=1)
    boundaries = pa.table(
        {"part": partitions["part"], "ends": pa.array(list(ends), pa.list_(pa.int64()))}
    )

    spark = df.sparkSession
    num_lanes = math.ceil(
        max(4 * shuffle_tasks(spark), sizes.sum() / LANE_ROWS) / num_shards
    )
    sharded = permuted.join(
        F.broadcast(spark.createDataFrame(boundaries)), "part"
    ).selectExpr(
        "row",
        "serial",
        "size(filter(ends, cut -> cut <= serial)) AS shard",
        f"shiftrightunsigned(xxhash64(serial, {seed}L, 'second'), 1) AS draw",
        f"shiftright(shiftright(draw, 32) * {num_lanes}, 31) AS lane",
    )
    lane_offsets = (
        sharded.groupBy("shard", "lane")
        .agg(*aliased_columns(size="count(*)"))
        .select(
            "shard",
            "lane",
            *aliased_columns(start=f"sum(size) {over(['shard'], ['lane'])} - size"),
        )
    )
    rank_expr = f"row_number() {over(['shard', 'lane'], ['draw', 'serial'])} - 1"
    ranked = sharded.withColumns(column_map(place=rank_expr)).join(
        lane_offsets, ["shard", "lane"]
    )
    return unnest_rows(ranked, shard="shard", slot="start + place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    sizes: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, given the partition ``sizes``."""
    base_size, remainder = divmod(int(sizes.sum()), num_shards)
    capacity = [base_size + (shard < remainder) for shard in range(num_shards)]
    matrix = np.zeros((len(sizes), num_shards), np.int64)
    for shard_counts, unassigned in zip(matrix, sizes.tolist()):
        remaining_capacity = sum(capacity)
        for shard in range(num_shards):
            remaining_capacity -= capacity[shard]
            shard_counts[shard] = count = sample_hypergeometric(
                capacity[shard], remaining_capacity, unassigned, rng
            )
            capacity[shard] -= count
            unassigned -= count
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``num_draws`` draws without replacement.

    NumPy's sampler is limited to 10^9 items, so this uses inverse transform sampling over the
    values whose probability is non-negligible in double precision.
    """
    lower = max(0, num_draws - num_bad)
    upper = min(num_draws, num_good)
    if lower == upper:
        return lower
    mean = num_draws * num_good / (num_good + num_bad)
    radius = 10 * math.sqrt(mean) + 30
    values = np.arange(
        max(lower, int(mean - radius)), min(upper, int(mean + radius)) + 1
    )
    k = values[:-1].astype(float)
    log_ratios = np.log(
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(values[np.searchsorted(cumulative, rng.random() * cumulative[-1])])
