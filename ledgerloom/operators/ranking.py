"""Exact per-group or global ranking that scales to any number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.storage.scratch import materialize


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's ``rank`` and group size (``population``), grouped by non-null ``keys``.

    Ranks start at 1 in ascending ``order``, and ties share a rank. Rows are range-partitioned into
    evenly sized partitions; a row's rank is its rank within its partition plus its group's row
    count in preceding partitions. The partitions are materialized first, so that retried tasks see
    the same boundaries.
    """
    sort_columns = aliased_columns(
        **{f"_sort{i}": sql for i, sql in enumerate([*keys, *order])}
    )
    partitioned_df = materialize(
        df.repartitionByRange(*sort_columns).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    range_keys = [*keys, "_range"]
    # These windows run over one summary row per range, not the full data.
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*aliased_columns(_size="count(*)"))
        .select(
            *range_keys,
            *aliased_columns(
                _offset=f"sum(_size) {over(keys, ['_range'])} - _size",
                population=f"sum(_size) {over(keys)}",
            ),
        )
    )
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumns(column_map(rank=f"_offset + rank() {over(range_keys, order)}"))
        .drop("_range", "_offset")
    )
