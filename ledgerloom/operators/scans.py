"""Running aggregates over an ordered history that may be too large for one task.

A window partitioned by pool or vault sends each key's entire history to a single task.
``with_running_aggregates`` splits each history into slices, runs the window within each slice, and
merges in the other slices' contribution from a second window over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import wide_add, wide_total
from ledgerloom.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    column_map,
    aliased_columns,
    over,
    struct_of,
)

BLOCKS_PER_SLICE = 1024


def block_slice(block: str) -> str:
    """Build SQL for a block's slice index. Block size limits bound the row count of each slice."""
    return f"{block} div {BLOCKS_PER_SLICE}"


BLOCK_SLICE = block_slice("block_number")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice and then merged.

    ``fold`` aggregates values or slice summaries over a window clause, or over a group if the
    clause is empty. ``combine`` merges the result within the row's slice with the carry-over from
    other slices.
    """

    value: str
    fold: Callable[[str, str], str]
    combine: Callable[[str, str], str]
    includes_row: bool = True
    backwards: bool = False


def running_sum(value: str) -> RunningAggregate:
    """Cumulative sum through the current row. Rows tied in the sort order get the same total."""
    return RunningAggregate(
        value,
        fold=lambda column, window: f"sum({column}) {window}",
        combine=lambda local, carry: f"coalesce({local}, 0) + coalesce({carry}, 0)",
    )


def running_count() -> RunningAggregate:
    """Cumulative row count, equal to the 1-based row number if the sort order has no ties."""
    return running_sum("1")


def running_wide_sum(wide_value: str) -> RunningAggregate:
    """Like ``running_sum``, for wide sums of raw amounts."""
    return RunningAggregate(wide_value, fold=wide_total, combine=wide_add)


def _nearest_non_null(
    value: str, includes_row: bool, backwards: bool
) -> RunningAggregate:
    agg_function = "min" if backwards else "max"
    return RunningAggregate(
        f"IF({value} IS NULL, NULL, struct(_place, {value} AS value))",
        fold=lambda column, window: f"{agg_function}({column}) {window}",
        combine=lambda local, carry: f"coalesce({local}, {carry}).value",
        includes_row=includes_row,
        backwards=backwards,
    )


def last_non_null(value: str) -> RunningAggregate:
    """Last non-null value up to and including the current row."""
    return _nearest_non_null(value, includes_row=True, backwards=False)


def previous_non_null(value: str) -> RunningAggregate:
    """Last non-null value before the current row."""
    return _nearest_non_null(value, includes_row=False, backwards=False)


def next_non_null(value: str) -> RunningAggregate:
    """First non-null value after the current row."""
    return _nearest_non_null(value, includes_row=False, backwards=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str = BLOCK_SLICE,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` over the history of each non-null key, in ascending ``order``.

    ``slice_by`` must be non-decreasing in the sort order. ``df`` is read twice, so materialize it
    first if it is expensive to compute.
    """
    slice_keys = [*keys, "_slice"]

    def build_window_expr(
        agg: RunningAggregate,
        column: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame: str,
    ):
        sort_exprs = (
            [f"{expr} DESC" for expr in order_by] if agg.backwards else order_by
        )
        return agg.fold(column, over(partition_by, sort_exprs, frame))

    value_exprs = {}
    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, agg in aggregates.items():
        value_col = f"_value_{name}"
        local_col = f"_inside_{name}"
        carry_col = f"_outside_{name}"
        frame = "" if agg.includes_row else PRECEDING_ROWS_FRAME
        value_exprs[value_col] = agg.value
        local_exprs[local_col] = build_window_expr(
            agg, value_col, slice_keys, order, frame
        )
        summary_exprs[value_col] = agg.fold(value_col, "")
        carry_exprs[carry_col] = build_window_expr(
            agg, value_col, keys, ["_slice"], PRECEDING_ROWS_FRAME
        )
        result_exprs[name] = agg.combine(local_col, carry_col)

    sliced_df = df.withColumns(column_map(_slice=slice_by, _place=struct_of(*order)))
    values_df = sliced_df.withColumns(column_map(**value_exprs))
    carry_df = (
        values_df.groupBy(*slice_keys)
        .agg(*aliased_columns(**summary_exprs))
        .select(*slice_keys, *aliased_columns(**carry_exprs))
    )
    return (
        values_df.withColumns(column_map(**local_exprs))
        .join(carry_df, slice_keys, "left")
        .withColumns(column_map(**result_exprs))
        .drop("_slice", "_place", *value_exprs, *local_exprs, *carry_exprs)
    )


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: str,
) -> DataFrame:
    """Add ``columns`` from the key's last change strictly before each row, or nulls if none exists.

    Both sides must have the ``keys`` and ``order`` columns, and ``order`` must start with the block
    number. The sides are unioned into one history to avoid a pairwise join.
    """
    payload = struct_of(*(f"{sql} AS `{name}`" for name, sql in columns.items()))
    history = df.unionByName(
        changes.selectExpr(*keys, *order, f"{payload} AS _change"),
        allowMissingColumns=True,
    )
    return (
        with_running_aggregates(
            history,
            keys,
            [*order, "_change IS NOT NULL"],
            _match=last_non_null("_change"),
        )
        .filter("_change IS NULL")
        .selectExpr(*df.columns, "_match.*")
    )


def with_trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_size: int,
    chunk_rows: int = 4096,
    **columns: str,
) -> DataFrame:
    """Add arrays of the non-null values in each key's trailing ``window_size`` rows, oldest first.

    The history is split into equal-sized chunks, and the tail of each is copied into the next.
    """
    if window_size > chunk_rows:
        raise ValueError(
            f"a frame of {window_size} rows doesn't fit chunks of {chunk_rows}"
        )
    source_chunk = f"_number div {chunk_rows}"
    target_chunks = (
        f"sequence({source_chunk}, (_number + {window_size - 1}) div {chunk_rows})"
    )
    window = over([*keys, "_chunk"], ["_number"], f"ROWS {window_size - 1} PRECEDING")
    return (
        with_running_aggregates(df, keys, order, _number=running_count())
        .selectExpr("*", f"explode({target_chunks}) AS _chunk")
        .withColumns(
            column_map(
                **{
                    name: f"collect_list({sql}) {window}"
                    for name, sql in columns.items()
                }
            )
        )
        .filter(f"_chunk = {source_chunk}")
        .drop("_number", "_chunk")
    )
