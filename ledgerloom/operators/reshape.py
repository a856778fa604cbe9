"""Operators that reduce a group to one row, or explode one row into several."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    aliased_columns,
    reorder_keys_for_sort,
    struct_of,
)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key by ``order``, plus ``aggregates`` over all of the key's rows.

    Uses an aggregation instead of a window, so hot keys are reduced before the shuffle.
    """
    return _select_row_per_key("min_by", rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key by ``order``; see ``first_per_key``."""
    return _select_row_per_key("max_by", rows, keys, order, aggregates)


def _select_row_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    non_key_struct = struct_of(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*reorder_keys_for_sort(keys))
        .agg(
            *aliased_columns(
                _row=f"{agg_function}({non_key_struct}, {struct_of(*order)})",
                **aggregates,
            )
        )
        .selectExpr(*keys, "_row.*", *aggregates)
    )


def unfold(rows: DataFrame, *variants: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per variant, adding the columns that the variant defines.

    This turns a transfer into two ledger entries, or a trade into its two sides, in one pass.
    """
    structs = (
        struct_of(*(f"{sql} AS `{name}`" for name, sql in variant.items()))
        for variant in variants
    )
    return rows.selectExpr("*", f"inline(array({', '.join(structs)}))")


def computed_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return unfold(rows, columns)
