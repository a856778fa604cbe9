"""Many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import reorder_keys_for_sort

# A column name shared by both sides, or a (left, right) pair of expressions.
JoinKey = str | tuple[str, str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[JoinKey],
    how: str = "left",
    **columns: str,
) -> DataFrame:
    """Join ``rows`` to ``table`` and add ``columns``, given as SQL expressions over ``table``.

    No broadcast hint is used: Spark broadcasts the table if it is small enough and otherwise
    shuffles both sides, splitting skewed partitions. Skew join optimisation requires both sides to
    come directly from a shuffle, which is not true of a table just grouped by the join key. The
    keys are therefore wrapped in no-op expressions to force a separate shuffle of the table.
    """
    key_pairs = {
        f"_key{i}": _split_join_key(key)
        for i, key in enumerate(reorder_keys_for_sort(on))
    }
    lookup_df = table.selectExpr(
        *(
            f"greatest({right_key}, {right_key}) AS {alias}"
            for alias, (_, right_key) in key_pairs.items()
        ),
        *(f"{sql} AS `{name}`" for name, sql in columns.items()),
    )
    condition = " AND ".join(
        f"({left_key}) = {alias}" for alias, (left_key, _) in key_pairs.items()
    )
    return rows.join(lookup_df, F.expr(condition), how).drop(*key_pairs)


def chain_join_keys(left_key: str, right_key: str | None = None) -> list[JoinKey]:
    """Build join keys for an address, hash or id that is unique only within its blockchain."""
    return ["blockchain", (left_key, right_key or left_key)]


def only_in(rows: DataFrame, table: DataFrame, on: Sequence[JoinKey]) -> DataFrame:
    """Return the rows whose key exists in ``table`` (left semi join)."""
    return lookup(rows, _distinct_keys(table, on), on, "left_semi")


def not_in(rows: DataFrame, table: DataFrame, on: Sequence[JoinKey]) -> DataFrame:
    """Return the rows whose key is null or missing from ``table`` (left anti join)."""
    return lookup(rows, _distinct_keys(table, on), on, "left_anti")


def null_aware_anti_join(rows: DataFrame, table: DataFrame, key: JoinKey) -> DataFrame:
    """Anti join with SQL NOT IN semantics, where a null key is unknown and may equal any other.

    Any null key in ``table`` makes the result empty, and a row with a null key is kept only if
    ``table`` is empty. Spark's built-in NOT IN would broadcast the table regardless of its size.
    """
    left_key, right_key = _split_join_key(key)
    has_null = table.selectExpr(f"bool_or(({right_key}) IS NULL)").scalar()
    passes_null_check = has_null.isNull() | (~has_null & F.expr(left_key).isNotNull())
    return not_in(rows.filter(passes_null_check), table, [key])


def _split_join_key(key: JoinKey) -> tuple[str, str]:
    return (key, key) if isinstance(key, str) else key


def _distinct_keys(table: DataFrame, on: Sequence[JoinKey]) -> DataFrame:
    return table.selectExpr(*(_split_join_key(key)[1] for key in on)).distinct()
