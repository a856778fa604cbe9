"""One-to-one matching of two record types within a transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import column_map, over


def join_by_row_number(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: str,
    right_order: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` and the row number within each key, so each row matches at most once.

    The keys should include the transaction, whose size is bounded by the chain; use
    ``with_running_aggregates`` to number a longer history. Non-key column names must differ
    between the two sides.
    """
    numbered_left, numbered_right = (
        df.withColumns(column_map(_turn=f"row_number() {over(keys, [order])}"))
        for df, order in ((left, left_order), (right, right_order))
    )
    return numbered_left.join(numbered_right, [*keys, "_turn"], how).drop("_turn")
