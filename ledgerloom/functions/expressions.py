"""Generic SQL expression builders, and helpers that convert SQL strings to columns."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | bool | date | datetime | None

# Window frame covering all rows before the current row.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def literal(value: LiteralValue) -> str:
    """Format a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value!r}D"
        case _:
            return str(value)


def is_in(value: str, options: Iterable[LiteralValue]) -> str:
    return f"{value} IN ({', '.join(map(literal, options))})"


def struct_of(*columns: str) -> str:
    """Build a struct, which can also serve as a composite sort key compared field by field."""
    return f"struct({', '.join(columns)})"


def translate(
    value: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    default: LiteralValue = None,
) -> str:
    """Build a CASE expression that looks up ``value`` in a static mapping."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {literal(default)} END"


def tier_label(
    value: str,
    tiers: Sequence[tuple[LiteralValue, LiteralValue]],
    below: LiteralValue = None,
    inclusive: bool = True,
) -> str:
    """Label ``value`` with the highest ``(threshold, label)`` tier it meets; null if it is null."""
    operator = ">=" if inclusive else ">"
    branches = " ".join(
        f"WHEN {value} {operator} {literal(threshold)} THEN {literal(label)}"
        for threshold, label in sorted(tiers, reverse=True)
    )
    return f"CASE {branches} WHEN {value} IS NOT NULL THEN {literal(below)} END"


def reorder_keys_for_sort[Key](keys: Sequence[Key]) -> list[Key]:
    """Move a leading low-cardinality ``blockchain`` key to second place to speed up sorting.

    Spark sorts by a short prefix of the first key and only compares full rows when prefixes tie.
    """
    if len(keys) > 1 and keys[0] == "blockchain":
        return [keys[1], keys[0], *keys[2:]]
    return list(keys)


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build an OVER clause. If ordered, the default frame ends at the current row and its peers."""
    partition_clause = (
        f"PARTITION BY {', '.join(reorder_keys_for_sort(keys))}" if keys else ""
    )
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
