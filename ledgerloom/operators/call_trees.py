"""Join traces to their ancestor calls in a transaction's call tree.

A trace is in a call's subtree if the call's ``trace_address`` is a prefix of its own. Calls and
traces are shuffled once, by transaction, without a pairwise join. If several calls share a path,
the first is used.
"""

from pyspark.sql import DataFrame

from ledgerloom.chains import TRACE_KEY, TX_KEY
from ledgerloom.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    column_map,
    over,
    struct_of,
)
from ledgerloom.operators.reshape import last_per_key

# Upper bound of a call's subtree: its descendants' paths sort between its own and this value.
_SUBTREE_END = f"array_append(trace_address, {2**63 - 1})"


def _union_traces_and_calls(
    traces: DataFrame, calls: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Union traces and calls. Calls get a ``_call`` struct that sorts higher for outer calls."""
    details = struct_of(*(f"{sql} AS `{name}`" for name, sql in columns.items()))
    call_struct = f"struct({_SUBTREE_END} AS reach, -trace_index AS seniority, {details} AS details)"
    return traces.unionByName(
        calls.selectExpr(*TX_KEY, "trace_address", f"{call_struct} AS _call"),
        allowMissingColumns=True,
    )


def under_deepest_call(
    traces: DataFrame, calls: DataFrame, **columns: str
) -> DataFrame:
    """Return traces at or below any of ``calls``, with ``columns`` from the deepest such call.

    Each trace is exploded into one row per path prefix and matched to the call with that path.
    """
    depths = "sequence(IF(_call IS NULL, 0, size(trace_address)), size(trace_address))"
    return (
        _union_traces_and_calls(traces, calls, columns)
        .withColumns(column_map(_calls=f"count(_call) {over(TX_KEY)}"))
        .filter("_calls > 0")
        .withColumns(column_map(_depth=f"explode({depths})"))
        .withColumns(
            column_map(
                _above=f"max(_call) {over([*TX_KEY, 'slice(trace_address, 1, _depth)'])}"
            )
        )
        .filter("_call IS NULL AND _above IS NOT NULL")
        .transform(last_per_key, TRACE_KEY, ["_depth"])
        .selectExpr(*traces.columns, "_above.details.*")
    )


def under_outermost_call(
    traces: DataFrame, calls: DataFrame, **columns: str
) -> DataFrame:
    """Return traces at or below any of ``calls``, with ``columns`` from the outermost such call."""
    return (
        _union_traces_and_calls(traces, calls, columns)
        .withColumns(column_map(_above=f"max(_call) {over(TX_KEY, ['trace_address'])}"))
        .filter("_call IS NULL AND trace_address < _above.reach")
        .selectExpr(*traces.columns, "_above.details.*")
    )


def outermost_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that have no ancestor in ``calls``."""
    preceding_window = over(
        TX_KEY, ["trace_address", "trace_index"], PRECEDING_ROWS_FRAME
    )
    return (
        calls.withColumns(
            column_map(_covered=f"max({_SUBTREE_END}) {preceding_window}")
        )
        .filter("_covered IS NULL OR _covered < trace_address")
        .drop("_covered")
    )
