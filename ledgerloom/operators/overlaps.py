"""Interval overlap join at a point on a second axis, grid-indexed to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.operators.lookups import lookup

# Log2 of the cell width ratio between adjacent grid levels.
_BITS_PER_LEVEL = 3
# Log2 of the maximum steps per cell, so that no cell holds a hot key's entire history.
_MAX_STEP_BITS = 15
# Log2 of the minimum cell width, so that a wide probe doesn't explode into too many cells.
_MIN_RANGE_BITS = 9


def _grid_level(start: str, end: str) -> str:
    """Build SQL for the finest level (log2 cell width) where the interval spans at most 2 cells."""
    return (
        f"int(ceil(log2({end} - {start} + 1) / {_BITS_PER_LEVEL})) * {_BITS_PER_LEVEL}"
    )


def _explode_cells(start: str, end: str, bits: str) -> str:
    return f"explode(sequence(shiftright({start}, {bits}), shiftright({end}, {bits})))"


def overlap_join(probes: DataFrame, boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each probe to the boxes with the same keys that contain its step and overlap its range.

    A probe has integer columns ``step``, ``low`` and ``high``. A box is valid from ``first_step``
    through ``last_step`` and covers ``box_low`` to ``box_high``. In the result, ``low`` and
    ``high`` bound the overlap, which always has a positive length.

    Each box is indexed in a grid whose cells roughly match its size, and each probe looks up its
    cells in the few grids in use. A probe is thus compared only with boxes near it on both axes.
    """
    indexed_boxes = boxes.filter(
        "first_step <= last_step AND box_low < box_high"
    ).withColumns(
        column_map(
            _step_bits=f"least({_grid_level('first_step', 'last_step')}, {_MAX_STEP_BITS})",
            _range_bits=f"greatest({_grid_level('box_low', 'box_high')}, {_MIN_RANGE_BITS})",
        )
    )
    grids = indexed_boxes.groupBy(*keys).agg(
        *aliased_columns(grids="collect_set(struct(_step_bits, _range_bits))")
    )
    box_cells = indexed_boxes.withColumns(
        column_map(_step_cell=_explode_cells("first_step", "last_step", "_step_bits"))
    ).withColumns(
        column_map(_range_cell=_explode_cells("box_low", "box_high", "_range_bits"))
    )
    probe_cells = (
        lookup(probes.filter("low < high"), grids, keys, "inner", _grids="grids")
        .selectExpr("* EXCEPT (_grids)", "inline(_grids)")
        .withColumns(column_map(_step_cell="shiftright(step, _step_bits)"))
        .withColumns(
            column_map(_range_cell=_explode_cells("low", "high", "_range_bits"))
        )
    )
    cell_keys = ("_step_bits", "_range_bits", "_step_cell", "_range_cell")
    return (
        probe_cells.join(box_cells, [*keys, *cell_keys])
        .filter("step BETWEEN first_step AND last_step")
        .withColumns(
            column_map(low="greatest(low, box_low)", high="least(high, box_high)")
        )
        # A pair can match in two cells; deduplicate by keeping the one where the overlap starts.
        .filter("low < high AND shiftright(low, _range_bits) = _range_cell")
        .drop(*cell_keys)
    )
