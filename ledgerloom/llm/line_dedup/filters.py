"""Candidate filters that prune nearly all lines before any text is fetched.

Lines x and y with similarity t or more share at least t / (1 + t) (|x| + |y|) words. At the first
word common to both prefixes, this bounds their sizes (length filter), the word's position in each
(positional filter) and the Hamming distance between their bitmaps (bitmap filter).
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import concat_ranges, run_offsets
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import shuffle_tasks
from ledgerloom.storage.scratch import Workspace

# Prefix entries are hash-partitioned by word into cells that average half this size.
CELL_SIZE = 2**17
# Cells are filtered in this many passes, so only one pass's entries are on disk at a time.
SCREENING_PASSES = 2

_PAIRS_PER_BATCH = 2**18
_LOW_32_MASK = 2**32 - 1
# Shuffle format of an entry. Each column takes 64 bits, so 32-bit fields are packed in pairs.
_RECORD_EXPRS = {
    "key": "shiftleft(bigint(word), 32) | size",
    "step": "shiftleft(bigint(position), 32) | previous",
    "low": "low",
    "high": "high",
    "hash": "hash",
}


def find_candidate_entries(
    lines: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the prefix words that a line shares with another line that passes all filters.

    Returns the line's ``hash``, the ``word`` and its ``position`` in the prefix, never line pairs.
    A cell that overflows due to a hot word is split and passed through unfiltered, to be filtered
    once the texts are joined.
    """
    num_entries = lines.selectExpr("sum(size(prefix))").first()[0] or 0
    num_cells = max(
        SCREENING_PASSES * shuffle_tasks(lines.sparkSession),
        2 * num_entries // cell_size,
    )
    entries = prefix_entries(lines).selectExpr("*", f"pmod(word, {num_cells}L) AS cell")
    skewed_cells = workspace.table(
        entries.groupBy("cell")
        .agg(*aliased_columns(parts=f"ceil(count(*) / {cell_size})"))
        .filter("parts > 1")
    )

    def filter_cell(cell: pa.Table) -> pa.Table:
        records = np.array([cell[name].to_numpy() for name in _RECORD_EXPRS])
        if cell["cell"][0].as_py() < num_cells:
            records = _find_matching_entries(records, threshold)
        keys, packed_positions, _, _, hashes = records
        return pa.table(
            {"hash": hashes, "word": keys >> 32, "position": packed_positions >> 32}
        )

    # Salted cells get ids after the regular cells, as Spark sorts faster by one integer than two.
    salted_cell = f"cell + {num_cells}L * coalesce(pmod(hash, parts) + 1, 0)"
    passes = (
        entries.filter(f"cell % {SCREENING_PASSES} = {pass_index}")
        .transform(lookup, skewed_cells, ["cell"], parts="parts")
        .select(*aliased_columns(cell=salted_cell, **_RECORD_EXPRS))
        .groupBy("cell")
        .applyInArrow(filter_cell, "hash bigint, word bigint, position bigint")
        for pass_index in range(SCREENING_PASSES)
    )
    return reduce(DataFrame.union, map(workspace.table, passes))


def prefix_entries(lines: DataFrame) -> DataFrame:
    """Explode prefixes into one row per word, with the line's size, the previous word (unsigned),
    the word's position, and the line's bitmap and hash."""
    previous = f"if(position > 0, prefix[position - 1] & {_LOW_32_MASK}L, 0)"
    return lines.selectExpr("*", "posexplode(prefix) AS (position, word)").selectExpr(
        "word", "size", f"{previous} AS previous", "position", "bitmap.*", "hash"
    )


def _find_matching_entries(records: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a cell's entries that have a candidate match. Each search stops once it finds one.

    Two lines that also share the previous word are already compared on that word. Near-duplicates
    therefore become candidates on only a few words, and skip each other in bulk on the rest.
    """
    records = records.take(np.lexsort([records[1] & _LOW_32_MASK, records[0]]), axis=1)
    keys, packed_positions, low, high, _ = records
    words = keys >> 32
    sizes = keys & _LOW_32_MASK
    positions = packed_positions >> 32
    previous = packed_positions & _LOW_32_MASK
    overlap_numer = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    suffix_sizes = sizes - positions
    previous = np.where(positions > 0, previous, ~np.arange(len(words)))
    group_offsets = run_offsets(keys, previous)
    group_ends = np.repeat(group_offsets[1:], np.diff(group_offsets))

    min_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    max_sizes = np.minimum(
        suffix_sizes * overlap_denom // overlap_numer - sizes, _LOW_32_MASK
    )
    cursors = keys.searchsorted((words << 32) + min_sizes)
    ends = keys.searchsorted((words << 32) + max_sizes, "right")

    has_match = np.zeros(len(words), bool)
    pending = np.flatnonzero(cursors < ends)
    stride = 8
    while len(pending):
        starts = cursors[pending]
        starts = np.where(
            previous[starts] == previous[pending], group_ends[starts], starts
        )
        stride = min(2 * stride, _PAIRS_PER_BATCH // len(pending) + 1)
        counts = np.minimum(ends[pending] - starts, stride)
        left, right = np.repeat(pending, counts), concat_ranges(starts, counts)
        total_size = sizes[left] + sizes[right]
        hamming_distance = sum(
            np.bitwise_count((half[left] ^ half[right]).view(np.uint64))
            for half in (low, high)
        )
        max_overlap = np.minimum(
            suffix_sizes[right], (total_size - hamming_distance) >> 1
        )
        is_candidate = (max_overlap * overlap_denom >= total_size * overlap_numer) & (
            previous[left] != previous[right]
        )
        has_match[left[is_candidate]] = True
        cursors[pending] = starts + counts
        pending = pending[~has_match[pending] & (starts + counts < ends[pending])]
    return records[:, has_match]
