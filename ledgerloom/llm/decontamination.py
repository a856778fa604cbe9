"""Detect benchmark contamination in training text using spaced seeds and only Spark built-ins.

A seed is the hash of the words that a mask selects from a span of text. Because masks skip some
positions, a passage still shares seeds with a copy that has word substitutions. Documents and
benchmark items are joined on seed, and each hit is verified by comparing the surrounding words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import aliased_columns, translate
from ledgerloom.llm.corpus import select_keyed_texts, unnest_rows, nest_rows
from ledgerloom.operators.lookups import lookup, not_in
from ledgerloom.storage.scratch import Workspace, materialize

# A Bloom filter with 2^22 64-bit slots prefilters seeds before the join. Only occupied slots are
# broadcast, which caps it at about four million rows of two integers for any benchmark.
_BLOOM_SLOT = "shiftrightunsigned(seed, 42)"
_BLOOM_MASK = (
    "(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
)

_WORDS = r"array_remove(split(lower(text), r'[^\p{L}\p{N}\p{M}]+'), '')"


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds and spaced-seed masks for overlap detection.

    Attributes:
        window: Number of consecutive words to compare. Shorter items are compared in full.
        substitutions: Maximum number of mismatched words in a window.
        masks: ``#`` marks a hashed word and ``-`` an ignored one. For every arrangement of
            substitutions, some mask placement must avoid them all, so there are no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("###-###", "###--#-##")

    def __post_init__(self):
        if any(mask.strip("-") != mask or set(mask) - set("#-") for mask in self.masks):
            raise ValueError("a mask consists of # and -, and starts and ends with #")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(f"these masks can miss an overlap: {self}")

    def tolerance(self, width: int) -> int:
        """Return how many of ``width`` words can differ with a hit guaranteed; -1 if no mask fits."""
        placements = [
            {start + position for position in _hashed_positions(mask)}
            for mask in self.masks
            for start in range(width - len(mask) + 1)
        ]
        for num_mismatches in range(self.substitutions + 1):
            for mismatch_positions in combinations(range(width), num_mismatches):
                if not any(
                    placement.isdisjoint(mismatch_positions) for placement in placements
                ):
                    return num_mismatches - 1
        return self.substitutions

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed hit from the start of a window containing it."""
        return self.window - self.shortest


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Words are lowercased alphanumeric sequences. The output columns are the ``document`` key,
    ``item_id``, the number of matching ``windows`` in the document, and the word range they span
    (zero-based ``first_word``, exclusive ``end_word``).

    Items shorter than the window allow only as many substitutions as the masks can guarantee a hit
    for. Items shorter than every mask are treated as short phrases and never match, like null or
    empty text. Duplicate rows in either table count once, and other columns are ignored.
    """
    widths = range(overlap.shortest, overlap.window + 1)
    width_expr = f"least(size(words), {overlap.window})"
    tolerance_expr = translate(
        width_expr, {width: overlap.tolerance(width) for width in widths}
    )
    offsets = range(-overlap.reach, overlap.window)
    context_expr = (
        f"array({', '.join(f'get(words, place + {offset})' for offset in offsets)})"
    )
    items = benchmark.select("item_id", "text")
    with Workspace(documents.sparkSession) as workspace:
        seed_index = workspace.table(
            _compute_seeds(items, "item_id", overlap)
            .select(
                "item_id",
                "seed",
                *aliased_columns(
                    in_item=context_expr, width=width_expr, tolerance=tolerance_expr
                ),
            )
            .distinct()
        )
        bloom_slots = seed_index.groupBy(*aliased_columns(slot=_BLOOM_SLOT)).agg(
            *aliased_columns(bits=f"bit_or({_BLOOM_MASK})")
        )
        bloom_condition = F.expr(
            f"slot = {_BLOOM_SLOT} AND (bits & {_BLOOM_MASK}) = {_BLOOM_MASK}"
        )
        return materialize(
            _compute_seeds(select_keyed_texts(documents), "document", overlap)
            .join(F.broadcast(bloom_slots), bloom_condition, "left_semi")
            .select("document", "place", "seed", *aliased_columns(in_text=context_expr))
            .join(seed_index, "seed")
            .selectExpr(
                "document", "item_id", "width", f"explode({_matches(overlap)}) AS start"
            )
            .groupBy("document", "item_id")
            .agg(
                *aliased_columns(
                    windows="count(DISTINCT start)",
                    first_word="min(start)",
                    end_word="max(start + width)",
                )
            )
        )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a summary of its overlaps.

    ``n_items`` is the number of overlapping items. ``item_id``, ``windows``, ``first_word`` and
    ``end_word`` describe the longest overlap (ties broken by smallest id), or are null if none.
    """
    detail_columns = ["item_id", "windows", "first_word", "end_word"]
    longest_expr = f"min(struct(-windows AS rank, {', '.join(detail_columns)}))"
    overlap_summary = (
        find_overlaps(documents, benchmark, **options)
        .groupBy("document")
        .agg(*aliased_columns(n_items="count(*)", longest=longest_expr))
    )
    document_keys = select_keyed_texts(documents).select("document")
    return lookup(
        document_keys,
        overlap_summary,
        ["document"],
        n_items="n_items",
        longest="longest",
    ).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *(f"longest.{name}" for name in detail_columns),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows that overlap any benchmark item, leaving the rest unchanged."""
    overlaps = find_overlaps(documents, benchmark, **options)
    return unnest_rows(not_in(nest_rows(documents), overlaps, ["document"]))


def _compute_seeds(
    texts: DataFrame, key_column: str, overlap: OverlapConfig
) -> DataFrame:
    """Hash each text's ``words`` and emit a ``seed`` per mask and valid position (``place``)."""
    seed_exprs = []
    for mask in overlap.masks:
        hash_args = ", ".join(
            f"words[place + {position}]" for position in _hashed_positions(mask)
        )
        in_bounds = f"place + {len(mask)} <= size(words)"
        seed_exprs.append(
            f"if({in_bounds}, xxhash64({len(seed_exprs)}, {hash_args}), NULL)"
        )
    # Use an outer explode: with an inner one, Spark would tokenize each text again to check its size.
    return (
        texts.selectExpr(
            key_column, f"transform({_WORDS}, word -> xxhash64(word)) AS words"
        )
        .selectExpr(key_column, "words", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            key_column,
            "words",
            "place",
            f"explode(array({', '.join(seed_exprs)})) AS seed",
        )
        .filter("seed IS NOT NULL")
    )


def _matches(overlap: OverlapConfig) -> str:
    """Return SQL for the start positions of windows around a hit that match within tolerance.

    Words outside the bounds of the document or item are null, which makes the mismatch count null.
    """
    mismatch_count_expr = """aggregate(
        sequence(first, first + width - 1), 0, (sum, i) -> sum + int(in_text[i] != in_item[i]))"""
    return f"""transform(
        filter(sequence(0, {overlap.reach}), first -> {mismatch_count_expr} <= tolerance),
        first -> place - {overlap.reach} + first)"""
