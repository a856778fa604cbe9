"""Similarity self-join that finds and removes lines that duplicate an earlier line."""

import string
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.corpus import (
    bind,
    select_keyed_texts,
    unnest_rows,
    split_words,
    nest_rows,
)
from ledgerloom.llm.line_dedup.filters import CELL_SIZE, find_candidate_entries
from ledgerloom.llm.line_dedup.prefixes import (
    compute_line_signatures,
    compute_frequency_levels,
)
from ledgerloom.operators.lookups import lookup, not_in
from ledgerloom.storage.scratch import Workspace, materialize

# Candidates that share a word are searched in chunks of this size.
CHUNK_SIZE = 512

_LINES = r"split(text, '\n')"
# Hashes and full lines have high cardinality, so Parquet would build dictionaries only to drop them.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    removed_column: str | None = "removed_lines",
    cell_size: int = CELL_SIZE,
    part_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their line numbers in ``removed_column``.

    A line is a duplicate if its set of ASCII-lowercased words has a Jaccard similarity of at least
    ``threshold`` with any earlier line, even one that is itself removed. Lines are numbered from 0
    and ordered by ``doc_id``, then line number; null ids sort last, and texts that share an id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.

    Lines without words are always kept, so null and empty texts are unchanged. If all of a text's
    lines are removed, the row is kept with an empty text. Other columns pass through. ``cell_size``
    and ``part_size`` bound the work per task and don't affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(documents)
    with Workspace(documents.sparkSession) as workspace:
        with Workspace(documents.sparkSession) as staging:
            lines = compute_line_signatures(
                texts, compute_frequency_levels(texts), min_similarity
            )
            distinct_lines, exact_duplicates = _split_exact_duplicates(
                staging.table(lines, **_NO_DICTIONARY_OPTIONS), workspace
            )
        entries = find_candidate_entries(
            distinct_lines, min_similarity, workspace, cell_size
        )
        candidates = workspace.table(
            _with_words(entries, distinct_lines, texts), **_NO_DICTIONARY_OPTIONS
        )
        duplicates = exact_duplicates.union(
            _find_later_duplicates(candidates, min_similarity, part_size, workspace)
        )
        removals = materialize(
            duplicates.groupBy("place.document").agg(
                *aliased_columns(lines="sort_array(collect_set(place.line))")
            )
        )
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    deduplicated_text = bind(
        "lines", r"split(row.text, '\n')", rf"array_join({retained_lines}, '\n')"
    )
    columns = {"text": f"if(removed IS NULL, row.text, {deduplicated_text})"}
    if removed_column:
        columns[removed_column] = "coalesce(removed, array())"
    return unnest_rows(
        lookup(nest_rows(documents), removals, ["document"], removed="lines"), **columns
    )


def _split_exact_duplicates(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return first occurrences and the locations of exact duplicates, which need no search."""
    key = ["hash", "second_hash"]
    # Identical texts have identical word sets, which are cheaper to group by than to carry in min().
    by_text = lines.groupBy(*key, "size", "bitmap", "prefix")
    distinct_lines = workspace.table(
        by_text.agg(*aliased_columns(place="min(place)", copies="count(*)")),
        **_NO_DICTIONARY_OPTIONS,
    )
    duplicated_lines = lookup(
        lines, distinct_lines.filter("copies > 1"), key, "inner", first="place"
    )
    return distinct_lines, workspace.table(
        duplicated_lines.filter("place != first").select("place")
    )


def _with_words(entries: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Enrich each entry with its line's ``place``, ``bitmap`` and distinct ``words``.

    Each line is tokenized once for all of its entries. The words are joined with spaces, as one
    string is far cheaper to store and shuffle than an array of strings.
    """
    by_document = (
        entries.groupBy("hash")
        .agg(*aliased_columns(entries="collect_list(struct(word, position))"))
        .join(lines, "hash")
        .groupBy("place.document")
        .agg(*aliased_columns(suspects="collect_list(struct(place, bitmap, entries))"))
    )
    with_text = (
        "transform(suspects, it -> struct(it AS suspect, lines[it.place.line] AS text))"
    )
    words = f"concat_ws(' ', array_distinct({split_words(_ascii_lower('text'))}))"
    return (
        texts.join(by_document, "document")
        .selectExpr(f"inline({bind('lines', _LINES, with_text)})")
        .selectExpr("suspect.*", f"{words} AS words")
        .selectExpr("*", "inline(entries)")
        .selectExpr("word", "struct(place, position, bitmap, words) AS line")
    )


def _ascii_lower(text: str) -> str:
    """Build SQL to lowercase only A-Z. ``lower`` is much faster, but only equivalent on ASCII."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def _with_word_arrays(rows: DataFrame, *lines: str) -> DataFrame:
    """Split the ``words`` field of the given columns once per row instead of per comparison."""
    return rows.withColumns(
        {
            line: F.col(line).withField("words", F.split(f"{line}.words", " "))
            for line in lines
        }
    )


def _find_later_duplicates(
    candidates: DataFrame, threshold: Fraction, part_size: int, workspace: Workspace
) -> DataFrame:
    """Return the locations of candidates that match an earlier candidate on the same word.

    Nearly all lines in a near-duplicate cluster match its first line, at one comparison each. Only
    the rest search every chunk of the word's candidates, stopping at the first match in each.
    """
    first_by_word = candidates.groupBy("word").agg(
        *aliased_columns(first="min(line)", parts=f"ceil(count(*) / {part_size})")
    )
    with_first = lookup(
        candidates, first_by_word, ["word"], first="first", parts="parts"
    )
    compared = workspace.table(
        _with_word_arrays(
            with_first.selectExpr("*", "line AS stored"), "line", "first"
        ).selectExpr(
            "word",
            "stored AS line",
            "parts",
            "line.place = first.place AS is_first",
            f"{_is_later_duplicate('line', 'first', threshold)} AS is_matched",
        ),
        **_NO_DICTIONARY_OPTIONS,
    ).transform(_with_word_arrays, "line")
    matched = compared.filter("is_matched").select("line.place")
    unmatched = not_in(
        compared.filter("NOT (is_first OR is_matched)"),
        matched,
        [("line.place", "place")],
    )
    salted_candidates = compared.selectExpr(
        "word AS other_word",
        "pmod(xxhash64(line.place), parts) AS other_part",
        "line AS other",
    )
    join_condition = "word = other_word AND part = other_part"
    remaining_matches = unmatched.selectExpr(
        "word", "line", "explode(sequence(0, parts - 1)) AS part"
    ).join(
        salted_candidates,
        F.expr(
            f"{join_condition} AND {_is_later_duplicate('line', 'other', threshold)}"
        ),
        "semi",
    )
    return matched.union(remaining_matches.select("line.place"))


def _is_later_duplicate(line: str, other: str, threshold: Fraction) -> str:
    """Build an integer-only SQL predicate: the filters, cheapest first, then exact Jaccard."""
    total_size = f"bigint(size({line}.words) + size({other}.words))"
    hamming_distance = " + ".join(
        f"bit_count({line}.bitmap.{half} ^ {other}.bitmap.{half})"
        for half in ("low", "high")
    )
    overlap_bounds = [
        f"least(size({line}.words) - {line}.position, size({other}.words) - {other}.position)",
        f"({total_size} - ({hamming_distance})) DIV 2",
        f"size(array_intersect({line}.words, {other}.words))",
    ]
    overlap_denom = threshold.numerator + threshold.denominator
    conditions = (
        f"({bound}) * {overlap_denom}L >= {total_size} * {threshold.numerator}"
        for bound in overlap_bounds
    )
    return " AND ".join([f"{other}.place < {line}.place", *conditions])
