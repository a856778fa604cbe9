import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.line_dedup.filters import prefix_entries
from ledgerloom.llm.line_dedup.prefixes import compute_frequency_levels
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    split_lowercase_words,
)


def deduplicate_lines_brute_force(rows, threshold):
    def sort_key(row):
        digest = int.from_bytes(
            xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is None, row[0] or 0, digest

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            if words := frozenset(split_lowercase_words(line)):
                overlaps = (
                    (len(words & other), len(words) + len(other)) for other in seen
                )
                if any(
                    overlap * threshold.denominator
                    >= (total_size - overlap) * threshold.numerator
                    for overlap, total_size in overlaps
                ):
                    removed.append(index)
                seen.add(words)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (doc_id, text and deduplicated, tuple(removed))
    return Counter(results[row] for row in rows)


def generate_near_duplicate_lines(seed):
    """Generate documents of near-duplicate lines, with a small vocabulary so prefixes overlap."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(90)]
    base_lines = [rng.sample(words, size) for size in (1, 2, 4, 5, 9, 10, 18, 30, 70)]

    def make_variant():
        base_words = [word for word in rng.choice(base_lines) if rng.random() > 0.12]
        return " ".join(
            rng.choice((word, word.upper()))
            for word in base_words + rng.sample(words, rng.randrange(3))
        )

    return [
        (doc_id, "\n".join(make_variant() for _ in range(6))) for doc_id in range(120)
    ]


@pytest.mark.parametrize(
    "threshold, sizes",
    [("0.8", {}), ("0.8", {"cell_size": 64, "part_size": 7}), ("0.55", {})],
    ids=["default", "hot words split", "low threshold"],
)
def test_line_deduplication_matches_brute_force(documents, threshold, sizes):
    rows = generate_near_duplicate_lines(seed=len(sizes)) + EDGE_CASE_ROWS
    result = remove_repeated_lines(
        documents(rows, *CONFLICTING_COLUMN_NAMES), float(threshold), **sizes
    ).collect()
    actual = Counter((row.doc_id, row.text, tuple(row.removed_lines)) for row in result)
    assert actual == deduplicate_lines_brute_force(rows, Fraction(threshold))
    assert {row[name] for row in result for name in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }


def test_prefix_entries_emits_one_integer_row_per_word(spark):
    lines_df = spark.sql(
        "SELECT 9L hash, 6L size, struct(1L AS low, 2L AS high) bitmap, array(-1, 7) prefix"
    )
    assert prefix_entries(lines_df).collect() == [
        (-1, 6, 0, 0, 1, 2, 9),
        (7, 6, 2**32 - 1, 1, 1, 2, 9),
    ]


def test_prefix_entries_plan_has_no_interpreted_lambda(frame):
    lines_df = frame("hash bigint, size bigint, word int", [(9, 6, 7)]).coalesce(1)
    lines_df = lines_df.selectExpr(
        "hash", "size", "struct(1L low, 2L high) bitmap", "array(word) prefix"
    )
    assert (
        "lambda"
        not in prefix_entries(lines_df)._jdf.queryExecution().executedPlan().toString()
    )


def test_word_counts_are_merged_from_compact_partial_aggregates(documents, monkeypatch):
    text = " ".join(f"w{n}" for n in range(20_000))
    docs_df = documents([(doc_id, text) for doc_id in range(3)]).repartition(3)
    captured_dfs = []
    single_task_levels = compute_frequency_levels(
        documents([(0, "\n".join([text] * 3))])
    )
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    levels = compute_frequency_levels(docs_df)
    assert np.array_equal(levels, single_task_levels)
    assert np.count_nonzero(levels == 5 * np.log2(3 + 1)) > 19_800
    assert captured_dfs[0].count() <= 3 * 1024


def test_only_ascii_letters_are_lowercased(documents):
    lines = [
        "A B C D",
        "a b c d É",
        "d c B a",
        "É Ö x",
        "é ö X",
        "Ö É X",
        "\u212a",
        "k",
    ]
    (row,) = remove_repeated_lines(documents([(1, "\n".join(lines))])).collect()
    assert row.removed_lines == [1, 2, 5]


def test_invalid_utf8_is_treated_as_replacement_character(frame):
    # The corrupted texts are synthetic test data.
    rows = [
        (1, b"one \xff"),
        (2, b"\xfe one"),
        (3, "one \ufffd".encode()),
        (4, b"two \xff"),
    ]
    corrupted_df = frame("doc_id bigint, raw binary", rows).selectExpr(
        "doc_id", "string(raw) AS text"
    )
    result_df = remove_repeated_lines(corrupted_df).select("doc_id", "removed_lines")
    assert dict(result_df.collect()) == {1: [], 2: [0], 3: [0], 4: []}


def test_null_and_blank_texts_are_preserved(documents):
    rows = [(1, None), (2, ""), (3, " \n \n")]
    assert (
        sorted(remove_repeated_lines(documents(rows), removed_column=None).collect())
        == rows
    )


def test_empty_input(documents):
    assert remove_repeated_lines(documents([], "removed_lines")).collect() == []


def test_rejects_invalid_threshold(documents):
    with pytest.raises(ValueError):
        remove_repeated_lines(documents([]), threshold=0)
