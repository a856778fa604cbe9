import random
from collections import Counter

import pytest

from ledgerloom.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from ledgerloom.llm.queries import quality_verdicts
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(documents, sample_rows):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "a\n", "<&\r\n", "\n"]
    rows = [
        (-n, "".join(rng.choices(fragments[: 1 + n % 6], k=n // 3)))
        for n in range(1, 400)
    ]
    rows += sample_rows + EDGE_CASE_ROWS
    counts_df = evaluate_quality(
        documents(rows, "N_WORDS", *CONFLICTING_COLUMN_NAMES)
    ).select("doc_id", *COUNT_COLUMNS)
    expected = Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert Counter(map(tuple, counts_df.collect())) == expected


def test_each_rule_flags_its_low_quality_text(documents):
    # Deliberately corrupted variants of one synthetic text.
    clean = generate_text(90, seed=8)
    corrupted_by_rule = {
        "n_words": generate_text(19, seed=8),
        "mean_word_length": clean.replace(" ", ""),
        "symbols_per_word": clean.replace(" ", " | "),
        "capital_share": clean.upper(),
        "stop_word_share": clean.replace(" ", "q ").replace("\n", "q\n"),
        "duplicate_line_share": clean + "\nread more" * 9,
        "words_per_line": clean.replace(" ", "\n"),
        "repeated_word_share": f"{clean} {clean}",
    }
    result = evaluate_quality(
        documents(list(enumerate([*corrupted_by_rule.values(), clean])))
    ).collect()
    assert all(
        rule in row.broken_rules and not row.kept
        for rule, row in zip(corrupted_by_rule, result)
    )
    assert (result[-1].broken_rules, result[-1].kept) == ([], True)


def test_bounds_are_inclusive_and_rows_are_unchanged(documents):
    docs_df = documents(
        [(n, "a " * n) for n in range(6)] + [(None, None)],
        "kept",
        *CONFLICTING_COLUMN_NAMES,
    )
    filtered_df = drop_low_quality(
        docs_df, rules=[QualityRule("n_words", least=2, most=4)]
    )
    assert filtered_df.collect() == docs_df.collect()[2:5]
    assert drop_low_quality(documents([])).collect() == []


def test_verdicts_match_labels_without_python_udfs_or_shuffle(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir / "sf0.01")
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    labels_df = spark.read.parquet(str(data_dir / "sf0.01/labels.parquet"))
    rows = verdicts_df.join(labels_df, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [row.kept == row.quality for row in rows if row.n_words >= 20]
    assert sum(label_matches) / len(label_matches) > 0.98


def test_rejects_unknown_metric(documents):
    with pytest.raises(ValueError, match="beauty"):
        evaluate_quality(documents([]), [QualityRule("beauty", least=1)])
