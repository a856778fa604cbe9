"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import literal, is_in
from ledgerloom.llm.corpus import WHITESPACE_CHARS, bind, unnest_rows, split_words


class QualityRule(NamedTuple):
    """The bounds, both included, within which a count or a ratio must lie."""

    measure: str
    least: float | None = None
    most: float | None = None


QUALITY_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.03),
    QualityRule("duplicate_line_share", most=0.5),
    QualityRule("words_per_line", least=3),
    QualityRule("repeated_word_share", most=0.3),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}

# The commonest function words of English, German, French and Spanish, a line each.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have not
    der die das und zu den von ist mit sich des auf für nicht dem ein eine im als
    le la les de du et à un une est que qui dans pour pas au sur ce il
    el los las del y en se por con no su para es al lo una
""".split()

REPEAT_WINDOW = 8


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, the measures of its ``broken_rules``, and ``kept`` if it breaks none.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_stop_words``,
    ``n_lines`` (those with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (within eight words in a row that the text has more than once). Texts in
    other languages need their own ``stop_words``.

    Each row is judged alone and whole, with no shuffle, so repeated rows get equal verdicts. A null
    or empty text has counts and ratios of zero. Input columns of the added names are replaced.
    """
    counts = _counts(stop_words)
    fields = ", ".join(f"'{name}', bigint({sql})" for name, sql in counts.items())
    tests = ", ".join(
        f"if({_rule_condition(rule, counts)}, NULL, '{rule.measure}')" for rule in rules
    )
    broken = f"array_compact(CAST(array({tests}) AS array<string>))"
    verdict = f"named_struct('counts', counts, 'broken', {broken})"
    for name, value in (
        ("counts", f"named_struct({fields})"),
        (
            "lines",
            rf"filter(split(body, '\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')",
        ),
        ("words", split_words("body")),
        ("body", "coalesce(text, '')"),
    ):
        verdict = bind(name, value, verdict)
    return unnest_rows(
        documents.selectExpr("struct(*) AS row", f"{verdict} AS verdict"),
        **{name: f"verdict.counts.{name}" for name in counts},
        broken_rules="verdict.broken",
        kept="size(verdict.broken) = 0",
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    judged = evaluate_quality(
        documents.selectExpr("text", "struct(*) AS original"), **options
    )
    return judged.filter("kept").select("original.*")


def _counts(stop_words: Sequence[str]) -> dict[str, str]:
    """The counts as expressions over a text's ``body``, ``words`` and ``lines``."""
    spellings = sorted({*stop_words, *map(str.capitalize, stop_words)}) or [None]
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
        "n_stop_words": f"size(filter(words, word -> {is_in('word', spellings)}))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
    }


def _count_repeated_words() -> str:
    """Sorting brings equal windows together. It is spared where even their hashes all differ."""
    count = f"size(words) - {REPEAT_WINDOW - 1}"
    # Spelled out, because slice() would copy all the words for each window.
    window = ", ".join(f"words[start + {step}]" for step in range(REPEAT_WINDOW))
    hashes = f"transform(sequence(0, {count} - 1), start -> xxhash64({window}))"
    windows = f"""sort_array(transform(
        sequence(0, {count} - 1),
        start -> named_struct('phrase', concat_ws(' ', {window}), 'start', start)))"""
    repeated = """sort_array(filter(
        windows, (it, i) -> it.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)
    ).start)"""
    covered = f"""aggregate(
        transform(starts, (start, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - start)),
        0, (total, step) -> total + step)"""
    return f"""CASE WHEN {count} < 2 THEN 0
        WHEN size(array_distinct({hashes})) = {count} THEN 0
        ELSE {bind("starts", bind("windows", windows, repeated), covered)} END"""


def _rule_condition(rule: QualityRule, counts: dict[str, str]) -> str:
    if rule.measure in RATIOS:
        part, whole = RATIOS[rule.measure]
        value = f"counts.{part} / greatest(counts.{whole}, 1)"
    elif rule.measure in counts:
        value = f"counts.{rule.measure}"
    else:
        raise ValueError(f"{rule.measure} is none of {[*counts, *RATIOS]}")
    bounds = [(">=", rule.least), ("<=", rule.most)]
    tests = [
        f"{value} {sign} {literal(bound)}"
        for sign, bound in bounds
        if bound is not None
    ]
    return " AND ".join(tests) or "true"
