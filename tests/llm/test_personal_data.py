"""PII detection tests. All names, numbers and credentials are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.personal_data.labelers import KINDS, candidates
from ledgerloom.llm.personal_data.learning import estimate_accuracies, fit_classifier
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    reversed_digits = extract_digits(span)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        14 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0
    )


STANDARD_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: max(map(float, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def find_standard_pii_spans(text):
    if not re.search("[@0-9]", text or ""):
        return ()
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_spans_marked_certain_match_valid_standard_formats(documents, sample_rows):
    rng = random.Random(3)
    fragments = [
        *"0123456789" * 2,
        *"....--  +@()_\né😀a",
        "4111111111111111",
        "+49 30",
        "b.c",
        "025.",
    ]
    fuzz_rows = [(-n, "".join(rng.choices(fragments, k=80))) for n in range(1, 1500)]
    rows = [
        *fuzz_rows,
        *sample_rows,
        *EDGE_CASE_ROWS,
        (8000, "7" * 50_000 + ".1.1.1 +" + "1 " * 30_000),
    ]
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.is_certain))
        for row in find_personal_data(
            documents(rows, "spans", *CONFLICTING_COLUMN_NAMES), max_examples=300
        ).collect()
    )
    assert actual == Counter(
        (doc_id, find_standard_pii_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(
        STANDARD_PII_PATTERNS
    )


def test_classifier_detects_other_formats_and_ignores_lookalikes(documents):
    expected = {
        "é\nPlease call (415) 555-0133 today": ["(415) 555-0133"],
        "write to jo.doe [at] example [dot] org now": ["jo.doe [at] example [dot] org"],
        "password=c1f6c02f845bf3028d": ["c1f6c02f845bf3028d"],
        "her SSN is 123-45-6789.": ["123-45-6789"],
        "Then Mary Example met Dr. Sample there": ["Mary Example", "Dr. Sample"],
        "The Grand Hotel had order 9999 8888 7777 6666 5 of version 300.1.2.3": [],
    }
    texts = list(expected)
    result = find_personal_data(documents(list(enumerate(texts)))).collect()
    actual = {
        texts[n]: [texts[n][span.start : span.end] for span in spans]
        for n, spans in result
    }
    assert actual == expected


def test_detects_dot_separated_card_number(documents):
    (row,) = find_personal_data(documents([(1, "card 4111.1111.1111.1111")])).collect()
    assert ("card", 5, 24, False) in row.spans


# Synthetic examples covering the formats of each PII type.
PII_EXAMPLES = {
    "email": ["jo@example.org", "jo [at] example [dot] org", "jo(at)example.org"],
    "ip": ["192.0.2.1", "2001:db8:0:0:0:0:0:1"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "phone": ["+1 415 555 0133", "(415)555-0133", "415.555.0133"],
    "national_id": ["123-45-6789"],
    "secret": ["AKIAEXAMPLEEXAMPLE", "example_example_1", "1exampleexampleexample"],
    "name": ["Mary Example", "Dr. Sample", "Mme Marie Exemple"],
}


@pytest.mark.parametrize("name", KINDS)
def test_hint_regex_matches_every_line_with_a_candidate(name):
    rng = random.Random(7)
    variants = (
        "".join(
            rng.choice(" .-:_()+0aZé") if rng.random() < 0.1 else character
            for character in example
        )
        for example in PII_EXAMPLES[name] * 2000
    )
    lines = sorted({line for line in variants if any(candidates(name, line))})
    assert set(lines) > set(PII_EXAMPLES[name])
    hint_matches = pc.match_substring_regex(lines, KINDS[name].hint).to_pylist()
    assert [line for line, is_match in zip(lines, hint_matches) if not is_match] == []


@pytest.mark.parametrize("rows", [[], [(1, "nothing here")]])
def test_empty_training_set(documents, rows):
    assert find_personal_data(documents(rows)).collect() == [
        (doc_id, []) for doc_id, _ in rows
    ]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 3)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_classifier_fits_soft_labels():
    weights = fit_classifier([["a"]] * 100 + [["b"]] * 100, np.repeat([0.9, 0.2], 100))
    assert weights == pytest.approx({"a": np.log(9), "b": np.log(0.25)}, abs=0.05)
