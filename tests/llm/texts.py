"""Synthetic test texts and word-splitting helpers."""

import random
import re
import string
from itertools import product

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = ["the", "of", "and"] * 40 + [
    "".join(parts)
    for parts in product("bdfgklmnpr", "a é io u".split(), "st n lle x".split())
]

# Column names that the operators use internally in their query plans.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "words",
    "lines",
    "part",
    "_key0",
    "odd.name",
)


def generate_text(num_words: int, seed: int, per_line: int = 15) -> str:
    words = random.Random(seed).choices(_VOCABULARY, k=num_words)
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r \n"),
    (9004, "One"),
    (9005, "ÉCOLE École İ 😀 中文\x00 \x1c a b  it's\r\nend 　 x "),
    (9006, generate_text(40, seed=1)),
    (9006, generate_text(40, seed=1)),
    (9006, generate_text(45, seed=2)),
    (None, generate_text(50, seed=3)),
    (None, None),
    (-(2**63), "x" * 70_000),
    (2**63 - 1, generate_text(20_000, seed=4, per_line=700)),
]
