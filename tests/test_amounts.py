"""Test raw amount parsing and arithmetic against Python's arbitrary-precision integers."""

import math
from decimal import Decimal
from random import Random

from ledgerloom.functions import amounts
from ledgerloom.functions.expressions import aliased_columns
from tests.support.compare import collect_sorted_tuples
from tests.support.records import MAX_DECIMAL_38

BOUNDARY_VALUES = [
    0,
    1,
    7,
    10**13,
    10**24 - 1,
    10**24,
    10**24 + 1,
    10**37 + 3,
    MAX_DECIMAL_38 - 1,
    MAX_DECIMAL_38,
]


def draw(rng: Random) -> int:
    return rng.choice([1, -1]) * rng.choice(
        [*BOUNDARY_VALUES, rng.randrange(MAX_DECIMAL_38)]
    )


def null_on_overflow(number: int) -> int | None:
    return number if abs(number) <= MAX_DECIMAL_38 else None


def test_parse_raw_amount_accepts_only_optional_minus_and_up_to_38_ascii_digits(frame):
    valid = {
        "0": 0,
        "-0": 0,
        "007": 7,
        "-12": -12,
        str(MAX_DECIMAL_38): MAX_DECIMAL_38,
        str(-MAX_DECIMAL_38): -MAX_DECIMAL_38,
    }
    invalid = ["", "-", "+1", " 1", "1\n", "1.0", "1e3", "١٢", "0" * 39, None]
    df = frame("text string", [(text,) for text in [*valid, *invalid]])
    assert dict(
        collect_sorted_tuples(df, "text", amounts.parse_raw_amount("text"))
    ) == valid | dict.fromkeys(invalid)


def test_negate_and_abs_preserve_38_digit_precision(frame):
    number = 12345678901234567890123456789012345678
    df = frame("x decimal(38,0)", [(Decimal(-number),)])
    assert collect_sorted_tuples(df, amounts.negate("x"), amounts.abs_amount("x")) == [
        (number, number)
    ]


def test_wide_sum_and_divide_are_exact_when_partial_sums_overflow(frame):
    rng = Random(1)
    groups = [[draw(rng) for _ in range(rng.randint(1, 6))] for _ in range(400)]
    groups += [
        [MAX_DECIMAL_38, MAX_DECIMAL_38, -MAX_DECIMAL_38],
        [MAX_DECIMAL_38, 1],
        [MAX_DECIMAL_38, 1, -1],
        [-MAX_DECIMAL_38, -1, 1],
    ]
    df = frame(
        "id int, x decimal(38,0)", [(i, x) for i, xs in enumerate(groups) for x in xs]
    )
    sums_df = df.groupBy("id").agg(*aliased_columns(total=amounts.wide_sum("x")))
    result_exprs = [
        amounts.narrow("total"),
        amounts.wide_divide("total", "3"),
        amounts.wide_to_double("total"),
    ]
    for group_id, total, quotient, total_double in collect_sorted_tuples(
        sums_df, "id", *result_exprs
    ):
        expected = sum(groups[group_id])
        assert total == null_on_overflow(expected)
        assert quotient == null_on_overflow(
            abs(expected) // 3 * (1 if expected > 0 else -1)
        )
        assert math.isclose(total_double, expected, rel_tol=1e-14)


def test_wide_sum_of_nulls_is_zero(frame):
    total_df = frame("x decimal(38,0)", [(None,)]).select(
        *aliased_columns(total=amounts.wide_sum("x"))
    )
    assert collect_sorted_tuples(total_df, amounts.narrow("total")) == [(0,)]


def test_cross_difference_avoids_catastrophic_cancellation(frame):
    rng = Random(2)
    cases = [tuple(draw(rng) for _ in range(4)) for _ in range(300)]
    cases += [
        (MAX_DECIMAL_38, MAX_DECIMAL_38 - 2, MAX_DECIMAL_38 - 1, MAX_DECIMAL_38 - 1),
        (6 * 10**36, 10**30, 10**36, 6 * 10**30),
    ]
    df = frame(", ".join(f"{name} decimal(38,0)" for name in "abcd"), cases)
    limbs_df = df.select(
        "*", *aliased_columns(**{f"{name}_": amounts.to_limbs(name) for name in "abcd"})
    )
    for *factors, result in collect_sorted_tuples(
        limbs_df, *"abcd", amounts.cross_difference("a_", "b_", "c_", "d_")
    ):
        a, b, c, d = map(int, factors)
        assert math.isclose(result, a * b - c * d, rel_tol=1e-14)
