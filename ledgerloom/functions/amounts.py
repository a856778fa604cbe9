"""Exact arithmetic on raw token amounts.

A raw amount is a ``decimal(38,0)``. The built-in operators have two problems at that precision:
unary minus and ``abs`` round to 34 digits, and a sum fails as soon as a partial result overflows,
even if the total fits. Sums therefore use a *wide* accumulator, a struct of ``high`` and ``low``
representing ``high * 10^24 + low``, which is narrowed to a raw amount once at the end.
"""

RAW_AMOUNT_TYPE = "decimal(38,0)"
WIDE_SUM_TYPE = f"struct<high: {RAW_AMOUNT_TYPE}, low: {RAW_AMOUNT_TYPE}>"
DEFAULT_DECIMALS = 18

_WIDE_BASE = 10**24
_LIMB_BASE = 10**13


def parse_raw_amount(text: str) -> str:
    """Parse ``text`` as a raw amount; null unless it is an optional minus sign and 1-38 digits."""
    return rf"IF({text} RLIKE r'^-?[0-9]{{1,38}}\z', try_cast({text} AS {RAW_AMOUNT_TYPE}), NULL)"


def raw(number: str) -> str:
    return f"CAST({number} AS {RAW_AMOUNT_TYPE})"


def negate(amount: str) -> str:
    """Negate an amount, preserving all 38 digits of precision."""
    return f"(0 - {amount})"


def abs_amount(amount: str) -> str:
    """Return the absolute value, preserving all 38 digits of precision."""
    return f"IF({amount} < 0, {negate(amount)}, {amount})"


def to_token_units(amount: str, decimals: str | int = DEFAULT_DECIMALS) -> str:
    """Convert a raw amount to token units."""
    return f"try_divide(double({amount}), pow(10, {decimals}))"


def _build_wide(high: str, low: str) -> str:
    return f"named_struct('high', {raw(f'nvl({high}, 0)')}, 'low', {raw(f'nvl({low}, 0)')})"


def _split_high_low(amount: str) -> tuple[str, str]:
    # Fast path: most amounts are below the base and can skip two slow divisions and an addition.
    is_large = f"({amount} >= {_WIDE_BASE} OR {amount} <= -{_WIDE_BASE})"
    high = f"IF({is_large}, {amount} div {_WIDE_BASE}, NULL)"
    return high, f"IF({is_large}, {amount} % {_WIDE_BASE}, {amount})"


def _sum_parts(high: str, low: str, window: str) -> str:
    return _build_wide(f"sum({raw(high)}) {window}", f"sum({raw(low)}) {window}")


def _truncating_divide(dividend: str, divisor: str | int) -> str:
    """Divide and truncate, for quotients of up to 32 digits; ``div`` is limited to 64 bits."""
    return raw(f"({dividend} - {dividend} % {divisor}) / {divisor}")


def _align_part_signs(wide: str) -> tuple[str, str]:
    """Return equivalent high and low parts without opposite signs, with ``|low| < 2 * base``."""
    high = f"({wide}.high + {wide}.low div {_WIDE_BASE})"
    borrow = f"int(sign({high}))"
    return (
        f"({high} - {borrow})",
        f"({borrow} * {_WIDE_BASE} + {wide}.low % {_WIDE_BASE})",
    )


def widen(amount: str) -> str:
    """Convert a raw amount to a wide sum, treating null as 0."""
    return _build_wide(*_split_high_low(amount))


def wide_sum(amount: str, window: str = "") -> str:
    """Aggregate raw amounts into a wide sum over a group or window. Empty input sums to 0."""
    return _sum_parts(*_split_high_low(amount), window)


def wide_total(wide: str, window: str = "") -> str:
    """Re-aggregate wide sums over a group or window."""
    return _sum_parts(f"IF({wide}.high = 0, NULL, {wide}.high)", f"{wide}.low", window)


def _combine(left: str, operator: str, right: str) -> str:
    return _build_wide(
        f"coalesce({left}.high, 0) {operator} coalesce({right}.high, 0)",
        f"coalesce({left}.low, 0) {operator} coalesce({right}.low, 0)",
    )


def wide_add(left: str, right: str) -> str:
    """Add two wide sums, treating null as 0."""
    return _combine(left, "+", right)


def wide_subtract(left: str, right: str) -> str:
    """Subtract one wide sum from another, treating null as 0."""
    return _combine(left, "-", right)


def narrow(wide: str) -> str:
    """Convert a wide sum to a raw amount; null if it exceeds 38 digits."""
    high, low = _align_part_signs(wide)
    return f"IF({wide}.high = 0, {wide}.low, try_add(try_multiply({high}, {_WIDE_BASE}), {low}))"


def wide_to_double(wide: str) -> str:
    """Convert a wide sum to a double. Rounding never changes its sign or whether it is zero."""
    return f"coalesce(double({narrow(wide)}), double({wide}.high) * {_WIDE_BASE} + {wide}.low)"


def wide_divide(wide: str, count: str) -> str:
    """Divide a wide sum by a positive count and truncate; null if the result exceeds 38 digits."""
    high, low = _align_part_signs(wide)
    remainder = f"({high} % {count} * {_WIDE_BASE} + {low})"
    quotient = f"try_add(try_multiply({_truncating_divide(high, count)}, {_WIDE_BASE}), {_truncating_divide(remainder, count)})"
    return f"IF({count} = 1 AND {wide}.high = 0, {wide}.low, {quotient})"


def to_limbs(amount: str) -> str:
    """Split a raw amount into three base-10^13 limbs with its sign, least significant first."""
    low = f"bigint({amount} % {_LIMB_BASE})"
    middle = f"({amount} % {_LIMB_BASE**2}) div {_LIMB_BASE}"
    return f"array({low}, {middle}, {amount} div {_LIMB_BASE**2})"


def cross_difference(a: str, b: str, c: str, d: str) -> str:
    """Compute ``a * b - c * d`` as a double, avoiding catastrophic cancellation.

    The operands are ``to_limbs`` arrays, and their products have up to 76 digits. The difference is
    accumulated limb by limb and is exact while it fits in a decimal. Once it overflows, the
    remaining limbs are too small to cause cancellation.
    """
    coefficients = (
        " + ".join(
            f"{raw(f'{a}[{i}]')} * {b}[{power - i}] - {raw(f'{c}[{i}]')} * {d}[{power - i}]"
            for i in range(max(0, power - 2), min(power, 2) + 1)
        )
        for power in (4, 3, 2, 1, 0)
    )
    return f"""aggregate(
        array({", ".join(coefficients)}),
        named_struct('exact', {raw("0")}, 'rounded', 0D),
        (sofar, digit) -> named_struct(
            'exact', try_add(try_multiply(sofar.exact, {_LIMB_BASE}), digit),
            'rounded', coalesce(double(sofar.exact), sofar.rounded) * {_LIMB_BASE} + digit),
        sofar -> coalesce(double(sofar.exact), sofar.rounded))"""
