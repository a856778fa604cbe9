"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``unix_timestamp`` depend on the session time zone. These helpers use interval
arithmetic instead, so results are the same in every session.
"""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_YEAR = 365 * SECONDS_PER_DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _truncate(time: str, unit: str) -> str:
    return f"({_EPOCH} + CAST({time} - {_EPOCH} AS INTERVAL {unit}))"


def truncate_to_minute(time: str) -> str:
    return _truncate(time, "MINUTE")


def truncate_to_hour(time: str) -> str:
    return _truncate(time, "HOUR")


def to_epoch_hour(time: str) -> str:
    """Return the number of whole hours since the Unix epoch."""
    return f"int(CAST({time} - {_EPOCH} AS INTERVAL HOUR))"


def from_epoch_hour(epoch_hour: str) -> str:
    return f"({_EPOCH} + CAST({epoch_hour} AS INTERVAL HOUR))"


def day_of(time: str) -> str:
    return f"CAST({time} AS date)"


def month_of(time: str) -> str:
    """Return the first day of the month as a date."""
    return f"trunc({day_of(time)}, 'month')"


def start_of_day(day: str) -> str:
    """Return the timestamp at the start of ``day``."""
    return f"CAST({day} AS timestamp_ntz)"


def seconds_between(start: str, end: str) -> str:
    """Return whole seconds from ``start`` to ``end``, truncated toward zero."""
    return f"CAST({end} - {start} AS bigint)"


def exact_seconds_between(start: str, end: str) -> str:
    """Return seconds from ``start`` to ``end`` as a double, including the fractional part."""
    return f"double(CAST({end} - {start} AS decimal(18,6)))"


def days_between(start: str, end: str) -> str:
    """Return whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return f"int({seconds_between(start, end)} div {SECONDS_PER_DAY})"


def to_epoch(time: str) -> str:
    return seconds_between(_EPOCH, time)


def from_epoch(seconds: str, lowest: int = 0) -> str:
    """Convert on-chain 32-bit epoch seconds to a timestamp; null outside ``[lowest, 2^32)``."""
    time = f"{_EPOCH} + bigint({seconds}) * INTERVAL 1 SECOND"
    return f"IF({seconds} >= {lowest} AND {seconds} < {2**32}, {time}, NULL)"
