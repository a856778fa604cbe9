"""Filters and lookups on raw records, shared across jobs."""

from pyspark.sql import DataFrame

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, TX_KEY
from ledgerloom.functions.amounts import parse_raw_amount
from ledgerloom.functions.expressions import is_in
from ledgerloom.operators.lookups import lookup

# The ERC-20 events that change a balance. Deposit and Withdrawal wrap and unwrap the native coin.
BALANCE_EVENTS = ("Transfer", "Deposit", "Withdrawal")

# These call types can report a value, but never transfer it.
_NON_TRANSFER_CALL_TYPES = ("delegatecall", "callcode", "staticcall")


def filter_native_transfers(traces: DataFrame) -> DataFrame:
    """Return the successful traces that transferred a positive amount of the native coin."""
    is_transfer_type = (
        f"call_type IS NULL OR NOT {is_in('call_type', _NON_TRANSFER_CALL_TYPES)}"
    )
    return traces.filter(f"success AND value_raw > 0 AND ({is_transfer_type})")


def filter_successful_calls(traces: DataFrame) -> DataFrame:
    return traces.filter("success AND call_type = 'call'")


def filter_contract_creations(traces: DataFrame) -> DataFrame:
    return traces.filter(
        "success AND trace_type = 'create' AND contract_address IS NOT NULL"
    )


def _filter_erc20_events(
    token_events: DataFrame, event_names: tuple[str, ...]
) -> DataFrame:
    return token_events.filter(
        f"token_standard = 'erc20' AND {is_in('event_name', event_names)}"
    )


def extract_erc20_transfers(
    token_events: DataFrame, event_names: tuple[str, ...] = ("Transfer",)
) -> DataFrame:
    """Return the named ERC-20 events, keeping duplicates. An invalid ``amount_raw`` becomes null."""
    return _filter_erc20_events(token_events, event_names).selectExpr(
        *EVENT_HEADER,
        "event_name",
        "contract_address",
        "from_address",
        "to_address",
        f"{parse_raw_amount('amount_raw')} AS amount_raw",
    )


def get_invalid_erc20_transfers(token_events: DataFrame) -> DataFrame:
    """Return the distinct balance events with an invalid amount, as quarantine rows."""
    return (
        _filter_erc20_events(token_events, BALANCE_EVENTS)
        .filter(f"{parse_raw_amount('amount_raw')} IS NULL")
        .selectExpr(
            *EVENT_KEY,
            "block_time",
            "'unusable amount' AS reason",
            "amount_raw AS payload",
        )
        .distinct()
    )


def with_transaction(
    rows: DataFrame, transactions: DataFrame, how: str = "inner", **columns: str
) -> DataFrame:
    """Join each row to its transaction to add ``columns``. By default, unmatched rows are dropped.

    Deduplicate after this join rather than before it, to reuse the join's shuffle.
    """
    return lookup(rows, transactions, TX_KEY, how, **columns)
