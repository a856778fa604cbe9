"""Borrow, supply and flash loan ledgers for pooled lending markets."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TX_KEY
from ledgerloom.functions.amounts import DEFAULT_DECIMALS, negate, to_token_units
from ledgerloom.functions.expressions import column_map, is_in, translate
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.plans.prices.valuation import (
    load_prices,
    resolve_placeholder,
    with_price,
    with_units,
    with_value,
)
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import extract_erc20_transfers
from ledgerloom.storage.table import BY_CHAIN_PROJECT_MONTH, Table

BORROW_LEDGER = Table(
    "lending_borrow_ledger",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, project string,
    transaction_type string, loan_type string, token_address string, symbol string,
    borrower string, repayer string, amount double, amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_CHAIN_PROJECT_MONTH,
)
SUPPLY_LEDGER = Table(
    "lending_supply_ledger",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    action_name string, depositor string, token_address string, supply_change_raw decimal(38,0),
    debt_change_raw decimal(38,0), supply_change_usd double""",
    extra="project string",
    key=EVENT_KEY,
    partition_by=BY_CHAIN_PROJECT_MONTH,
)
FLASH_LOANS = Table(
    "lending_flash_loans",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, project string,
    recipient string, token_address string, amount double, fee double, amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_CHAIN_PROJECT_MONTH,
)

BORROW_EVENTS = {
    "Borrow": "borrow",
    "Repay": "repay",
    "LiquidationCall": "borrow_liquidation",
}
SUPPLY_EVENTS = ("Supply", "Withdraw")
RATE_MODES = {"1": "stable", "2": "variable"}
# Shares are rounded down, so they can fall short of the amount by less than this many raw units.
SHARE_ROUNDING_TOLERANCE = 10


def build_borrow_ledger(
    events: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return debt changes: positive for borrows, negative for repayments and liquidations."""
    return (
        parse_valid_events(events, *BORROW_EVENTS)
        .withColumns(
            column_map(
                transaction_type=translate("event_name", BORROW_EVENTS),
                loan_type=translate("rate_mode", RATE_MODES),
                token_address=resolve_placeholder("reserve"),
                borrower="user_address",
                repayer="coalesce(repayer, liquidator)",
                amount_raw=f"IF(event_name = 'Borrow', amount_raw, {negate('amount_raw')})",
            )
        )
        .transform(with_value, tokens, prices, default_decimals=DEFAULT_DECIMALS)
    )


def build_supply_ledger(
    events: DataFrame, token_events: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Split each deposit or withdrawal into a supply change and a debt change.

    The market keeps one signed balance per user. Only the positive portion is represented by
    shares, which the market mints or burns at the next event index; the remainder is debt.
    """
    supply_events = events.filter(is_in("event_name", SUPPLY_EVENTS))
    share_transfers = extract_erc20_transfers(
        only_in(token_events, supply_events, chain_join_keys("contract_address"))
    )
    next_event_join_keys = [
        *TX_KEY,
        "contract_address",
        ("evt_index + 1L", "evt_index"),
    ]
    return (
        parse_valid_events(events, *SUPPLY_EVENTS)
        .transform(
            lookup,
            share_transfers.distinct(),
            next_event_join_keys,
            shares="amount_raw",
        )
        .withColumns(
            column_map(
                is_supply="event_name = 'Supply'",
                action_name=f"""CASE
                    WHEN shares IS NULL THEN IF(is_supply, 'repay', 'borrow')
                    WHEN amount_raw >= try_add(shares, {SHARE_ROUNDING_TOLERANCE})
                        THEN IF(is_supply, 'repay + supply', 'borrow + withdraw')
                    ELSE IF(is_supply, 'supply', 'withdraw') END""",
                supply_change_raw=f"""CASE WHEN shares IS NULL THEN 0 WHEN is_supply THEN shares
                    ELSE {negate("least(amount_raw, shares)")} END""",
                debt_change_raw="""IF(is_supply,
                    try_subtract(supply_change_raw, amount_raw),
                    try_add(supply_change_raw, amount_raw))""",
                depositor="user_address",
                token_address="reserve",
            )
        )
        .transform(
            with_value, tokens, prices, "reserve", "supply_change_raw", DEFAULT_DECIMALS
        )
        .withColumnRenamed("amount_usd", "supply_change_usd")
    )


def extract_flash_loan_events(events: DataFrame) -> DataFrame:
    """Return deduplicated flash loan events with a positive amount."""
    return parse_valid_events(events, "FlashLoan").filter("amount_raw > 0")


def build_flash_loan_ledger(
    events: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return flash loans with the amount and fee in token units and the amount in USD."""
    return (
        extract_flash_loan_events(events)
        .withColumns(
            column_map(
                token_address=resolve_placeholder("reserve"), recipient="user_address"
            )
        )
        .transform(with_units, tokens, "token_address", DEFAULT_DECIMALS)
        .transform(with_price, prices, "token_address")
        .withColumns(
            column_map(
                amount=to_token_units("amount_raw", "decimals"),
                fee=to_token_units("premium", "decimals"),
                amount_usd="amount * price_usd",
            )
        )
    )


def lending_borrow_ledger(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record every change in borrower debt with its USD value.

    Amounts are signed, so summing them per borrower gives the outstanding principal.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(BORROW_LEDGER)
    events = inputs.screened_events(*BORROW_EVENTS)
    return run.merge(
        BORROW_LEDGER,
        build_borrow_ledger(events, load_tokens(inputs), load_prices(inputs)),
    )


def lending_supply_ledger(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record the supply and debt portions of each deposit or withdrawal.

    The market reports both in a single event.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(SUPPLY_LEDGER)
    events = inputs.screened_events(*SUPPLY_EVENTS)
    ledger = build_supply_ledger(
        events, inputs["token_events"], load_tokens(inputs), load_prices(inputs)
    )
    return run.merge(SUPPLY_LEDGER, ledger)


def lending_flash_loans(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record flash loans, which are borrowed and repaid within one transaction.

    They need no collateral and leave no debt, so they are excluded from the borrow ledger.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(FLASH_LOANS)
    events = inputs.screened_events("FlashLoan")
    return run.merge(
        FLASH_LOANS,
        build_flash_loan_ledger(events, load_tokens(inputs), load_prices(inputs)),
    )
