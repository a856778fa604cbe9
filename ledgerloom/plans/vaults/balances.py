"""Vault balance history, stored as validity intervals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import (
    WIDE_SUM_TYPE,
    narrow,
    negate,
    wide_add,
    wide_subtract,
    widen,
)
from ledgerloom.functions.expressions import column_map, literal
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.operators.scans import (
    next_non_null,
    last_non_null,
    running_wide_sum,
    with_running_aggregates,
)
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

VAULT_KEY = ("blockchain", "contract_address")
VAULT_EVENTS = ("VaultDeposit", "VaultWithdraw", "Reinvest")

BALANCE_INTERVALS = Table(
    "vault_balance_intervals",
    """blockchain string, tx_hash string, evt_index int, contract_address string,
    from_time timestamp_ntz, to_time timestamp_ntz, balance_raw decimal(38,0)""",
    extra=f"block_number bigint, balance {WIDE_SUM_TYPE}",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
    time_column="from_time",
)

OPEN_INTERVAL_END = datetime(2099, 12, 31)


def extract_balance_changes(events: DataFrame) -> DataFrame:
    """Return vault events with a signed ``amount``, or the vault's reported total for a reset."""
    amount_expr = f"""CASE event_name WHEN 'Reinvest' THEN total_deposits
        WHEN 'VaultDeposit' THEN amount_raw ELSE {negate("amount_raw")} END"""
    return parse_valid_events(events, *VAULT_EVENTS).selectExpr(
        *EVENT_HEADER,
        "contract_address",
        "event_name = 'Reinvest' AS is_reset",
        f"{amount_expr} AS amount",
    )


def get_opening_balances(intervals: DataFrame) -> DataFrame:
    """Return each vault's latest interval as a reset event to its balance (``WIDE_SUM_TYPE``)."""
    resets_df = intervals.withColumnRenamed("from_time", "block_time").selectExpr(
        *EVENT_HEADER, "contract_address", "true AS is_reset", "balance AS amount"
    )
    return last_per_key(resets_df, VAULT_KEY, EVENT_ORDER)


def build_balance_intervals(
    balance_changes: DataFrame, previous_intervals: DataFrame
) -> DataFrame:
    """Compute the balance after each change, along with its validity interval.

    The balance is the running sum of all changes plus a correction set by the most recent reset.
    """
    history_df = balance_changes.withColumns(
        column_map(amount=widen("amount"))
    ).unionByName(get_opening_balances(previous_intervals))
    running_totals_df = with_running_aggregates(
        materialize(history_df),
        VAULT_KEY,
        EVENT_ORDER,
        total=running_wide_sum("amount"),
        next_time=next_non_null("block_time"),
    )
    correction_expr = f"IF(is_reset, {wide_subtract('amount', 'total')}, NULL)"
    return (
        with_running_aggregates(
            materialize(running_totals_df),
            VAULT_KEY,
            EVENT_ORDER,
            correction=last_non_null(correction_expr),
        )
        .withColumns(
            column_map(
                balance=wide_add("total", "correction"),
                from_time="block_time",
                to_time=f"coalesce(next_time - INTERVAL 1 MILLISECOND, {literal(OPEN_INTERVAL_END)})",
            )
        )
        .filter("to_time >= from_time")
        .withColumns(column_map(balance_raw=narrow("balance")))
    )


def vault_balance_intervals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build each vault's balance history as validity intervals (SCD Type 2).

    A point-in-time lookup matches one row per vault. An incremental refresh closes each vault's
    open interval and inserts the new ones.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(BALANCE_INTERVALS)
    intervals_df = build_balance_intervals(
        extract_balance_changes(inputs["decoded_events"]), inputs.stored_before_window()
    )
    # A late event with the same timestamp can supersede a stored one, whose row must be deleted.
    return run.merge(
        BALANCE_INTERVALS, intervals_df, retire=inputs.in_window("from_time")
    )
