"""Voting power from locked tokens, which decays linearly to zero at lock expiry."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_ORDER
from ledgerloom.functions.amounts import (
    negate,
    to_token_units,
    wide_to_double,
    wide_sum,
    wide_total,
)
from ledgerloom.functions.expressions import (
    column_map,
    aliased_columns,
    over,
    struct_of,
)
from ledgerloom.functions.times import SECONDS_PER_DAY, SECONDS_PER_YEAR, day_of
from ledgerloom.operators.calendars import fill_days
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_MONTH, Table

LOCK_KEY = ("blockchain", "contract_address", "wallet_address")

LOCK_BALANCES = Table(
    "vote_lock_balances",
    """blockchain string, contract_address string, wallet_address string, block_date date,
    locked_amount double, unlock_epoch decimal(38,0), voting_power double""",
    key=(*LOCK_KEY, "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)

PROJECTION_HORIZON = timedelta(days=365)


def compute_lock_states(events: DataFrame) -> DataFrame:
    """Compute each lock's end-of-day balance and unlock time for every day with an event.

    Days before the lock's first deposit are excluded.
    """
    is_deposit = "event_name = 'LockDeposit'"
    deposit_struct = struct_of(*EVENT_ORDER, "unlock_time")
    running_window = over(LOCK_KEY, ["block_date"])
    return (
        parse_valid_events(events, "LockDeposit", "LockWithdraw")
        .withColumns(
            column_map(
                wallet_address="user_address",
                block_date=day_of("block_time"),
                change=f"IF({is_deposit}, amount_raw, {negate('amount_raw')})",
            )
        )
        .groupBy(*LOCK_BALANCES.key)
        .agg(
            *aliased_columns(
                change=wide_sum("change"),
                deposit=f"max({deposit_struct}) FILTER (WHERE {is_deposit})",
            )
        )
        .withColumns(
            column_map(
                locked=wide_total("change", running_window),
                unlock_epoch=f"(max(deposit) {running_window}).unlock_time",
            )
        )
        .filter("unlock_epoch IS NOT NULL")
        .select(
            *LOCK_BALANCES.key,
            "unlock_epoch",
            *aliased_columns(locked_amount=to_token_units(wide_to_double("locked"))),
        )
    )


def project_voting_power(lock_states: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill lock states through ``end_date`` and compute daily voting power.

    One token with one year of lock time remaining is worth one vote.
    """
    day_end = f"bigint(unix_date(block_date) + 1) * {SECONDS_PER_DAY}"
    years_left = f"greatest(unlock_second - {day_end}, 0) / {SECONDS_PER_YEAR}"
    return (
        lock_states.withColumns(column_map(unlock_second="double(unlock_epoch)"))
        .transform(fill_days, LOCK_KEY, end_date)
        .withColumns(
            column_map(voting_power=f"greatest(locked_amount, 0) * {years_left}")
        )
    )


def vote_lock_balances(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Project each wallet's locked balance and voting power to one year after the run date.

    Rows for future dates assume that no lock is renewed.
    """
    run = Run(spark, source_dir, **options)
    lock_states = compute_lock_states(run.source("decoded_events"))
    return run.report(
        LOCK_BALANCES,
        project_voting_power(lock_states, run.run_date + PROJECTION_HORIZON),
    )
