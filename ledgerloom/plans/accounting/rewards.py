"""Rewards that protocols pay to their operators and users."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, ZERO_ADDRESS
from ledgerloom.functions.amounts import (
    DEFAULT_DECIMALS,
    to_token_units,
    wide_to_double,
    wide_sum,
)
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    over,
    translate,
)
from ledgerloom.functions.times import day_of
from ledgerloom.operators.calendars import expand_days
from ledgerloom.plans.prices.valuation import (
    aggregate_daily_prices,
    load_prices,
    with_daily_price,
    with_units,
    with_value,
)
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import get_malformed_events, parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_CHAIN_PROJECT_MONTH, BY_MONTH, Table

_EARNER_KEY = ("blockchain", "admin_address", "token_address")

OPERATOR_REWARDS = Table(
    "operator_rewards_daily",
    """blockchain string, admin_address string, token_address string, block_date date,
    paid_date date, token_amount double, usd_amount double""",
    key=(*_EARNER_KEY, "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)
PAYOUTS = Table(
    "reward_payouts",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, sector string,
    project string, user_address string, referrer string, is_referral boolean,
    token_address string, amount double, amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_CHAIN_PROJECT_MONTH,
)

PAYOUT_SECTORS = {
    "ReferralPaid": "referral",
    "AirdropClaimed": "airdrop",
    "ShareTraded": "social",
}
SECTOR_PAYOUTS = {
    sector: replace(PAYOUTS, name=f"{sector}_payouts")
    for sector in PAYOUT_SECTORS.values()
}


def accrue_operator_rewards(
    events: DataFrame, tokens: DataFrame, minute_prices: DataFrame
) -> DataFrame:
    """Spread each payout date's total evenly over the days since the previous payout.

    The first payout has no accrual period.
    """
    paid_amount = to_token_units(wide_to_double("total"), "decimals")
    return (
        parse_valid_events(events, "OraclePaid")
        .withColumns(column_map(admin_address="admin", paid_date=day_of("block_time")))
        .groupBy(*_EARNER_KEY, "paid_date")
        .agg(*aliased_columns(total=wide_sum("amount_raw")))
        .withColumns(
            column_map(last_paid=f"lag(paid_date) {over(_EARNER_KEY, ['paid_date'])}")
        )
        .transform(with_units, tokens, "token_address")
        .withColumns(
            column_map(token_amount=f"{paid_amount} / datediff(paid_date, last_paid)")
        )
        .transform(expand_days, "last_paid", "date_sub(paid_date, 1)")
        .transform(with_daily_price, aggregate_daily_prices(minute_prices, "max"))
        .withColumns(column_map(usd_amount="token_amount * price_usd"))
    )


def price_payouts(events: DataFrame, tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """Value payouts in USD, assign their sector and flag valid referrals.

    A referral is valid only if it paid a positive amount to a non-zero address other than the user.
    """
    is_valid_referral = (
        f"referrer NOT IN ({literal(ZERO_ADDRESS)}, user_address) AND amount_raw > 0"
    )
    return (
        parse_valid_events(events, *PAYOUT_SECTORS)
        .transform(with_value, tokens, prices, default_decimals=DEFAULT_DECIMALS)
        .withColumns(
            column_map(
                sector=translate("event_name", PAYOUT_SECTORS),
                is_referral=f"IF(sector = 'referral', {is_valid_referral}, NULL)",
            )
        )
    )


def operator_rewards_daily(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Convert lump-sum payouts to oracle operators into daily accrued rewards.

    This makes them comparable with the operators' daily gas costs.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(OPERATOR_REWARDS)
    rewards = accrue_operator_rewards(
        inputs["decoded_events"], load_tokens(inputs), inputs["minute_prices"]
    )
    return run.merge_changes(OPERATOR_REWARDS, rewards)


def reward_payouts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute the USD value of referral rewards, airdrop claims and social share trades.

    Each sector has its own table with the same schema; the result is the union of all three.
    """
    run = Run(spark, source_dir, **options)
    # Take the watermark from the table written last, as it reflects the previous run's progress.
    inputs = run.recent(list(SECTOR_PAYOUTS.values())[-1])
    events = inputs.events(*PAYOUT_SECTORS)
    run.merge(PAYOUTS.quarantine, get_malformed_events(events, *PAYOUT_SECTORS))
    payouts = price_payouts(events, load_tokens(inputs), load_prices(inputs))
    payouts = materialize(PAYOUTS.conform(payouts))
    sector_dfs = [
        run.merge(table, payouts.filter(f"sector = {literal(sector)}"))
        for sector, table in SECTOR_PAYOUTS.items()
    ]
    return reduce(DataFrame.union, sector_dfs)
