"""Protocol fee revenue collected from pools."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import narrow, to_token_units, wide_sum
from ledgerloom.functions.expressions import column_map, aliased_columns, tier_label
from ledgerloom.functions.times import day_of
from ledgerloom.plans.prices.valuation import (
    aggregate_daily_prices,
    with_daily_price,
    with_units,
)
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import Table

FEE_REVENUE = Table(
    "protocol_fee_revenue",
    """blockchain string, pool_address string, token_address string, block_date date,
    amount_raw decimal(38,0), amount double, fee_usd double, treasury_share double,
    treasury_revenue_usd double""",
    key=("blockchain", "pool_address", "token_address", "block_date"),
)

# Pairs of (effective date, treasury share of fees).
Schedule = Sequence[tuple[date, float]]
TREASURY_SCHEDULE: Schedule = (
    (date.min, 0.25),
    (date(2024, 2, 8), 0.35),
    (date(2024, 2, 20), 0.175),
)


def compute_daily_fee_revenue(
    events: DataFrame, tokens: DataFrame, minute_prices: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute daily protocol fees and treasury revenue per pool and token.

    Fees accrue throughout the day, so they are valued at the daily average price.
    """
    return (
        parse_valid_events(events, "ProtocolFee")
        .withColumns(
            column_map(pool_address="contract_address", block_date=day_of("block_time"))
        )
        .groupBy(*FEE_REVENUE.key)
        .agg(*aliased_columns(total=wide_sum("amount_raw")))
        .transform(with_units, tokens, "token_address")
        .transform(with_daily_price, aggregate_daily_prices(minute_prices, "avg"))
        .withColumns(
            column_map(
                amount_raw=narrow("total"),
                amount=to_token_units("amount_raw", "decimals"),
                fee_usd="amount * price_usd",
                treasury_share=tier_label(
                    "block_date",
                    [(start_date, float(share)) for start_date, share in schedule],
                ),
                treasury_revenue_usd="fee_usd * treasury_share",
            )
        )
    )


def protocol_fee_revenue(
    spark: SparkSession,
    source_dir: str,
    schedule: Schedule = TREASURY_SCHEDULE,
    **options
) -> DataFrame:
    """Compute the USD value of each pool's daily protocol fees and the treasury's share.

    Governance can change the share; ``schedule`` lists each share with its effective date.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(FEE_REVENUE)
    revenue = compute_daily_fee_revenue(
        inputs["decoded_events"], load_tokens(inputs), inputs["minute_prices"], schedule
    )
    return run.replace(FEE_REVENUE, revenue)
