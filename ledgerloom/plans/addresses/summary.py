"""Age, recency and activity metrics per sender."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    tier_label,
)
from ledgerloom.functions.times import day_of, days_between
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

SENDER_DAYS = Table(
    "sender_days",
    """blockchain string, address string, block_date date, tx_count bigint,
    first_time timestamp_ntz, last_time timestamp_ntz, fees_raw double""",
    key=("blockchain", "address", "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)
ADDRESS_SUMMARY = Table(
    "address_summary",
    """blockchain string, address string, tx_count bigint, age_days int, recency_days int,
    age_band int, recency_band int, usage_frequency string, gas_spent double""",
    key=("blockchain", "address"),
)

LOOKBACK_DAYS = 7
DAY_BANDS = (7, 30, 91, 365, 730, 1095, 1460, 1825)
# Maximum average number of days per action for each frequency label.
CADENCES = {"Daily": 1, "Weekly": 7, "Monthly": 30, "Yearly": 365}


def cadence_label(daily_rate: str, suffix: str) -> str:
    """Build an expression that maps actions per day to a label such as 'Weekly User'."""
    thresholds = [
        (1 / days, f"{cadence} {suffix}") for cadence, days in CADENCES.items()
    ]
    return tier_label(daily_rate, thresholds, below="Sparse Trader")


def _day_band(days: str) -> str:
    return tier_label(
        days, [(band, band) for band in DAY_BANDS], below=0, inclusive=False
    )


def sender_days(transactions: DataFrame) -> DataFrame:
    """Aggregate daily totals per sender. System transactions (zero gas price) incur no fees."""
    group_columns = aliased_columns(
        address="from_address", block_date=day_of("block_time")
    )
    return transactions.groupBy("blockchain", *group_columns).agg(
        *aliased_columns(
            tx_count="count(*)",
            first_time="min(block_time)",
            last_time="max(block_time)",
            fees_raw="sum(IF(gas_price = 0, 0, double(gas_used) * gas_price + nvl(l1_fee, 0)))",
        )
    )


def summarise_senders(daily_totals: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate daily totals into one profile per sender as of ``run_time``."""
    as_of = literal(run_time)
    return (
        daily_totals.groupBy(*ADDRESS_SUMMARY.key)
        .agg(
            *aliased_columns(
                tx_count="sum(tx_count)",
                age_days=days_between("min(first_time)", "max(last_time)"),
                recency_days=days_between("max(last_time)", as_of),
                days_known=days_between("min(first_time)", as_of),
                gas_spent=to_token_units("sum(fees_raw)"),
            )
        )
        .withColumns(
            column_map(
                age_band=_day_band("age_days"),
                recency_band=_day_band("recency_days"),
                usage_frequency=f"""CASE
                    WHEN days_known = 0 THEN 'First Time User'
                    WHEN tx_count = 1 THEN 'One Time User'
                    ELSE {cadence_label("try_divide(tx_count, days_known)", "User")} END""",
            )
        )
    )


def address_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Profile each sender by age, recency and transaction frequency.

    An incremental refresh recomputes only senders active in the last seven days, so recency for
    other senders is as of their last update. It uses stored daily totals to avoid rescanning
    historical transactions.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(ADDRESS_SUMMARY, LOOKBACK_DAYS)
    daily_totals = run.merge(SENDER_DAYS, sender_days(inputs["chain_transactions"]))
    active_sender_totals = inputs.touched(
        daily_totals, ADDRESS_SUMMARY.key, "last_time"
    )
    return run.merge(
        ADDRESS_SUMMARY, summarise_senders(active_sender_totals, run.run_time)
    )
