"""NFT balances and current ownership per wallet."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import ZERO_ADDRESS
from ledgerloom.functions.amounts import (
    WIDE_SUM_TYPE,
    narrow,
    negate,
    wide_sum,
    wide_total,
)
from ledgerloom.functions.expressions import column_map, literal, aliased_columns, over
from ledgerloom.functions.times import day_of
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.nft.transfers import load_nft_transfers
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

_HOLDING_KEY = ("blockchain", "wallet_address", "contract_address", "token_id")
_HOLDING_DAY_SCHEMA = """blockchain string, wallet_address string, contract_address string,
    token_id string, block_date date"""

HOLDING_CHANGES = Table(
    "nft_holding_changes",
    f"{_HOLDING_DAY_SCHEMA}, change {WIDE_SUM_TYPE}",
    key=(*_HOLDING_KEY, "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)
HOLDINGS = Table(
    "nft_holdings",
    f"""{_HOLDING_DAY_SCHEMA}, net_change decimal(38,0), amount_held decimal(38,0),
    recency_index int, is_current_owner boolean""",
    key=HOLDING_CHANGES.key,
)


def aggregate_daily_holding_changes(transfers: DataFrame) -> DataFrame:
    """Compute each holding's daily net ``change``. Mints only credit and burns only debit."""
    ledger_entries = unfold(
        transfers.filter("token_id IS NOT NULL AND amount IS NOT NULL"),
        {"wallet_address": "to_address", "gain": "amount"},
        {"wallet_address": "from_address", "gain": negate("amount")},
    )
    return (
        ledger_entries.filter(f"wallet_address != {literal(ZERO_ADDRESS)}")
        .groupBy(*_HOLDING_KEY, *aliased_columns(block_date=day_of("block_time")))
        .agg(*aliased_columns(change=wide_sum("gain")))
    )


def compute_running_holdings(changes: DataFrame) -> DataFrame:
    """Compute running balances. One row per holding and day bounds the window partition size."""
    return changes.withColumns(
        column_map(
            total=wide_total("change", over(_HOLDING_KEY, ["block_date"])),
            recency_index=f"row_number() {over(_HOLDING_KEY, ['block_date DESC'])}",
        )
    ).withColumns(
        column_map(
            net_change=narrow("change"),
            amount_held=narrow("total"),
            is_current_owner="(recency_index = 1 AND amount_held > 0) IS TRUE",
        )
    )


def nft_holdings(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each wallet's running balance of each NFT by day and flag the current owners.

    Only the daily changes are maintained incrementally, because a late-arriving transfer affects
    every subsequent balance.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(HOLDING_CHANGES)
    changes = run.merge(
        HOLDING_CHANGES, aggregate_daily_holding_changes(load_nft_transfers(inputs))
    )
    return run.report(HOLDINGS, compute_running_holdings(changes))
