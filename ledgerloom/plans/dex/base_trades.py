"""Swap events from v2 and v3 pools, normalised to a common trade schema."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY
from ledgerloom.functions.amounts import abs_amount, parse_raw_amount
from ledgerloom.functions.expressions import aliased_columns, struct_of
from ledgerloom.operators.lookups import lookup, not_in, chain_join_keys
from ledgerloom.operators.reshape import computed_once
from ledgerloom.plans.dex.pools import load_pools
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.table import BY_MONTH_CHAIN_PROJECT, Table

BASE_TRADES = Table(
    "dex_base_trades",
    """blockchain string, tx_hash string, evt_index int, block_number bigint,
    block_time timestamp_ntz, project string, pool_version string, pool_address string,
    token_bought_address string, token_sold_address string, token_bought_amount_raw decimal(38,0),
    token_sold_amount_raw decimal(38,0), taker string, maker string, tx_from string,
    tx_to string""",
    extra="amount_decimals int",
    key=EVENT_KEY,
    partition_by=BY_MONTH_CHAIN_PROJECT,
)

# Maps each parsed amount column to its source column in the swap event.
_AMOUNTS = {
    "in0": "amount0_in",
    "in1": "amount1_in",
    "out0": "amount0_out",
    "out1": "amount1_out",
    "net0": "amount0",
    "net1": "amount1",
}

_REJECTION_REASON = """CASE
    WHEN pool_version IS NULL THEN 'unknown pool'
    WHEN pool_version NOT IN ('2', '3') THEN 'unsupported pool version'
    WHEN pool_version = '3' THEN IF(net0 IS NULL OR net1 IS NULL, 'unusable amount', NULL)
    WHEN in0 IS NULL OR in1 IS NULL OR out0 IS NULL OR out1 IS NULL THEN 'unusable amount'
    WHEN least(in0, in1, out0, out1) < 0 THEN 'negative amount'
END"""


def _join_swaps_to_pools(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    return lookup(
        swaps.withColumnRenamed("contract_address", "pool_address"),
        pools,
        chain_join_keys("pool_address"),
        project="project",
        pool_version="pool_version",
        tokens="tokens",
        amount_decimals="amount_decimals",
    ).transform(
        computed_once,
        **{alias: parse_raw_amount(col) for alias, col in _AMOUNTS.items()},
    )


def normalise_swaps(
    swaps: DataFrame, pools: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Convert valid swaps into deduplicated trades with a bought and a sold side.

    Version 2 reports separate input and output amounts. Version 3 reports one signed amount per
    token, negative for the token that left the pool.
    """
    return (
        _join_swaps_to_pools(swaps, pools)
        .filter(f"{_REJECTION_REASON} IS NULL")
        .selectExpr(
            "*",
            "pool_version = '2' AS is_v2",
            "IF(pool_version = '2', out0 != 0, net0 < 0) AS buys0",
            "IF(pool_version = '2', in0 != 0 AND out1 != 0, net0 >= 0) AS sells0",
        )
        .select(
            *EVENT_HEADER,
            "project",
            "pool_version",
            "pool_address",
            "amount_decimals",
            *aliased_columns(
                token_bought_address="IF(buys0, tokens[0], tokens[1])",
                token_sold_address="IF(sells0, tokens[0], tokens[1])",
                token_bought_amount_raw=abs_amount(
                    "IF(is_v2, IF(buys0, out0, out1), IF(buys0, net0, net1))"
                ),
                token_sold_amount_raw=abs_amount(
                    "IF(is_v2, IF(sells0, in0, in1), IF(sells0, net0, net1))"
                ),
                taker="recipient",
                maker="IF(is_v2, pool_address, NULL)",
            ),
        )
        .transform(
            with_transaction, transactions, tx_from="from_address", tx_to="to_address"
        )
        .distinct()
    )


def get_rejected_swaps(
    swaps: DataFrame, pools: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return quarantine rows for the swaps that have no matching trade."""
    return (
        _join_swaps_to_pools(not_in(swaps, trades, EVENT_KEY), pools)
        .selectExpr(
            *EVENT_KEY,
            "block_time",
            f"coalesce({_REJECTION_REASON}, 'missing transaction') AS reason",
            f"to_json({struct_of(*_AMOUNTS.values())}) AS payload",
        )
        .distinct()
    )


def load_base_trades(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        BASE_TRADES,
        lambda: normalise_swaps(
            inputs["swap_events"], load_pools(inputs), inputs["chain_transactions"]
        ),
    )


def dex_base_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Normalise swap events into trades with the bought token, sold token and counterparties.

    Amounts stay raw and unpriced, so corrections to prices or the token registry never invalidate
    this table. Rejected swaps are quarantined with a rejection reason.
    """
    run = Run(spark, source_dir, **options)
    run.merge(BASE_TRADES, load_base_trades(run.recent_days(BASE_TRADES)))

    inputs = run.recent(BASE_TRADES.quarantine)
    trades = run.stored(BASE_TRADES).read(inputs.since)
    rejected_swaps = get_rejected_swaps(
        inputs["swap_events"], load_pools(inputs), trades
    )
    # A swap is removed from quarantine once its missing pool or transaction arrives.
    run.merge(BASE_TRADES.quarantine, rejected_swaps, retire=inputs.in_window())
    return run.read(BASE_TRADES)
