"""Atomic arbitrage: single-transaction trade loops that return to the start token without loss."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.chains import EVENT_KEY, TX_KEY
from ledgerloom.functions.amounts import negate, wide_to_double, wide_sum
from ledgerloom.functions.expressions import (
    column_map,
    aliased_columns,
    over,
    struct_of,
)
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.dex.base_trades import load_base_trades
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

ARBITRAGES = Table(
    "dex_atomic_arbitrages",
    """blockchain string, tx_hash string, evt_index int, loop_number int, step_number int,
    pool_address string, token_sold_address string, token_bought_address string,
    token_sold_amount_raw decimal(38,0), token_bought_amount_raw decimal(38,0), tx_from string""",
    extra="block_time timestamp_ntz",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

# A loop needs an opening trade, an intermediate trade and a closing trade.
MIN_LOOP_LENGTH = 3

_TRADE_COLUMNS = (
    "evt_index",
    "block_time",
    "pool_address",
    "token_sold_address",
    "token_bought_address",
    "token_sold_amount_raw",
    "token_bought_amount_raw",
    "tx_from",
)


def _make_find_loops_udf() -> Callable[[str, str], Column]:
    """Build an Arrow UDF that maps a route's sold and bought tokens to [first, last] loop indices.

    A loop consists of an opening trade, intermediate trades that each sell the token the previous
    trade bought, and closing trades that buy the token the opening trade sold. Intermediate trades
    are matched greedily, then closing trades, and loops don't overlap. The function is nested so
    that it is pickled by value and executors don't need the package installed.
    """

    def find_loops(sold: list[str], bought: list[str]) -> list[list[int]]:
        buy_positions = defaultdict(list)
        for position, token in enumerate(bought):
            buy_positions[token].append(position)
        path_ends = list(range(len(sold)))
        for position in reversed(range(len(sold) - 1)):
            if sold[position + 1] == bought[position]:
                path_ends[position] = path_ends[position + 1]

        loops, start = [], 0
        while start < len(sold):
            closing_positions = buy_positions[sold[start]]
            reachable_count = bisect_right(closing_positions, path_ends[start] + 1)
            if reachable_count and closing_positions[reachable_count - 1] >= start + 2:
                end = closing_positions[reachable_count - 1]
                while end + 1 < len(sold) and bought[end + 1] == sold[start]:
                    end += 1
                loops.append([start, end])
                start = end
            start += 1
        return loops

    return F.udf(find_loops, "array<array<int>>", useArrow=True)


def build_lossless_routes(base_trades: DataFrame) -> DataFrame:
    """Build each transaction's ``route`` from its trades between tokens with no net loss.

    After a single shuffle, all work is per transaction, so group size is bounded by the chain's
    transaction size limit.
    """
    candidate_trades = base_trades.selectExpr(
        *TX_KEY,
        f"{struct_of(*_TRADE_COLUMNS)} AS trade",
        f"count(*) {over(TX_KEY)} AS trades",
    ).filter(f"trades >= {MIN_LOOP_LENGTH}")
    flows = unfold(
        candidate_trades,
        {
            "token": "trade.token_bought_address",
            "gain": "trade.token_bought_amount_raw",
        },
        {
            "token": "trade.token_sold_address",
            "gain": negate("trade.token_sold_amount_raw"),
        },
    )
    return (
        flows.withColumns(column_map(net=wide_sum("gain", over([*TX_KEY, "token"]))))
        .groupBy(*TX_KEY, "trade")
        .agg(*aliased_columns(worst_net=f"min({wide_to_double('net')})"))
        .filter("worst_net >= 0")
        .groupBy(*TX_KEY)
        .agg(*aliased_columns(route="sort_array(collect_list(trade))"))
        .filter(f"size(route) >= {MIN_LOOP_LENGTH}")
    )


def find_arbitrages(base_trades: DataFrame) -> DataFrame:
    """Return arbitrage trades, numbered by loop within a transaction and by step within a loop."""
    loops = _make_find_loops_udf()(
        "route.token_sold_address", "route.token_bought_address"
    )
    steps_expr = "slice(route, bounds[0] + 1, bounds[1] - bounds[0] + 1)"
    return (
        build_lossless_routes(base_trades)
        .select(*TX_KEY, "route", F.posexplode(loops).alias("loop_index", "bounds"))
        .selectExpr(
            *TX_KEY, "loop_index", f"posexplode({steps_expr}) AS (step_index, trade)"
        )
        .selectExpr(
            *TX_KEY,
            "trade.*",
            "loop_index + 1 AS loop_number",
            "step_index + 1 AS step_number",
        )
    )


def dex_atomic_arbitrages(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Detect atomic arbitrage: trade loops within one transaction that have no net loss.

    This volume comes from arbitrage bots, not organic demand. Returns one row per trade in a loop.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(ARBITRAGES)
    # A late-arriving swap can invalidate a stored loop by revealing a net loss.
    arbitrages = find_arbitrages(load_base_trades(inputs))
    return run.merge(ARBITRAGES, arbitrages, retire=inputs.in_window())
