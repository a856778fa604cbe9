"""Aggregator swaps and batch auction trades in a common schema.

These orders execute against liquidity pools, so they are stored separately from DEX trades to
avoid double-counting volume.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TRACE_KEY
from ledgerloom.functions.expressions import column_map
from ledgerloom.plans.dex.trades import SIDES, TOKEN_PAIR
from ledgerloom.plans.prices.valuation import (
    load_prices,
    resolve_placeholder,
    with_value,
)
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.plans.routing.aggregators import load_aggregator_swaps
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_MONTH, Table

AGGREGATOR_TRADES = Table(
    "aggregator_trades",
    """blockchain string, tx_hash string, evt_index int, trace_index int, block_time timestamp_ntz,
    project string, order_kind string, taker string, token_pair string,
    token_bought_address string, token_bought_amount double, token_sold_address string,
    token_sold_amount double, amount_usd double""",
    key=(*EVENT_KEY, "trace_index"),
    partition_by=BY_MONTH,
)

_SHARED_COLUMNS = (
    "block_time",
    "project",
    "taker",
    "amount_usd",
    *(
        f"token_{side}_{field}"
        for side in SIDES
        for field in ("address", "symbol", "amount")
    ),
)


def normalize_auction_trades(
    events: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Map auction trades to the swap schema, using the greater of the two sides' USD values."""
    orders = parse_valid_events(events, "AuctionTrade")
    for side, prefix in (("bought", "buy"), ("sold", "sell")):
        renames = {
            field: f"token_{side}_{field}" for field in ("address", "symbol", "amount")
        }
        orders = (
            orders.withColumns(
                column_map(address=resolve_placeholder(f"{prefix}_token"))
            )
            .transform(with_value, tokens, prices, "address", f"{prefix}_amount")
            .withColumnsRenamed({**renames, "amount_usd": f"{side}_usd"})
        )
    return orders.withColumns(
        column_map(taker="owner", amount_usd="greatest(bought_usd, sold_usd)")
    )


def union_aggregator_trades(swaps: DataFrame, auction_trades: DataFrame) -> DataFrame:
    """Union swaps (keyed by trace) with auction trades (keyed by event)."""
    swap_orders = swaps.selectExpr(*TRACE_KEY, *_SHARED_COLUMNS, "'swap' AS order_kind")
    auction_orders = auction_trades.selectExpr(
        *EVENT_KEY, *_SHARED_COLUMNS, "'auction' AS order_kind"
    )
    orders = swap_orders.unionByName(auction_orders, allowMissingColumns=True)
    return orders.withColumns(column_map(token_pair=TOKEN_PAIR))


def aggregator_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert aggregator swaps and batch auction trades into one table with USD values.

    This supports comparing volume across venues that route orders instead of holding liquidity.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(AGGREGATOR_TRADES)
    auction_trades = normalize_auction_trades(
        inputs["decoded_events"], load_tokens(inputs), load_prices(inputs)
    )
    return run.merge(
        AGGREGATOR_TRADES,
        union_aggregator_trades(load_aggregator_swaps(inputs), auction_trades),
    )
