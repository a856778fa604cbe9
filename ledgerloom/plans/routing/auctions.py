"""Batch auctions, in which a solver settles many limit orders in one transaction."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TX_KEY
from ledgerloom.functions.amounts import cross_difference, to_limbs, parse_raw_amount
from ledgerloom.functions.expressions import column_map, aliased_columns, is_in, over
from ledgerloom.functions.json_text import parse_json_object
from ledgerloom.functions.times import from_epoch
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.reshape import computed_once, first_per_key
from ledgerloom.plans.network.gas import EXECUTION_FEE
from ledgerloom.plans.prices.valuation import load_prices, with_coin_price, with_value
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import decode, parse_valid_events
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.table import BY_MONTH, Table

AUCTION_TRADES = Table(
    "auction_trades",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, order_uid string,
    order_type string, partial_fill boolean, fill_proportion double, valid_to timestamp_ntz,
    usd_value double, surplus_usd double""",
    extra="solver string",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
AUCTION_BATCHES = Table(
    "auction_batches",
    """blockchain string, tx_hash string, solver string, num_trades bigint, batch_value_usd double,
    unwraps bigint, token_approvals bigint, dex_swaps bigint, tx_cost_usd double,
    call_data_bytes int""",
    extra="block_time timestamp_ntz",
    key=TX_KEY,
    partition_by=BY_MONTH,
)

# Selectors for withdraw(amount) on the wrapped coin and approve(spender, amount) on a token.
UNWRAP_SELECTOR = "0x2e1a7d4d"
APPROVE_SELECTOR = "0x095ea7b3"

_ORDER_FIELD_ALIASES = {
    "sellAmount": "sell_limit",
    "buyAmount": "buy_limit",
    "validTo": "expiry",
    "flags": "flags",
}


def parse_settled_orders(events: DataFrame) -> DataFrame:
    """Return the valid orders in each transaction's first settlement, with their array ``position``."""
    settlements = parse_valid_events(events, "Settlement").select(
        *EVENT_KEY, "solver", "orders"
    )
    order_columns = {
        column: parse_raw_amount(f"terms.{field}")
        for field, column in _ORDER_FIELD_ALIASES.items()
    }
    return (
        first_per_key(settlements, TX_KEY, ["evt_index"])
        .selectExpr(*TX_KEY, "solver", "posexplode(orders) AS (position, text)")
        .transform(
            computed_once,
            terms=parse_json_object(
                "text", dict.fromkeys(_ORDER_FIELD_ALIASES, "string")
            ),
        )
        .select(*TX_KEY, "solver", "position", *aliased_columns(**order_columns))
        .filter(" AND ".join(f"{column} >= 0" for column in order_columns))
    )


def match_orders(events: DataFrame, tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """Join trades to orders by position and compare each fill with its order's limits.

    Positions are assigned before malformed trades are dropped, so later trades stay aligned.
    """
    trades = (
        decode(events, "AuctionTrade")
        .drop("params")
        .distinct()
        .withColumns(
            column_map(position=f"row_number() {over(TX_KEY, ['evt_index'])} - 1")
        )
        .filter("problem IS NULL")
        .join(parse_settled_orders(events), [*TX_KEY, "position"])
    )
    for side in ("sell", "buy"):
        trades = with_value(trades, tokens, prices, f"{side}_token", f"{side}_amount")
        trades = trades.withColumnRenamed("amount_usd", f"{side}_usd").drop(
            "symbol", "amount"
        )

    factors = ("buy_amount", "sell_limit", "sell_amount", "buy_limit")
    surplus_numerator = cross_difference(*(f"{factor}_limbs" for factor in factors))
    limb_columns = {f"{factor}_limbs": to_limbs(factor) for factor in factors}
    return computed_once(trades, **limb_columns).withColumns(
        column_map(
            order_type="IF(flags % 2 = 0, 'SELL', 'BUY')",
            partial_fill="flags % 4 >= 2",
            fill_proportion="""IF(order_type = 'SELL',
                try_divide(double(sell_amount), double(sell_limit)),
                try_divide(double(buy_amount), double(buy_limit)))""",
            valid_to=from_epoch("expiry"),
            usd_value="greatest(sell_usd, buy_usd)",
            surplus_usd=f"usd_value * try_divide({surplus_numerator}, double(buy_amount) * sell_limit)",
        )
    )


def summarise_batches(
    trades: DataFrame, events: DataFrame, transactions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate auction trades per transaction, dropping those with no match in ``transactions``."""
    count_exprs = {
        "unwraps": f"count_if(selector = '{UNWRAP_SELECTOR}')",
        "token_approvals": f"count_if(selector = '{APPROVE_SELECTOR}')",
        "dex_swaps": f"count_if(NOT {is_in('selector', [UNWRAP_SELECTOR, APPROVE_SELECTOR])})",
    }
    interaction_counts = (
        parse_valid_events(events, "Interaction")
        .groupBy(*TX_KEY)
        .agg(*aliased_columns(**count_exprs))
    )
    return (
        trades.groupBy(*TX_KEY, "solver")
        .agg(*aliased_columns(num_trades="count(*)", batch_value_usd="sum(usd_value)"))
        .transform(
            lookup, interaction_counts, TX_KEY, **{name: name for name in count_exprs}
        )
        .fillna(0, list(count_exprs))
        .transform(
            with_transaction,
            transactions,
            block_time="block_time",
            tx_fee=EXECUTION_FEE,
            call_data_bytes="length(call_data)",
        )
        .transform(with_coin_price, prices)
        .withColumns(column_map(tx_cost_usd="tx_fee * coin_price"))
    )


def auction_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each auction trade's surplus relative to its order's limit price.

    Solvers compete to maximise this surplus.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(AUCTION_TRADES)
    events = inputs.events("AuctionTrade", "Settlement")
    return run.merge(
        AUCTION_TRADES, match_orders(events, load_tokens(inputs), load_prices(inputs))
    )


def auction_batches(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarise the trades, external calls and transaction cost of each settled batch.

    A low ratio of DEX swaps to trades indicates that orders were matched with each other.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(AUCTION_BATCHES)
    events = inputs.events("AuctionTrade", "Settlement", "Interaction")
    prices = load_prices(inputs)
    trades = inputs.shared(
        AUCTION_TRADES, lambda: match_orders(events, load_tokens(inputs), prices)
    )
    batches = summarise_batches(trades, events, inputs["chain_transactions"], prices)
    return run.merge(AUCTION_BATCHES, batches)
