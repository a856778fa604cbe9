"""Extract swaps from instructions on the program chain, where programs emit no swap events."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import NATIVE_COINS, PROGRAM_CHAIN
from ledgerloom.functions.amounts import raw, to_token_units
from ledgerloom.functions.expressions import column_map, literal, aliased_columns, over
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.prices.valuation import load_prices, with_coin_price
from ledgerloom.plans.registries.addresses import load_registry, filter_by_category
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import BY_MONTH, Table

INSTRUCTION_KEY = ("tx_id", "instruction_number")

PROGRAM_SWAPS = Table(
    "program_swaps",
    """tx_id string, instruction_number int, block_time timestamp_ntz, trader string,
    pool_id string, trade_source string, sold_mint string, sold_amount bigint, bought_mint string,
    bought_amount bigint""",
    extra="block_slot bigint, tx_index int",
    key=INSTRUCTION_KEY,
    partition_by=BY_MONTH,
)
BOT_TRADES = Table(
    "program_bot_trades",
    """tx_id string, instruction_number int, block_time timestamp_ntz, trader string,
    bot_name string, sold_mint string, bought_mint string, fee double, fee_usd double,
    is_last_trade boolean""",
    key=INSTRUCTION_KEY,
    partition_by=BY_MONTH,
)

# Allowed offsets of each leg from its swap; a bookkeeping instruction may come in between.
SOLD_LEG_OFFSETS = (1, 2)
BOUGHT_LEG_OFFSETS = (2, 3)


def _filter_legs(offsets: tuple[int, ...]) -> str:
    return f"""filter(instructions, leg -> leg.action_name = 'transfer'
        AND leg.outer_index = swap.outer_index
        AND nvl(leg.inner_index, 0L) - nvl(swap.inner_index, 0L) IN {offsets})"""


def _first_match(array_expr: str, predicate: str) -> str:
    return f"get(filter({array_expr}, {predicate}), 0)"


def pair_swap_legs(transactions: DataFrame) -> DataFrame:
    """Pair each swap with the two transfers after it, using array functions to avoid a shuffle."""
    bought_leg = _first_match(
        _filter_legs(BOUGHT_LEG_OFFSETS),
        "leg -> leg.mint != sold.mint AND nvl(leg.inner_index, 0) > nvl(sold.inner_index, 0)",
    )
    leg_pair = _first_match(
        f"transform({_filter_legs(SOLD_LEG_OFFSETS)}, sold -> struct(sold AS sold, {bought_leg} AS bought))",
        "pair -> pair.bought IS NOT NULL",
    )
    outer_instruction = _first_match(
        "instructions",
        "i -> i.outer_index = swap.outer_index AND i.inner_index IS NULL",
    )
    swaps_expr = f"""transform(instructions, (swap, position) -> IF(swap.action_name = 'swap', struct(
        position + 1 AS instruction_number,
        swap.to_account AS pool_id,
        IF(swap.inner_index IS NULL, 'direct', {outer_instruction}.program_id) AS trade_source,
        {leg_pair} AS legs), NULL))"""
    tx_columns = ("tx_id", "block_slot", "tx_index", "block_time", "signer AS trader")
    return (
        transactions.filter("success")
        .selectExpr(*tx_columns, f"inline(array_compact({swaps_expr}))")
        .filter("legs IS NOT NULL")
        .withColumns(
            column_map(
                sold_mint="legs.sold.mint",
                sold_amount="legs.sold.amount",
                bought_mint="legs.bought.mint",
                bought_amount="legs.bought.amount",
            )
        )
        .drop("legs")
    )


def attribute_to_bots(
    swaps: DataFrame, transactions: DataFrame, fee_wallets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return swaps whose transaction paid a bot's fee wallet, excluding trades by fee wallets."""
    native_coin = NATIVE_COINS[PROGRAM_CHAIN]
    raw_fee_expr = f"sum({raw('post_balance')} - pre_balance)"
    fees = (
        transactions.selectExpr("tx_id", "inline(account_activity)")
        .filter("mint IS NULL AND post_balance > pre_balance")
        .transform(lookup, fee_wallets, ["address"], "inner", bot_name="owner_name")
        .groupBy("tx_id")
        .agg(
            *aliased_columns(
                bot_name="min(bot_name)",
                fee=to_token_units(raw_fee_expr, native_coin.decimals),
            )
        )
    )
    return (
        lookup(swaps, fee_wallets, [("trader", "address")], "left_anti")
        .join(fees, "tx_id")
        .withColumns(
            column_map(
                is_last_trade=f"instruction_number = max(instruction_number) {over(['tx_id'])}",
                blockchain=literal(PROGRAM_CHAIN),
            )
        )
        .transform(with_coin_price, prices)
        .withColumns(column_map(fee_usd="fee * coin_price"))
    )


def load_program_swaps(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        PROGRAM_SWAPS, lambda: pair_swap_legs(inputs["program_transactions"])
    )


def program_swaps(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Extract trades from swap instructions and their associated transfers.

    ``trade_source`` is the program that routed the swap, or ``direct`` for a top-level swap.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(PROGRAM_SWAPS, load_program_swaps(run.recent_days(PROGRAM_SWAPS)))


def program_bot_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Identify trades placed through a trading bot and the fee the bot charged.

    The fee is repeated on every trade in a transaction; filter on ``is_last_trade`` before summing.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(BOT_TRADES)
    fee_wallets = filter_by_category(load_registry(inputs), "bot_fee_wallet")
    trades = attribute_to_bots(
        load_program_swaps(inputs),
        inputs["program_transactions"],
        fee_wallets.filter(f"blockchain = {literal(PROGRAM_CHAIN)}"),
        load_prices(inputs),
    )
    return run.merge(BOT_TRADES, trades)
