"""Bonding-curve pool sales, reconstructed from call traces because pools emit no sale event."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TRACE_KEY, TX_KEY
from ledgerloom.functions.amounts import (
    wide_add,
    wide_divide,
    wide_subtract,
    wide_sum,
    widen,
)
from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.functions.payloads import decode_address_argument, calls_method
from ledgerloom.operators.call_trees import under_deepest_call
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.pairing import join_by_row_number
from ledgerloom.plans.prices.valuation import NATIVE_TOKEN
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Run
from ledgerloom.sources.records import filter_successful_calls
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_CHAIN_MONTH, Table

CURVE_SALES = Table(
    "nft_pool_curve_trades",
    """blockchain string, tx_hash string, evt_index int, call_trace_index int, block_number bigint,
    block_time timestamp_ntz, pool_address string, trade_category string, buyer string,
    seller string, nft_contract_address string, token_id string, items_in_call int,
    currency_contract string, price_raw decimal(38,0), platform_fee_raw decimal(38,0),
    royalty_fee_raw decimal(38,0), platform_fee_address string, royalty_fee_address string""",
    key=EVENT_KEY,
    partition_by=BY_CHAIN_MONTH,
)

# Function selectors for buyFromCurve(trader, ids) and sellToCurve(trader, ids) on a pool, and
# moveItem(from, to, id) on an NFT contract.
BUY_SELECTOR = "0x313ecbc1"
SELL_SELECTOR = "0xf57c7900"
MOVE_ITEM_SELECTOR = "0xd31422b9"

_CALL_KEY = (*TX_KEY, "call_trace_index")


def extract_pool_actions(traces: DataFrame) -> DataFrame:
    """Extract the payments and NFT transfers made by a pool within a buy or sell call."""
    calls = filter_successful_calls(traces)
    is_buy, is_sell = (
        calls_method("call_data", selector)
        for selector in (BUY_SELECTOR, SELL_SELECTOR)
    )
    is_nft_transfer = calls_method("call_data", MOVE_ITEM_SELECTOR, words=3)
    actions = calls.filter(f"value_raw > 0 OR {is_nft_transfer}").select(
        *TRACE_KEY,
        "trace_address",
        "from_address",
        "to_address",
        "value_raw",
        *aliased_columns(
            seller=f"IF({is_nft_transfer}, {decode_address_argument('call_data', 0)}, NULL)",
            buyer=f"IF({is_nft_transfer}, {decode_address_argument('call_data', 1)}, NULL)",
        ),
    )
    return under_deepest_call(
        actions,
        calls.filter(f"{is_buy} OR {is_sell}"),
        call_trace_index="trace_index",
        pool_address="to_address",
        trade_category=f"IF({is_buy}, 'Buy', 'Sell')",
        customers=f"array(from_address, {decode_address_argument('call_data', 0)})",
        paid_in="value_raw",
    ).filter("from_address = pool_address")


def aggregate_payouts_per_call(actions: DataFrame, fee_wallets: DataFrame) -> DataFrame:
    """Sum each call's payouts by recipient role: platform, customer or royalty (all others)."""
    first_payee = "min_by(to_address, trace_index)"
    role_expr = """CASE WHEN is_fee THEN 'platform'
        WHEN array_contains(customers, to_address) THEN 'customer' ELSE 'royalty' END"""
    return (
        with_known(
            actions.filter("value_raw > 0"), fee_wallets, "to_address", is_fee="true"
        )
        .withColumns(column_map(role=role_expr))
        .groupBy(*_CALL_KEY)
        .agg(
            *aliased_columns(
                platform_fee=wide_sum("IF(role = 'platform', value_raw, NULL)"),
                royalty_fee=wide_sum("IF(role = 'royalty', value_raw, NULL)"),
                to_customer=wide_sum("IF(role = 'customer', value_raw, NULL)"),
                platform_fee_address=f"{first_payee} FILTER (WHERE role = 'platform')",
                royalty_fee_address=f"{first_payee} FILTER (WHERE role = 'royalty')",
            )
        )
    )


def match_traded_items(actions: DataFrame, token_events: DataFrame) -> DataFrame:
    """Join NFT transfer calls to their matching Transfer events, which supply the token ID."""
    transfer_calls = actions.filter("buyer IS NOT NULL").withColumns(
        column_map(
            nft_contract_address="to_address",
            items_in_call=f"int(count(*) {over(_CALL_KEY)})",
        )
    )
    transfer_events = (
        token_events.filter("token_standard = 'erc721' AND event_name = 'Transfer'")
        .select(
            *EVENT_KEY,
            "block_number",
            "block_time",
            "token_id",
            *aliased_columns(
                nft_contract_address="contract_address",
                seller="from_address",
                buyer="to_address",
            ),
        )
        .distinct()
    )
    join_key = [*TX_KEY, "nft_contract_address", "seller", "buyer"]
    return join_by_row_number(
        transfer_calls, transfer_events, join_key, "trace_index", "evt_index"
    )


def build_curve_sales(
    traces: DataFrame, token_events: DataFrame, fee_wallets: DataFrame
) -> DataFrame:
    """Build one sale per item, splitting each call's price and fees evenly across its items.

    The price includes fees. For a buy it is the customer's payment minus any refund; for a sell
    it is the pool's total payout.
    """
    actions = materialize(extract_pool_actions(traces))
    payouts = aggregate_payouts_per_call(actions, fee_wallets)
    payout_columns = {name: name for name in payouts.columns if name not in _CALL_KEY}
    price_expr = f"""IF(trade_category = 'Buy',
        {wide_subtract("received", "to_customer")}, {wide_add("fees", "to_customer")})"""
    per_item_amounts = {
        f"{column}_raw": f"IF({column} IS NULL, 0, {wide_divide(column, 'items_in_call')})"
        for column in ("price", "platform_fee", "royalty_fee")
    }
    return (
        lookup(
            match_traded_items(actions, token_events),
            payouts,
            _CALL_KEY,
            **payout_columns,
        )
        .withColumns(
            column_map(
                received=widen("paid_in"), fees=wide_add("platform_fee", "royalty_fee")
            )
        )
        .withColumns(column_map(price=price_expr))
        .withColumns(column_map(**per_item_amounts, currency_contract=NATIVE_TOKEN))
    )


def nft_pool_curve_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Reconstruct the NFT sales of bonding-curve pools from call traces.

    There is one row per item, keyed by its transfer event. The price includes the platform fee and
    the royalty.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(CURVE_SALES)
    fee_wallets = filter_by_category(load_registry(inputs), "fee_wallet")
    sales = build_curve_sales(
        inputs["chain_traces"], inputs["token_events"], fee_wallets
    )
    return run.merge(CURVE_SALES, sales)
