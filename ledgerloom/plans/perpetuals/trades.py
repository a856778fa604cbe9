"""Perpetual futures trades."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, translate
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.table import BY_MONTH, Table

PERPETUAL_TRADES = Table(
    "perpetual_trades",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, project string,
    trade_type string, virtual_asset string, underlying_asset string, market string,
    volume_usd double, margin_usd double, fee_usd double, leverage double, trader string,
    tx_from string""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

POSITION_EVENTS = {
    "IncreasePosition": "open",
    "DecreasePosition": "close",
    "LiquidatePosition": "liquidate",
}
USD_DECIMALS = 30


def normalise_positions(
    events: DataFrame, transactions: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Convert position events to trades, using a token's address when its symbol is unknown."""
    action = translate("event_name", POSITION_EVENTS)
    return (
        parse_valid_events(events, *POSITION_EVENTS)
        .transform(with_transaction, transactions, tx_from="from_address")
        .transform(with_token, tokens, "index_token", index_symbol="symbol")
        .transform(with_token, tokens, "collateral_token", collateral_symbol="symbol")
        .withColumns(
            column_map(
                trade_type=f"concat({action}, IF(is_long = 'false', '-short', '-long'))",
                virtual_asset="coalesce(index_symbol, index_token)",
                underlying_asset="coalesce(collateral_symbol, collateral_token)",
                market="""IF(index_token = collateral_token,
                    virtual_asset, concat(virtual_asset, '-', underlying_asset))""",
                volume_usd=to_token_units("size", USD_DECIMALS),
                margin_usd=to_token_units("collateral", USD_DECIMALS),
                fee_usd=f"IF(event_name = 'LiquidatePosition', 0, {to_token_units('fee', USD_DECIMALS)})",
                leverage="try_divide(double(size), double(collateral))",
                trader="account",
            )
        )
    )


def perpetual_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record each position open, close and liquidation as a trade.

    Event amounts are already denominated in USD, so no price lookup is needed.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(PERPETUAL_TRADES)
    events = inputs.screened_events(*POSITION_EVENTS)
    trades = normalise_positions(
        events, inputs["chain_transactions"], load_tokens(inputs)
    )
    return run.merge(PERPETUAL_TRADES, trades)
