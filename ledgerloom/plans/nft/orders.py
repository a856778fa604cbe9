"""Parse marketplace orders into line items and derive one sale per NFT."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY
from ledgerloom.functions.amounts import parse_raw_amount, wide_divide, wide_sum
from ledgerloom.functions.expressions import (
    column_map,
    aliased_columns,
    over,
    translate,
)
from ledgerloom.functions.json_text import parse_json_object
from ledgerloom.operators.reshape import computed_once, unfold
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_CHAIN_MONTH, BY_DAY, Table

SALE_KEY = (*EVENT_KEY, "line_index")

ORDER_LINES = Table(
    "nft_order_lines",
    """blockchain string, tx_hash string, evt_index int, side string, line_index int,
    block_number bigint, block_time timestamp_ntz, project string, offerer string,
    recipient string, token_standard string, token_address string, identifier string,
    amount_raw decimal(38,0)""",
    key=(*EVENT_KEY, "side", "line_index"),
    partition_by=BY_DAY,
)
BASE_SALES = Table(
    "nft_base_trades",
    """blockchain string, tx_hash string, evt_index int, line_index int, trade_id string,
    block_number bigint, block_time timestamp_ntz, trade_category string, buyer string,
    seller string, nft_contract_address string, token_id string, token_standard string,
    nft_amount decimal(38,0), currency_contract string, price_raw decimal(38,0),
    platform_fee_raw decimal(38,0), royalty_fee_raw decimal(38,0)""",
    key=SALE_KEY,
    partition_by=BY_CHAIN_MONTH,
)

ITEM_TYPES = {"0": "native", "1": "erc20", "2": "erc721", "3": "erc1155"}

_ITEM_FIELDS = dict.fromkeys(
    ("itemType", "token", "identifier", "amount", "recipient"), "string"
)


def explode_orders(events: DataFrame) -> DataFrame:
    """Explode orders into one row per item offered (offer) or requested (consideration)."""
    return (
        unfold(
            parse_valid_events(events, "OrderFulfilled"),
            {"side": "'offer'", "items": "offer"},
            {"side": "'consideration'", "items": "consideration"},
        )
        .selectExpr("*", "posexplode(items) AS (position, item_text)")
        .transform(computed_once, item=parse_json_object("item_text", _ITEM_FIELDS))
        .select(
            *EVENT_HEADER,
            "project",
            "offerer",
            "side",
            *aliased_columns(
                line_index="position + 1",
                recipient="IF(side = 'offer', recipient, item.recipient)",
                token_standard=translate("item.itemType", ITEM_TYPES),
                token_address="item.token",
                identifier="item.identifier",
                amount_raw=parse_raw_amount("item.amount"),
            ),
        )
    )


def _classify_lines(order_lines: DataFrame, fee_wallets: DataFrame) -> DataFrame:
    """Classify lines as item, price, platform fee or royalty from the order's first offer line."""
    order_window = over(EVENT_KEY)
    is_currency = "token_standard IN ('native', 'erc20')"
    is_nft = "token_standard IN ('erc721', 'erc1155')"
    is_first_offer = "side = 'offer' AND line_index = 1"
    category = (
        f"CASE WHEN {is_nft} THEN 'Buy' WHEN token_standard = 'erc20' THEN 'Sell' END"
    )
    is_payout = f"side = 'consideration' AND {is_currency}"
    is_proceeds = "is_price AND line_index = first_price_line"
    is_royalty = f"{is_payout} AND is_fee IS NULL AND NOT ({is_proceeds})"
    return (
        with_known(order_lines, fee_wallets, "recipient", is_fee="true")
        .withColumns(
            column_map(
                trade_category=f"max(IF({is_first_offer}, {category}, NULL)) {order_window}"
            )
        )
        .withColumns(
            column_map(
                is_item=f"{is_nft} AND (side = 'offer') = (trade_category = 'Buy')",
                is_price=f"{is_currency} AND (side = 'offer') = (trade_category = 'Sell')",
            )
        )
        .withColumns(
            column_map(
                first_price_line=f"min(IF(is_price, line_index, NULL)) {order_window}"
            )
        )
        .filter("first_price_line IS NOT NULL")
        .withColumns(
            column_map(
                price="IF(is_price, amount_raw, NULL)",
                platform_fee=f"IF({is_payout} AND is_fee, amount_raw, NULL)",
                royalty_fee=f"IF({is_royalty}, amount_raw, NULL)",
            )
        )
    )


def split_into_sales(order_lines: DataFrame, fee_wallets: DataFrame) -> DataFrame:
    """Build one sale per NFT, splitting each order's price and fees evenly across its NFTs.

    An order that offers NFTs is a filled listing (``Buy``). One that offers an ERC-20 token is an
    accepted bid (``Sell``).
    """
    amount_columns = ("price", "platform_fee", "royalty_fee")
    item_struct = """struct(line_index, token_address AS nft_contract_address, identifier AS token_id,
        token_standard, amount_raw AS nft_amount)"""
    return (
        _classify_lines(order_lines, fee_wallets)
        .groupBy(*EVENT_HEADER, "offerer", "trade_category")
        .agg(
            *aliased_columns(
                **{name: wide_sum(name) for name in amount_columns},
                items=f"collect_list({item_struct}) FILTER (WHERE is_item)",
                fulfiller="max(recipient) FILTER (WHERE side = 'offer')",
                currency_contract="min_by(token_address, line_index) FILTER (WHERE is_price)",
            )
        )
        .filter("size(items) > 0")
        .withColumns(
            column_map(
                **{
                    f"{name}_raw": wide_divide(name, "size(items)")
                    for name in amount_columns
                },
                buyer="IF(trade_category = 'Buy', fulfiller, offerer)",
                seller="IF(trade_category = 'Buy', offerer, fulfiller)",
            )
        )
        .selectExpr("*", "inline(items)")
        .drop(*amount_columns, "items", "offerer", "fulfiller")
        .withColumns(
            column_map(trade_id="concat_ws('-', tx_hash, evt_index, line_index)")
        )
    )


def load_order_lines(inputs: Inputs) -> DataFrame:
    return inputs.shared(ORDER_LINES, lambda: explode_orders(inputs["decoded_events"]))


def screened_order_lines(inputs: Inputs) -> DataFrame:
    """Quarantine malformed orders and return the line items of the valid ones."""
    return explode_orders(inputs.screened_events("OrderFulfilled"))


def load_base_sales(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        BASE_SALES,
        lambda: split_into_sales(
            load_order_lines(inputs),
            filter_by_category(load_registry(inputs), "fee_wallet"),
        ),
    )


def nft_order_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Extract the offer and consideration line items of each marketplace order.

    Line items are stored unclassified; the sales table interprets them. Malformed orders are
    quarantined.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(ORDER_LINES, screened_order_lines(run.recent_days(ORDER_LINES)))


def nft_base_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Convert marketplace orders into one sale per NFT, with its price and fees.

    Amounts stay in raw units, so corrections to prices or the token list never invalidate this
    table.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(BASE_SALES, load_base_sales(run.recent_days(BASE_SALES)))
