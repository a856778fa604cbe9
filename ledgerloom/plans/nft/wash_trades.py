"""Detection of NFT wash trades: sales staged to inflate volume or manipulate prices."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.addresses.first_seen import load_first_funding
from ledgerloom.plans.lending.markets import extract_flash_loan_events
from ledgerloom.plans.nft.orders import SALE_KEY
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

WASH_TRADES = Table(
    "nft_wash_trades",
    """blockchain string, tx_hash string, evt_index int, line_index int, buyer string,
    seller string, same_party boolean, back_and_forth boolean, bought_or_sold_3x boolean,
    same_funder boolean, flash_loan boolean, is_wash_trade boolean""",
    extra="block_time timestamp_ntz",
    key=SALE_KEY,
    partition_by=BY_MONTH,
)

ITEM_KEY = ("blockchain", "nft_contract_address", "token_id")
# Buying or selling the same ERC-721 token this many times implies round-trip trading.
REPEAT_TRADE_THRESHOLD = 3
# These addresses fund many unrelated wallets, so they are excluded from the same-funder rule.
HUB_CATEGORIES = ("exchange", "bridge")

_SALE_COLUMNS = """blockchain tx_hash evt_index line_index block_number block_time buyer seller
    nft_contract_address token_id token_standard nft_amount currency_contract price""".split()
_WASH_TRADE_RULES = {
    "same_party": "buyer = seller",
    "back_and_forth": "is_mirrored",
    "bought_or_sold_3x": "is_repeat_buyer OR is_repeat_seller",
    "same_funder": """buyer_funder IS NOT NULL AND seller_funder IS NOT NULL
        AND (buyer_funder IN (seller_funder, seller) OR seller_funder = buyer)""",
    "flash_loan": "has_flash_loan",
}


def flag_wash_trades(
    sales: DataFrame, funding: DataFrame, hubs: DataFrame, flash_loans: DataFrame
) -> DataFrame:
    """Add a flag for each of the five wash trade rules, plus an overall ``is_wash_trade``.

    Each item's sales are first reduced to distinct parties to avoid a pairwise self-join.
    """
    sales = materialize(sales.select(*_SALE_COLUMNS))
    parties = unfold(sales, {"party": "buyer"}, {"party": "seller"})
    funders = materialize(
        only_in(funding, parties, chain_join_keys("address", "party"))
        .transform(with_known, hubs, "funder", "left_anti")
        .select("blockchain", "address", "funder")
    )

    buyer_seller_pairs = sales.select(*ITEM_KEY, "buyer", "seller").distinct()
    reverse_join_keys = [*ITEM_KEY, ("buyer", "seller"), ("seller", "buyer")]
    enriched_sales = lookup(
        sales, buyer_seller_pairs, reverse_join_keys, is_mirrored="true"
    )
    enriched_sales = lookup(
        enriched_sales,
        flash_loans.select(*TX_KEY).distinct(),
        TX_KEY,
        has_flash_loan="true",
    )
    for party in ("buyer", "seller"):
        repeat_traders = (
            sales.filter("token_standard = 'erc721'")
            .groupBy(*ITEM_KEY, party)
            .agg(*aliased_columns(trades="count(*)"))
            .filter(f"trades >= {REPEAT_TRADE_THRESHOLD}")
        )
        enriched_sales = lookup(
            enriched_sales,
            repeat_traders,
            [*ITEM_KEY, party],
            **{f"is_repeat_{party}": "true"},
        )
        enriched_sales = lookup(
            enriched_sales,
            funders,
            chain_join_keys(party, "address"),
            **{f"{party}_funder": "funder"},
        )

    flags = {
        name: f"({condition}) IS TRUE" for name, condition in _WASH_TRADE_RULES.items()
    }
    return enriched_sales.withColumns(
        column_map(**flags, is_wash_trade=" OR ".join(flags))
    )


def load_flagged_sales(inputs: Inputs) -> DataFrame:
    return flag_wash_trades(
        load_sales(inputs),
        load_first_funding(inputs),
        filter_by_category(load_registry(inputs), *HUB_CATEGORIES),
        extract_flash_loan_events(inputs["decoded_events"]),
    )


def nft_wash_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Check every NFT sale for signs that the buyer and seller are the same entity.

    A new sale can change the flags of an earlier one, so the table is always fully rebuilt.
    """
    run = Run(spark, source_dir, **options)
    return run.replace(WASH_TRADES, load_flagged_sales(run.history(WASH_TRADES)))
