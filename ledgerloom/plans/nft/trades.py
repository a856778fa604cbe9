"""NFT sales enriched with USD prices, fee percentages and aggregator attribution."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import DEFAULT_DECIMALS
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.payloads import to_hex
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.nft.orders import SALE_KEY, load_base_sales
from ledgerloom.plans.prices.valuation import load_prices, with_value
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.table import BY_CHAIN_MONTH, Table

SALES = Table(
    "nft_trades",
    """blockchain string, tx_hash string, evt_index int, line_index int, block_number bigint,
    block_time timestamp_ntz, nft_contract_address string, collection_name string, token_id string,
    token_standard string, nft_amount decimal(38,0), buyer string, seller string,
    currency_contract string, price double, price_usd double, platform_fee_percentage double,
    royalty_fee_percentage double, aggregator_address string, aggregator_name string""",
    key=SALE_KEY,
    partition_by=BY_CHAIN_MONTH,
)


def with_aggregator_marker(
    sales: DataFrame, transactions: DataFrame, aggregators: DataFrame
) -> DataFrame:
    """Add ``tx_from``, ``tx_to`` and the longest ``marker`` that is a suffix of the call data.

    Markers come from a manually maintained list, so each chain has only a few. Call data is
    truncated before the shuffle to the suffix that the longest marker could match.
    """
    marker_struct = (
        "struct(-length(data_marker) AS rank, address, data_marker, owner_name)"
    )
    markers = (
        aggregators.filter("data_marker IS NOT NULL")
        .groupBy("blockchain")
        .agg(*aliased_columns(entries=f"sort_array(collect_list({marker_struct}))"))
    )
    enriched_txs = lookup(
        transactions, markers, ["blockchain"], longest="-entries[0].rank"
    )
    suffix = "substring(call_data, -least(nvl(longest, 1), length(call_data)))"
    matching_markers = (
        f"filter(entries, entry -> endswith({to_hex('tail')}, entry.data_marker))"
    )
    return (
        with_transaction(
            sales, enriched_txs, tx_from="from_address", tx_to="to_address", tail=suffix
        )
        .transform(lookup, markers, ["blockchain"], entries="entries")
        .withColumns(column_map(marker=f"get({matching_markers}, 0)"))
    )


def attribute_aggregators(
    sales: DataFrame, transactions: DataFrame, aggregators: DataFrame
) -> DataFrame:
    """Identify each sale's aggregator and, where it is buyer or seller, substitute ``tx_from``."""
    sales = with_aggregator_marker(sales, transactions, aggregators)
    address_columns = ("buyer", "seller", "tx_to")
    for column in address_columns:
        sales = with_known(
            sales, aggregators, column, **{f"_{column}": "struct(address, owner_name)"}
        )
    aggregator = f"coalesce({', '.join(f'_{column}' for column in address_columns)})"
    return sales.withColumns(
        column_map(
            aggregator_address=f"{aggregator}.address",
            aggregator_name=f"IF(marker IS NULL, {aggregator}.owner_name, marker.owner_name)",
            buyer=f"IF(buyer = {aggregator}.address, tx_from, buyer)",
            seller=f"IF(seller = {aggregator}.address, tx_from, seller)",
        )
    )


def price_sales(sales: DataFrame, tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the price in token units and in USD, and each fee as a percentage of the price."""

    def to_percentage(fee_column: str) -> str:
        return f"IF(price_raw > 0, 100 * double({fee_column}) / double(price_raw), 0)"

    return (
        with_value(
            sales, tokens, prices, "currency_contract", "price_raw", DEFAULT_DECIMALS
        )
        .withColumnsRenamed({"amount": "price", "amount_usd": "price_usd"})
        .transform(
            with_token, tokens, "nft_contract_address", collection_name="token_name"
        )
        .withColumns(
            column_map(
                platform_fee_percentage=to_percentage("platform_fee_raw"),
                royalty_fee_percentage=to_percentage("royalty_fee_raw"),
            )
        )
    )


def load_sales(inputs: Inputs) -> DataFrame:
    def build_sales() -> DataFrame:
        aggregators = filter_by_category(load_registry(inputs), "nft_aggregator")
        return SALES.conform(
            load_base_sales(inputs)
            .transform(attribute_aggregators, inputs["chain_transactions"], aggregators)
            .transform(price_sales, load_tokens(inputs), load_prices(inputs))
        )

    return inputs.shared(SALES, build_sales)


def nft_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert sales, with USD prices and resolved traders, into the main NFT sales table.

    When an aggregator trades on a user's behalf, it is recorded and the transaction sender replaces
    it as buyer or seller. The table is also registered as a temporary view of the same name.
    """
    run = Run(spark, source_dir, **options)
    sales = run.merge(SALES, load_sales(run.recent_days(SALES)))
    sales.createOrReplaceTempView(SALES.name)
    return sales
