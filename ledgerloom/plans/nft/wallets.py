"""Realized and unrealized NFT profit and loss per wallet."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_ORDER
from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.operators.ranking import with_rank
from ledgerloom.operators.reshape import last_per_key, unfold
from ledgerloom.operators.scans import previous_non_null, with_running_aggregates
from ledgerloom.plans.nft.collections import (
    compute_daily_floor_prices,
    select_single_item_sales,
)
from ledgerloom.plans.nft.mints import load_mints
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.plans.nft.transfers import load_nft_transfers
from ledgerloom.plans.nft.wash_trades import ITEM_KEY, load_flagged_sales
from ledgerloom.plans.prices.valuation import NATIVE_TOKEN, load_prices
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

WALLET_PROFIT = Table(
    "nft_wallet_profit",
    """blockchain string, wallet_address string, buys bigint, sells bigint, flips bigint,
    spent double, received double, realized_profit double, realized_roi double""",
    key=("blockchain", "wallet_address"),
)
UNREALIZED_PROFIT = Table(
    "nft_unrealized_profit",
    """blockchain string, wallet_address string, open_positions bigint, collections bigint,
    open_cost double, floor_value double, unrealized_profit double, unrealized_roi double""",
    key=WALLET_PROFIT.key,
)

# A collection's floor price is the mean of its daily lowest asks over this many days.
FLOOR_DAYS = 3
# Without listings, fall back to this percentile of sale prices on the latest day with sales.
FLOOR_PERCENTILE = 5

_COLLECTION_KEY = ("blockchain", "nft_contract_address")
_POSITION_KEY = (*ITEM_KEY, "wallet_address")
_ACTION_ORDER = (*EVENT_ORDER, "price", "is_sell")


def extract_wallet_actions(sales: DataFrame, mints: DataFrame) -> DataFrame:
    """Return single-NFT buys and sells, limited to the native coin so prices are comparable."""
    columns = (*_POSITION_KEY, *EVENT_ORDER, "price", "is_sell", "currency_contract")
    trade_actions = unfold(
        sales.filter("nft_amount = 1"),
        {"wallet_address": "buyer", "is_sell": "false"},
        {"wallet_address": "seller", "is_sell": "true"},
    )
    mint_actions = mints.filter("amount = 1").withColumns(
        column_map(
            nft_contract_address="contract_address",
            wallet_address="buyer",
            price="amount_original",
            is_sell="false",
        )
    )
    actions = trade_actions.select(*columns).union(mint_actions.select(*columns))
    return actions.filter(f"currency_contract = {NATIVE_TOKEN}").dropna()


def compute_realised_profit(actions: DataFrame) -> DataFrame:
    """Aggregate realized profit per wallet.

    A buy counts as a flip when the wallet's next action on the same NFT is a sell.
    """
    previous_action = previous_non_null("struct(price, is_sell)")
    return (
        with_running_aggregates(
            materialize(actions), _POSITION_KEY, _ACTION_ORDER, earlier=previous_action
        )
        .withColumns(
            column_map(cost="IF(is_sell AND NOT earlier.is_sell, earlier.price, NULL)")
        )
        .groupBy(*WALLET_PROFIT.key)
        .agg(
            *aliased_columns(
                buys="count_if(NOT is_sell)",
                sells="count_if(is_sell)",
                flips="count(cost)",
                spent="sum(IF(is_sell, 0, price))",
                received="sum(IF(is_sell, price, 0))",
                realized_profit="coalesce(sum(price - cost), 0)",
                realized_roi="try_divide(sum(price - cost), sum(cost))",
            )
        )
    )


def compute_listing_floors(daily_floors: DataFrame, today: date) -> DataFrame:
    """Compute each collection's ``floor`` from recent listings, or null if there are none."""
    return (
        daily_floors.filter(
            f"block_date > {literal(today - timedelta(days=FLOOR_DAYS))}"
        )
        .groupBy(
            "blockchain", *aliased_columns(nft_contract_address="contract_address")
        )
        .agg(*aliased_columns(floor="avg(floor_price)"))
    )


def compute_sale_floors(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each collection's ``floor`` from its latest day with sales.

    The floor is an exact, nearest-rank percentile of that day's sale prices.
    """
    daily_key = (*_COLLECTION_KEY, "block_date")
    priced_sales = materialize(
        select_single_item_sales(sales, prices)
        .select(*daily_key, "native_price")
        .dropna()
    )
    latest_sale_dates = priced_sales.groupBy(*_COLLECTION_KEY).agg(
        *aliased_columns(block_date="max(block_date)")
    )
    return (
        with_rank(
            only_in(priced_sales, latest_sale_dates, daily_key),
            _COLLECTION_KEY,
            ["native_price"],
        )
        .filter(f"100 * (rank - 1) < {FLOOR_PERCENTILE} * population")
        .groupBy(*_COLLECTION_KEY)
        .agg(*aliased_columns(floor="max(native_price)"))
    )


def compute_unrealised_profit(
    actions: DataFrame, asked: DataFrame, paid: DataFrame
) -> DataFrame:
    """Aggregate unrealized profit per wallet over open positions (latest action is a buy)."""
    return (
        last_per_key(actions, _POSITION_KEY, _ACTION_ORDER)
        .filter("NOT is_sell")
        .groupBy(*_COLLECTION_KEY, "wallet_address")
        .agg(*aliased_columns(items="count(*)", cost="sum(price)"))
        .transform(lookup, asked, _COLLECTION_KEY, asked="floor")
        .transform(lookup, paid, _COLLECTION_KEY, paid="floor")
        .withColumns(column_map(value="items * coalesce(asked, paid, 0)"))
        .groupBy(*UNREALIZED_PROFIT.key)
        .agg(
            *aliased_columns(
                open_positions="sum(items)",
                collections="count(*)",
                open_cost="sum(cost)",
                floor_value="sum(value)",
                unrealized_profit="sum(value - cost)",
                unrealized_roi="try_divide(sum(value - cost), sum(cost))",
            )
        )
    )


def _load_non_wash_actions(inputs: Inputs) -> DataFrame:
    return extract_wallet_actions(
        load_flagged_sales(inputs).filter("NOT is_wash_trade"), load_mints(inputs)
    )


def nft_wallet_profit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each wallet's realized profit and loss from buying and reselling NFTs.

    Wash trades are excluded because their prices are artificial.
    """
    run = Run(spark, source_dir, **options)
    return run.report(
        WALLET_PROFIT,
        compute_realised_profit(_load_non_wash_actions(run.history(WALLET_PROFIT))),
    )


def nft_unrealized_profit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each wallet's unrealized profit, valuing open positions at the collection floor.

    Collections with no recent listings and no sales are valued at zero.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(UNREALIZED_PROFIT)
    prices, today = load_prices(inputs), run.run_date
    daily_floors = compute_daily_floor_prices(
        inputs["decoded_events"], load_nft_transfers(inputs), prices, today
    )
    listing_floors = compute_listing_floors(daily_floors, today)
    sale_floors = compute_sale_floors(load_sales(inputs), prices)
    return run.replace(
        UNREALIZED_PROFIT,
        compute_unrealised_profit(
            _load_non_wash_actions(inputs), listing_floors, sale_floors
        ),
    )
