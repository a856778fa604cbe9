"""Daily sale statistics, floor prices and current listings for NFT collections."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_ORDER, ZERO_ADDRESS
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    over,
    struct_of,
)
from ledgerloom.functions.times import day_of
from ledgerloom.operators.calendars import calendar_per_key, expand_days, with_last_day
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.plans.nft.transfers import load_nft_transfers
from ledgerloom.plans.prices.valuation import (
    NATIVE_TOKEN,
    load_prices,
    with_coin_price,
    with_midnight_price,
)
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

_SALE_COLLECTION_KEY = ("blockchain", "nft_contract_address")
_LISTING_COLLECTION_KEY = ("blockchain", "contract_address")
_LISTING_ITEM_KEY = (*_LISTING_COLLECTION_KEY, "token_id")

COLLECTION_STATS = Table(
    "nft_collection_stats",
    """blockchain string, nft_contract_address string, block_date date, trades bigint,
    volume_native double, price_min double, price_max double, price_p5 double""",
    key=(*_SALE_COLLECTION_KEY, "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)
FLOOR_PRICES = Table(
    "nft_floor_price_daily",
    """blockchain string, contract_address string, block_date date, listed_items bigint,
    floor_price double, floor_price_usd double""",
    key=(*_LISTING_COLLECTION_KEY, "block_date"),
)
CURRENT_LISTINGS = Table(
    "nft_current_listings",
    """blockchain string, contract_address string, token_id string, listed_time timestamp_ntz,
    tx_hash string, price double, price_usd double""",
    key=_LISTING_ITEM_KEY,
)

_SALE_STATS = {
    "trades": "count(*)",
    "volume_native": "sum(native_price)",
    "price_min": "min(native_price)",
    "price_max": "max(native_price)",
    "price_p5": "approx_percentile(native_price, 0.05, 1000)",
}


def select_single_item_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Filter to paid single-item sales and add ``block_date`` and ``native_price``."""
    native_price_expr = (
        f"IF(currency_contract = {NATIVE_TOKEN}, price, price_usd / coin_price)"
    )
    return (
        sales.filter(
            "nft_contract_address IS NOT NULL AND nft_amount = 1 AND price > 0"
        )
        .transform(with_coin_price, prices)
        .withColumns(
            column_map(native_price=native_price_expr, block_date=day_of("block_time"))
        )
    )


def aggregate_daily_sale_stats(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate single-item sales in the native coin per collection and day with sales."""
    grouped_sales = select_single_item_sales(sales, prices).groupBy(
        *COLLECTION_STATS.key
    )
    return grouped_sales.agg(*aliased_columns(**_SALE_STATS))


def fill_missing_days(
    stats: DataFrame, existing_stats: DataFrame, end_date: date
) -> DataFrame:
    """Zero-fill days without sales, starting at each collection's first date in either input."""
    stats = materialize(stats)
    days = stats.select(*COLLECTION_STATS.key).union(
        existing_stats.select(*COLLECTION_STATS.key)
    )
    calendar = calendar_per_key(days, _SALE_COLLECTION_KEY, end_date)
    return calendar.join(stats, list(COLLECTION_STATS.key), "left").fillna(
        0, list(_SALE_STATS)
    )


def build_listing_history(listings: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union the listing and transfer events of every item that has been listed.

    The ``state`` struct sorts in event order and holds the ``ask`` price, which is null for
    delistings, transfers and private listings.
    """

    def select_states(events: DataFrame, is_transfer: bool, ask_expr: str) -> DataFrame:
        tiebreaker = f"{literal(is_transfer)} AS is_transfer"
        state = struct_of(
            *EVENT_ORDER, tiebreaker, "block_time", f"double({ask_expr}) AS ask"
        )
        return events.selectExpr(*_LISTING_ITEM_KEY, "block_time", f"{state} AS state")

    public_ask = f"IF(only_to = {literal(ZERO_ADDRESS)} AND price > 0, {to_token_units('price')}, NULL)"
    item_transfers = only_in(transfers, listings, _LISTING_ITEM_KEY)
    return select_states(listings, False, public_ask).union(
        select_states(item_transfers, True, "NULL")
    )


def compute_daily_asks(
    listings: DataFrame, transfers: DataFrame, end_date: date
) -> DataFrame:
    """Return one row per item and day with a public ``ask`` open at the end of that day."""
    return (
        build_listing_history(listings, transfers)
        .groupBy(*_LISTING_ITEM_KEY, *aliased_columns(block_date=day_of("block_time")))
        .agg(*aliased_columns(state="max(state)"))
        .withColumns(
            column_map(
                ask=f"(max(state) {over(_LISTING_ITEM_KEY, ['block_date'])}).ask"
            )
        )
        .transform(with_last_day, _LISTING_ITEM_KEY, end_date)
        .filter("ask IS NOT NULL")
        .transform(expand_days, "block_date", "last_day")
    )


def compute_daily_floor_prices(
    events: DataFrame, transfers: DataFrame, prices: DataFrame, end_date: date
) -> DataFrame:
    """Compute each collection's daily floor since its first listing, keeping days with no asks."""
    listings = materialize(parse_valid_events(events, "Listed", "Delisted"))
    floor_prices = (
        compute_daily_asks(listings, transfers, end_date)
        .groupBy(*FLOOR_PRICES.key)
        .agg(*aliased_columns(listed_items="count(*)", floor_price="min(ask)"))
    )
    return (
        listings.filter("event_name = 'Listed'")
        .withColumns(column_map(block_date=day_of("block_time")))
        .transform(calendar_per_key, _LISTING_COLLECTION_KEY, end_date)
        .join(floor_prices, list(FLOOR_PRICES.key), "left")
        .fillna({"listed_items": 0})
        .transform(with_midnight_price, prices, NATIVE_TOKEN)
        .withColumns(column_map(floor_price_usd="floor_price * price_usd"))
    )


def get_open_listings(
    events: DataFrame, transfers: DataFrame, prices: DataFrame, run_time: datetime
) -> DataFrame:
    """Return public listings open at ``run_time``, valued at the native coin price as of then."""
    as_of = literal(run_time)
    coin_prices = (
        prices.filter(f"token_address = {NATIVE_TOKEN} AND price_minute <= {as_of}")
        .groupBy("blockchain")
        .agg(*aliased_columns(price="max_by(price, price_minute)"))
    )
    return (
        build_listing_history(
            materialize(parse_valid_events(events, "Listed", "Delisted")), transfers
        )
        .filter(f"block_time <= {as_of}")
        .groupBy(*_LISTING_ITEM_KEY)
        .agg(*aliased_columns(state="max(state)"))
        .filter("state.ask IS NOT NULL")
        .transform(lookup, coin_prices, ["blockchain"], coin_price="price")
        .withColumns(
            column_map(
                listed_time="state.block_time",
                tx_hash="state.tx_hash",
                price="state.ask",
                price_usd="state.ask * coin_price",
            )
        )
    )


def nft_collection_stats(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each collection's daily volume and price statistics in the native coin.

    Days without sales are zero-filled so that charts and averages don't skip them.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(COLLECTION_STATS)
    stats = aggregate_daily_sale_stats(load_sales(inputs), load_prices(inputs))
    filled_stats = fill_missing_days(stats, inputs.stored_before_window(), run.run_date)
    return run.merge(
        COLLECTION_STATS, filled_stats.filter(inputs.in_window("block_date"))
    )


def nft_floor_price_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each collection's daily floor price (its lowest public ask).

    A listing stays open until the item is delisted or transferred, so the floor price depends on
    the full history.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(FLOOR_PRICES)
    floor_prices = compute_daily_floor_prices(
        inputs["decoded_events"],
        load_nft_transfers(inputs),
        load_prices(inputs),
        run.run_date,
    )
    return run.report(FLOOR_PRICES, floor_prices)


def nft_current_listings(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build a snapshot of open public NFT listings and their prices.

    The lowest price in a collection is its current floor price.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(CURRENT_LISTINGS)
    listings = get_open_listings(
        inputs["decoded_events"],
        load_nft_transfers(inputs),
        load_prices(inputs),
        run.run_time,
    )
    return run.report(CURRENT_LISTINGS, listings)
