"""USD valuation of token amounts.

Prices are keyed by ``blockchain`` and ``token_address``, with each chain's native coin under the
zero address, so one equi-join prices both coins and tokens. A token that shares a native coin's
symbol is never matched to that coin's price.
"""

from pyspark.sql import DataFrame

from ledgerloom.chains import NATIVE_COINS, NATIVE_PLACEHOLDER, ZERO_ADDRESS
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    is_in,
    translate,
)
from ledgerloom.functions.times import day_of, start_of_day, truncate_to_minute
from ledgerloom.operators.lookups import lookup, chain_join_keys
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.registries.tokens import with_token
from ledgerloom.run import Inputs
from ledgerloom.storage.table import BY_MONTH, Table

ASSET_KEY = ("blockchain", "token_address")

ASSET_PRICES = Table(
    "prices_with_native",
    "blockchain string, token_address string, price_minute timestamp_ntz, price double",
    key=(*ASSET_KEY, "price_minute"),
    partition_by=BY_MONTH,
    time_column="price_minute",
)

NATIVE_TOKEN = literal(ZERO_ADDRESS)
NATIVE_SYMBOL = translate(
    "blockchain", {name: coin.symbol for name, coin in NATIVE_COINS.items()}
)
NATIVE_DECIMALS = translate(
    "blockchain", {name: coin.decimals for name, coin in NATIVE_COINS.items()}
)


def resolve_placeholder(token: str) -> str:
    """Return a SQL expression that maps the native coin placeholder to the zero address."""
    return f"IF({token} = {literal(NATIVE_PLACEHOLDER)}, {NATIVE_TOKEN}, {token})"


def filter_valid_quotes(feed: DataFrame) -> DataFrame:
    """Keep quotes with a finite, positive price.

    The upper bound also excludes NaN, which Spark sorts above infinity.
    """
    return feed.filter("price > 0 AND price < double('infinity')")


def to_asset_quotes(feed: DataFrame) -> DataFrame:
    """Return valid quotes keyed by asset, without deduplicating.

    Native coin quotes are replicated for each chain that uses the coin.
    """
    quotes = filter_valid_quotes(feed)
    quote_columns = ("symbol", "price_minute", "price")
    token_quotes = quotes.filter(
        f"blockchain IS NOT NULL AND contract_address != {NATIVE_TOKEN}"
    )
    native_quotes = unfold(
        quotes.filter("blockchain IS NULL AND contract_address IS NULL").filter(
            is_in("symbol", sorted({coin.symbol for coin in NATIVE_COINS.values()}))
        ),
        *(
            {"chain": literal(name), "coin": literal(coin.symbol)}
            for name, coin in NATIVE_COINS.items()
        ),
    )
    return token_quotes.selectExpr(
        "blockchain", "contract_address AS token_address", *quote_columns
    ).union(
        native_quotes.filter("symbol = coin").selectExpr(
            "chain", NATIVE_TOKEN, *quote_columns
        )
    )


def minute_prices(feed: DataFrame) -> DataFrame:
    """Deduplicate quotes to one ``price`` per asset and ``price_minute``, keeping the highest."""
    return (
        to_asset_quotes(feed)
        .groupBy(*ASSET_KEY, "price_minute")
        .agg(*aliased_columns(price="max(price)"))
    )


def aggregate_daily_prices(feed: DataFrame, agg_func: str) -> DataFrame:
    """Aggregate distinct quotes into one ``price`` per asset and ``block_date``.

    A day has only 1,440 minutes, so even an exact median uses little memory.
    """
    return (
        to_asset_quotes(feed)
        .distinct()
        .groupBy(*ASSET_KEY, *aliased_columns(block_date=day_of("price_minute")))
        .agg(*aliased_columns(price=f"{agg_func}(price)"))
    )


def load_prices(inputs: Inputs) -> DataFrame:
    return inputs.shared(ASSET_PRICES, lambda: minute_prices(inputs["minute_prices"]))


def with_price(
    rows: DataFrame,
    prices: DataFrame,
    token: str,
    name: str = "price_usd",
    at: str = "block_time",
) -> DataFrame:
    """Add the minute price of ``token``. Joining on the minute reduces skew from hot tokens."""
    join_keys = [("_minute", "price_minute"), *chain_join_keys(token, "token_address")]
    # Precompute the minute: a join key expression would be re-evaluated on every row comparison.
    rows_with_minute = rows.withColumns(column_map(_minute=truncate_to_minute(at)))
    return lookup(rows_with_minute, prices, join_keys, **{name: "price"}).drop(
        "_minute"
    )


def with_coin_price(
    rows: DataFrame, prices: DataFrame, at: str = "block_time"
) -> DataFrame:
    """Add ``coin_price``, the minute price of the chain's native coin."""
    coin_prices = prices.filter(f"token_address = {NATIVE_TOKEN}")
    return lookup(
        rows,
        coin_prices,
        chain_join_keys(truncate_to_minute(at), "price_minute"),
        coin_price="price",
    )


def with_midnight_price(rows: DataFrame, prices: DataFrame, token: str) -> DataFrame:
    """Add ``price_usd``, the minute price of ``token`` at the start of ``block_date``."""
    price_date = day_of("price_minute")
    midnight_prices = prices.filter(f"price_minute = {start_of_day(price_date)}")
    join_keys = [*chain_join_keys(token, "token_address"), ("block_date", price_date)]
    return lookup(rows, midnight_prices, join_keys, price_usd="price")


def with_daily_price(rows: DataFrame, day_prices: DataFrame) -> DataFrame:
    """Add ``price_usd`` from ``aggregate_daily_prices``, joining on asset and ``block_date``."""
    return lookup(rows, day_prices, [*ASSET_KEY, "block_date"], price_usd="price")


def with_units(
    rows: DataFrame, tokens: DataFrame, token: str, default_decimals: int | None = None
) -> DataFrame:
    """Add the ``symbol`` and ``decimals`` of ``token``, which may be the native coin."""
    is_native = f"{token} = {NATIVE_TOKEN}"
    decimals = f"IF({is_native}, {NATIVE_DECIMALS}, decimals)"
    return with_token(
        rows, tokens, token, symbol="symbol", decimals="decimals"
    ).withColumns(
        column_map(
            symbol=f"IF({is_native}, {NATIVE_SYMBOL}, symbol)",
            decimals=f"coalesce({decimals}, {literal(default_decimals)})",
        )
    )


def with_value(
    rows: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    token: str = "token_address",
    amount_raw: str = "amount_raw",
    default_decimals: int | None = None,
) -> DataFrame:
    """Add the ``symbol``, ``amount`` and ``amount_usd`` of a raw amount at ``block_time``."""
    return (
        rows.transform(with_units, tokens, token, default_decimals)
        .transform(with_price, prices, token)
        .withColumns(
            column_map(
                amount=to_token_units(amount_raw, "decimals"),
                amount_usd="amount * price_usd",
            )
        )
        .drop("decimals", "price_usd")
    )
