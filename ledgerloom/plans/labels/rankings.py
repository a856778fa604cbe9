"""Labels for top-ranked traders. Ranking is distributed to avoid a single-partition sort."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import raw
from ledgerloom.functions.expressions import column_map, literal, aliased_columns, over
from ledgerloom.functions.times import day_of, seconds_between
from ledgerloom.operators.lookups import lookup, not_in
from ledgerloom.operators.ranking import with_rank
from ledgerloom.operators.reshape import last_per_key, unfold
from ledgerloom.plans.dex.sandwiches import SANDWICHES, find_sandwiches
from ledgerloom.plans.dex.trades import TRADES, load_trades, explode_trade_sides
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.plans.prices.valuation import ASSET_KEY, to_asset_quotes
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import Table

_TRADER_KEY = ("blockchain", "address")

SMART_TRADERS = Table(
    "smart_trader_labels",
    """blockchain string, address string, total_profit double, profit_multiple double,
    profit_rank double""",
    key=_TRADER_KEY,
)
NFT_VOLUME_LABELS = Table(
    "nft_volume_labels",
    "blockchain string, address string, volume_usd double, volume_rank bigint, label_name string",
    key=_TRADER_KEY,
)

EVALUATION_PERIOD = timedelta(days=60)
MIN_MEAN_GAP_MINUTES = 60
MIN_PROFIT_RANK = 0.9
TOP_PERCENTS = (1, 5, 10)


def find_retail_takers(trades: DataFrame, excluded_addresses: DataFrame) -> DataFrame:
    """Return takers, as ``address``, with long gaps between trades and a skewed weekday distribution.

    A taker with more trades than hours between its first and last can't meet the minimum mean gap.
    Filtering those out first leaves at most one row per hour, on average, for the gap window.
    """
    weekday = f"(weekday({day_of('block_time')}) + 1)"
    trade_times = trades.selectExpr(
        "blockchain", "taker AS address", "block_time", f"{weekday} AS day"
    )
    candidates = (
        trade_times.groupBy(*_TRADER_KEY)
        .agg(
            *aliased_columns(
                n=raw("count(*)"),
                s1=raw("sum(day)"),
                s2=raw("sum(day * day)"),
                s3=raw("sum(day * day * day)"),
                span=seconds_between("min(block_time)", "max(block_time)"),
            )
        )
        .filter(f"span > (n - 1) * {60 * MIN_MEAN_GAP_MINUTES}")
        # The third central moment of the weekdays, times n cubed so that it stays an exact integer.
        .filter("n * n * s3 - 3 * n * s1 * s2 + 2 * s1 * s1 * s1 != 0")
        .transform(not_in, excluded_addresses, _TRADER_KEY)
    )
    gap_seconds = seconds_between(
        f"lag(block_time) {over(_TRADER_KEY, ['block_time'])}", "block_time"
    )
    return (
        lookup(trade_times, candidates, _TRADER_KEY, "left_semi")
        .withColumns(column_map(gap_minutes=f"{gap_seconds} div 60"))
        .groupBy(*_TRADER_KEY)
        .agg(*aliased_columns(mean_gap="avg(gap_minutes)"))
        .filter(f"mean_gap > {MIN_MEAN_GAP_MINUTES}")
    )


def compute_mark_to_market_profits(
    trades: DataFrame, price_feed: DataFrame
) -> DataFrame:
    """Revalue traded amounts at the latest quotes and return the takers with a positive profit."""
    latest_quotes = last_per_key(
        to_asset_quotes(price_feed).drop("symbol"), ASSET_KEY, ["price_minute", "price"]
    )
    return (
        lookup(
            explode_trade_sides(trades).filter("amount IS NOT NULL"),
            latest_quotes,
            ASSET_KEY,
            "inner",
            now="price",
        )
        .groupBy("blockchain", *aliased_columns(address="taker"))
        .agg(
            *aliased_columns(
                total_profit="sum(amount * now - amount_usd)", volume="sum(amount_usd)"
            )
        )
        .filter("total_profit > 0 AND volume > 0")
        .withColumns(column_map(profit_multiple="total_profit / volume"))
    )


def select_most_profitable(profits: DataFrame) -> DataFrame:
    """Return each chain's top traders by percent rank of ``profit_multiple``."""
    return (
        with_rank(profits, ["blockchain"], ["profit_multiple"])
        .withColumns(
            column_map(profit_rank="coalesce(try_divide(rank - 1, population - 1), 0)")
        )
        .filter(f"profit_rank >= {literal(MIN_PROFIT_RANK)}")
    )


def rank_top_nft_traders(sales: DataFrame) -> DataFrame:
    """Rank NFT traders by USD volume and return those in the top percentile tiers.

    A sale counts toward both its buyer and its seller, but only once if they are the same address.
    """
    volumes = (
        unfold(sales, {"address": "buyer"}, {"address": "nullif(seller, buyer)"})
        .filter("address IS NOT NULL AND price_usd IS NOT NULL")
        .groupBy(*_TRADER_KEY)
        .agg(*aliased_columns(volume_usd="round(sum(price_usd), 2)"))
    )
    tier_clauses = (
        f"WHEN 100 * rank <= {percent} * population THEN 'Top {percent}%'"
        for percent in TOP_PERCENTS
    )
    return (
        with_rank(volumes, [], ["-volume_usd", *_TRADER_KEY])
        .withColumns(
            column_map(
                volume_rank="rank", label_name=f"CASE {' '.join(tier_clauses)} END"
            )
        )
        .filter("label_name IS NOT NULL")
    )


def load_smart_traders(inputs: Inputs) -> DataFrame:
    trades = inputs.reusable(TRADES, load_trades)
    attacks = inputs.shared(SANDWICHES, lambda: find_sandwiches(trades))
    excluded_addresses = attacks.selectExpr("blockchain", "tx_from AS address").union(
        inputs["chain_traces"].select("blockchain", "contract_address").dropna()
    )
    eligible_trades = trades.filter(
        f"""block_time > {literal(inputs.run.run_time - EVALUATION_PERIOD)} AND amount_usd IS NOT NULL
        AND token_bought_symbol != '' AND token_sold_symbol != ''"""
    )
    profits = compute_mark_to_market_profits(eligible_trades, inputs["minute_prices"])
    retail_profits = lookup(
        profits,
        find_retail_takers(eligible_trades, excluded_addresses),
        _TRADER_KEY,
        "left_semi",
    )
    return select_most_profitable(retail_profits)


def smart_trader_labels(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Label the most profitable retail traders.

    Contracts, sandwich attackers and traders with bot-like timing are excluded first. The top 10%
    of the remaining profitable traders are labelled.
    """
    run = Run(spark, source_dir, **options)
    return run.report(SMART_TRADERS, load_smart_traders(run.history(SMART_TRADERS)))


def nft_volume_labels(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Label the top NFT traders by their global volume rank across all chains.

    Buying and selling both count toward a trader's volume.
    """
    run = Run(spark, source_dir, **options)
    return run.report(
        NFT_VOLUME_LABELS,
        rank_top_nft_traders(load_sales(run.history(NFT_VOLUME_LABELS))),
    )
