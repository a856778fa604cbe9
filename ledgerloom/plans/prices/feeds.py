"""Datasets derived from the minute price feed: forward fill, daily bars, latest prices, latency."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, literal, aliased_columns, over
from ledgerloom.functions.times import day_of, truncate_to_minute, seconds_between
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.plans.prices.valuation import (
    ASSET_PRICES,
    load_prices,
    filter_valid_quotes,
)
from ledgerloom.run import Run
from ledgerloom.storage.table import Table

SERIES_KEY = ("blockchain", "contract_address", "symbol")

FILLED_PRICES = Table(
    "prices_forward_fill",
    """blockchain string, contract_address string, symbol string, price_minute timestamp_ntz,
    price double, is_filled boolean""",
    key=(*SERIES_KEY, "price_minute"),
)
DAILY_BARS = Table(
    "prices_daily_bars",
    """blockchain string, contract_address string, symbol string, price_date date,
    price_open double, price_high double, price_low double, price_close double, price_mean double,
    quotes bigint""",
    key=(*SERIES_KEY, "price_date"),
)
PRICE_HISTORY = Table(
    "prices_latest_historical",
    """blockchain string, contract_address string, symbol string, price_minute timestamp_ntz,
    price double, decimals int""",
    key=SERIES_KEY,
)
LATEST_PRICES = replace(
    PRICE_HISTORY,
    name="prices_latest",
    schema=f"{PRICE_HISTORY.schema}, is_recent boolean",
)
LATENCY_LOG = Table(
    "price_latency_monitor",
    "recorded_at timestamp_ntz, series_count bigint, max_latency bigint, latency_sketch binary",
    key=("recorded_at",),
)

# Maximum delay of late-arriving quotes; older minutes are considered final.
FINALITY_DELAY = timedelta(hours=1)
# A series with no quotes in this window is considered inactive rather than late.
MONITORING_WINDOW = timedelta(days=7)
# Size of the KLL latency sketch, giving a rank error of about 0.1%.
SKETCH_SIZE = 2048


def forward_fill_recent_minutes(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Keep finalized quotes unchanged and forward-fill later minutes up to ``run_time``."""
    finality_cutoff = literal(run_time - FINALITY_DELAY)
    now = literal(run_time)
    quotes = (
        filter_valid_quotes(feed)
        .select(*SERIES_KEY, "price_minute", "price")
        .distinct()
    )
    finalized_quotes = quotes.filter(f"price_minute <= {finality_cutoff}").selectExpr(
        "*", "false AS is_filled"
    )

    next_quote_time = f"lead(price_minute) {over(SERIES_KEY, ['price_minute'])}"
    minutes = f"sequence({truncate_to_minute('price_minute')}, nvl(next_quote, {now}), INTERVAL 1 MINUTE)"
    filled_quotes = (
        quotes.filter(f"price_minute BETWEEN {finality_cutoff} AND {now}")
        .withColumns(column_map(next_quote=next_quote_time))
        .withColumns(column_map(open_minute=f"explode({minutes})"))
        .filter(f"open_minute > {finality_cutoff} AND open_minute >= price_minute")
        .filter("next_quote IS NULL OR open_minute < next_quote")
        .selectExpr(*SERIES_KEY, "open_minute", "price", "open_minute > price_minute")
    )
    return finalized_quotes.union(filled_quotes)


def aggregate_daily_bars(feed: DataFrame, before: datetime) -> DataFrame:
    """Compute daily OHLC and mean prices per series from deduplicated quotes."""
    return (
        filter_valid_quotes(feed)
        .filter(f"price_minute < {literal(before)}")
        .select(*SERIES_KEY, "price_minute", "price")
        .distinct()
        .groupBy(*SERIES_KEY, *aliased_columns(price_date=day_of("price_minute")))
        .agg(
            *aliased_columns(
                price_open="min_by(price, price_minute)",
                price_high="max(price)",
                price_low="min(price)",
                price_close="max_by(price, price_minute)",
                price_mean="avg(price)",
                quotes="count(*)",
            )
        )
    )


def get_latest_quotes(feed: DataFrame) -> DataFrame:
    """Return the latest valid quote for each series."""
    quotes = filter_valid_quotes(feed).select(
        *SERIES_KEY, "price_minute", "price", "decimals"
    )
    return last_per_key(quotes, SERIES_KEY, ["price_minute"])


def summarise_latency(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row of latency metrics as of ``run_time``, or no rows if no series is active."""
    now = literal(run_time)
    return (
        filter_valid_quotes(feed)
        .filter(
            f"price_minute BETWEEN {literal(run_time - MONITORING_WINDOW)} AND {now}"
        )
        .filter(f"loaded_at <= {now}")
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(latency=seconds_between("max(price_minute)", now)))
        .select(
            *aliased_columns(
                recorded_at=now,
                series_count="count(*)",
                max_latency="max(latency)",
                latency_sketch=f"kll_sketch_agg_bigint(latency, {SKETCH_SIZE})",
            )
        )
        .filter("series_count > 0")
    )


def prices_with_native(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert one price per asset and minute, including native coins.

    Each chain's native coin is listed under the zero address, so a single join prices coins and
    tokens.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(ASSET_PRICES, load_prices(run.recent_days(ASSET_PRICES)))


def prices_forward_fill(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forward-fill the last hour of minute prices for every active series.

    Recent quotes may arrive late, but dashboards need a current price. Older gaps reflect missing
    data and are not filled. The result is also registered as a temp view of the same name.
    """
    run = Run(spark, source_dir, **options)
    filled_prices = run.report(
        FILLED_PRICES,
        forward_fill_recent_minutes(run.source("minute_prices"), run.run_time),
    )
    filled_prices.createOrReplaceTempView(FILLED_PRICES.name)
    return filled_prices


def prices_daily_bars(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Aggregate each price series into one OHLC bar per completed day.

    The current day is excluded because its closing price isn't known yet.
    """
    run = Run(spark, source_dir, **options)
    today = datetime.combine(run.run_date, time.min)
    return run.replace(
        DAILY_BARS, aggregate_daily_bars(run.source("minute_prices"), before=today)
    )


def prices_latest(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the latest quote for every series, regardless of age.

    A snapshot of the latest quotes before the run's month is stored once a month. Later runs read
    only that snapshot plus current-month and late-arriving quotes.
    """
    run = Run(spark, source_dir, **options)
    feed = run.source("minute_prices")
    month_start = run.run_date.replace(day=1)
    is_recent = f"price_minute >= {literal(datetime.combine(month_start, time.min))}"

    snapshot_time = run.last_run_time(PRICE_HISTORY)
    if snapshot_time and snapshot_time.date().replace(day=1) == month_start:
        new_quotes = feed.filter(f"{is_recent} OR loaded_at > {literal(snapshot_time)}")
    else:
        run.stored(PRICE_HISTORY).replace(
            get_latest_quotes(feed.filter(f"NOT {is_recent}"))
        )
        new_quotes = feed.filter(is_recent)
    snapshot = run.read(PRICE_HISTORY)
    latest_quotes = get_latest_quotes(
        snapshot.unionByName(new_quotes.select(*snapshot.columns))
    )
    return run.report(
        LATEST_PRICES, latest_quotes.withColumns(column_map(is_recent=is_recent))
    )


def price_latency_monitor(
    spark: SparkSession,
    source_dir: str,
    hours_ago: Sequence[int] = (2, 1, 0),
    **options,
) -> DataFrame:
    """Log price feed latency, one row per hourly check.

    Missing checks are backfilled for each offset in ``hours_ago``.

    Each row stores a mergeable quantile sketch, so rows can be rolled up by day or week.
    """
    run = Run(spark, source_dir, **options)
    latency_log = run.stored(LATENCY_LOG)
    for hours in hours_ago:
        checked_at = run.run_time - timedelta(hours=hours)
        latency_log.insert_new(
            summarise_latency(run.source("minute_prices"), checked_at)
        )
    quantiles = column_map(
        latency_p50="double(kll_sketch_get_quantile_bigint(latency_sketch, 0.5))",
        latency_p90="double(kll_sketch_get_quantile_bigint(latency_sketch, 0.9))",
    )
    return latency_log.read().withColumns(quantiles).drop("latency_sketch")
