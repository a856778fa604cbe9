"""Daily balances derived from the balance readings feed."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import (
    DEFAULT_DECIMALS,
    to_token_units,
    parse_raw_amount,
)
from ledgerloom.functions.expressions import column_map, literal, is_in
from ledgerloom.functions.times import day_of, start_of_day
from ledgerloom.operators.calendars import expand_days, spread, with_last_day
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.plans.prices.valuation import (
    NATIVE_TOKEN,
    load_prices,
    with_midnight_price,
)
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import BY_DAY, BY_MONTH, Table

HOLDING_KEY = (
    "blockchain",
    "wallet_address",
    "token_standard",
    "token_address",
    "token_id",
)
HOLDING_SCHEMA = """blockchain string, wallet_address string, token_standard string,
    token_address string, token_id string"""

SNAPSHOTS = Table(
    "balance_snapshots_daily",
    f"""{HOLDING_SCHEMA}, block_date date, block_number bigint, balance_raw decimal(38,0),
    balance double, token_symbol string, collection_name string""",
    key=(*HOLDING_KEY, "block_date"),
    partition_by=BY_DAY,
    time_column="block_date",
)
DAILY_BALANCES = Table(
    "balances_daily",
    f"{HOLDING_SCHEMA}, block_date date, balance double, balance_usd double, last_updated date",
    key=SNAPSHOTS.key,
    partition_by=BY_MONTH,
    time_column="block_date",
)
SUBSET_BALANCES = replace(
    DAILY_BALANCES, name="subset_balances_incremental", partition_by=BY_DAY
)
SUBSET_STATE = Table(
    "subset_last_readings",
    f"{HOLDING_SCHEMA}, block_time timestamp_ntz, block_number bigint, balance_raw string",
    key=(*HOLDING_KEY, "block_time"),
)

# Address categories the subset table tracks when no wallet or token list is given.
WATCHED_CATEGORIES = ("exchange", "treasury")


def get_closing_readings(
    readings: DataFrame, start_date: date | None = None
) -> DataFrame:
    """Return the latest reading per holding and ``block_date``.

    Of the readings on or before ``start_date``, only the latest is kept, as the initial state for
    the refresh window.
    """
    period = f"greatest(block_date, {literal(start_date)})"
    dated_readings = readings.selectExpr(
        *HOLDING_KEY,
        f"{day_of('block_time')} AS block_date",
        "block_number",
        "balance_raw",
    ).withColumns(column_map(period=period))
    return last_per_key(
        dated_readings, [*HOLDING_KEY, "period"], ["block_date", "block_number"]
    )


def enrich_readings(readings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``balance`` in token units (a count for NFTs), the token symbol and collection name."""
    decimals = f"""CASE token_standard
        WHEN 'native' THEN {DEFAULT_DECIMALS} WHEN 'erc20' THEN decimals ELSE 0 END"""
    return (
        readings.withColumns(column_map(balance_raw=parse_raw_amount("balance_raw")))
        .transform(
            with_token,
            tokens,
            "token_address",
            symbol="symbol",
            decimals="decimals",
            name="token_name",
        )
        .withColumns(
            column_map(
                balance=to_token_units("balance_raw", decimals),
                token_symbol="IF(token_standard = 'erc20', symbol, NULL)",
                collection_name="IF(token_standard IN ('erc721', 'erc1155'), name, NULL)",
            )
        )
    )


def forward_fill_balances(
    snapshots: DataFrame,
    prices: DataFrame,
    end_date: date,
    start_date: date | None = None,
) -> DataFrame:
    """Forward-fill snapshots to one priced row per holding and day with a positive balance.

    Zero-balance snapshots are dropped only after validity periods are computed, so they still
    close the previous snapshot's period.
    """
    pricing_address = f"""CASE token_standard
        WHEN 'native' THEN {NATIVE_TOKEN} WHEN 'erc20' THEN token_address END"""
    periods = with_last_day(snapshots, HOLDING_KEY, end_date).filter("balance > 0")
    if start_date is None:
        periods = spread(periods, HOLDING_KEY)
    return (
        periods.withColumnRenamed("block_date", "last_updated")
        .transform(
            expand_days, f"greatest(last_updated, {literal(start_date)})", "last_day"
        )
        .transform(with_midnight_price, prices, pricing_address)
        .withColumns(column_map(balance_usd="balance * price_usd"))
    )


def load_snapshots(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        SNAPSHOTS,
        lambda: enrich_readings(
            get_closing_readings(inputs["balance_readings"]), load_tokens(inputs)
        ),
    )


def balance_snapshots_daily(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert each holding's closing balance for every day that has a reading.

    Readings come from chain state, so they are accurate even for tokens with unreliable events.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(SNAPSHOTS, load_snapshots(run.recent_days(SNAPSHOTS)))


def balances_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forward-fill daily balances between readings and value them in USD.

    A holding has rows only for days with a positive balance.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(DAILY_BALANCES)
    balances = forward_fill_balances(
        load_snapshots(inputs), load_prices(inputs), run.run_date
    )
    return run.report(DAILY_BALANCES, balances)


def _load_watched_readings(
    inputs: Inputs, wallets: Sequence[str] | None, tokens: Sequence[str] | None
) -> DataFrame:
    readings = inputs["balance_readings"].filter(
        "token_standard IN ('native', 'erc20')"
    )
    if wallets:
        readings = readings.filter(is_in("wallet_address", wallets))
    if tokens:
        readings = readings.filter(
            is_in(f"coalesce(token_address, {NATIVE_TOKEN})", tokens)
        )
    if wallets or tokens:
        return readings
    watched_addresses = filter_by_category(load_registry(inputs), *WATCHED_CATEGORIES)
    return with_known(readings, watched_addresses, "wallet_address", "left_semi")


def _refresh_last_readings(
    run: Run,
    start_date: date | None,
    wallets: Sequence[str] | None,
    tokens: Sequence[str] | None,
) -> DataFrame:
    """Persist each watched holding's state as of ``start_date`` and its later closing readings.

    This lets a run scan only the days with new readings. The state is rebuilt from the full history
    if the watchlist has changed or the window starts earlier than in the previous run.
    """
    metadata = {
        "watched": repr([wallets, tokens]),
        "first_day": str(start_date or date.min),
    }
    inputs = run.recent_days(SUBSET_STATE, days=1).unless_lists_changed()
    previous_metadata = run.last_notes(SUBSET_STATE)
    if (
        previous_metadata.get("watched") != metadata["watched"]
        or previous_metadata["first_day"] > metadata["first_day"]
    ):
        inputs = inputs.history
    next_midnight = datetime.combine(run.run_date + timedelta(days=1), time.min)
    readings = (
        SUBSET_STATE.conform(_load_watched_readings(inputs, wallets, tokens))
        .union(inputs.stored_before_window())
        .filter(f"block_time < {literal(next_midnight)}")
    )
    closing_readings = get_closing_readings(readings, start_date).withColumns(
        column_map(block_time=start_of_day("block_date"))
    )
    run.stored(SUBSET_STATE, **metadata).replace(closing_readings)
    return run.read(SUBSET_STATE).withColumns(
        column_map(block_date=day_of("block_time"))
    )


def refresh_subset_balances(
    run: Run, wallets: Sequence[str] | None = None, tokens: Sequence[str] | None = None
) -> None:
    """Rewrite the daily balances in the run's window, starting from each holding's prior state."""
    inputs = run.scheduled(SUBSET_BALANCES, days=1)
    start_date = inputs.since and inputs.since.date()
    closing_readings = _refresh_last_readings(run, start_date, wallets, tokens)
    snapshots = enrich_readings(closing_readings, load_tokens(inputs))
    balances = forward_fill_balances(
        snapshots, load_prices(inputs), run.run_date, start_date
    )
    # Delete stale rows in the window: a holding that dropped to zero has no replacement row.
    run.merge(SUBSET_BALANCES, balances, retire=inputs.in_window("block_date"))


def subset_balances_incremental(
    spark: SparkSession,
    source_dir: str,
    wallets: Sequence[str] | None = None,
    tokens: Sequence[str] | None = None,
    backfill_days: int = 3,
    **options,
) -> DataFrame:
    """Incrementally maintain daily balances for the given ``wallets`` or ``tokens``.

    A grid for all wallets is too large to refresh often. If neither list is given, exchange and
    treasury wallets are tracked.

    A new table is built in full as of ``backfill_days`` before the run time, then backfilled one
    day at a time. A table that is one day behind needs a single refresh.
    """
    run = Run(spark, source_dir, **options)
    for daily_run in run.backfill(SUBSET_BALANCES, range(1, backfill_days + 1)):
        refresh_subset_balances(daily_run, wallets, tokens)
    return run.read(SUBSET_BALANCES)
