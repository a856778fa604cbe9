"""Token balances derived from transfer events by double-entry bookkeeping."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import ZERO_ADDRESS
from ledgerloom.functions.amounts import (
    WIDE_SUM_TYPE,
    narrow,
    negate,
    to_token_units,
    wide_total,
    widen,
)
from ledgerloom.functions.expressions import column_map, literal, aliased_columns, over
from ledgerloom.functions.times import (
    day_of,
    to_epoch_hour,
    truncate_to_hour,
    start_of_day,
    from_epoch_hour,
)
from ledgerloom.operators.calendars import expand_along, with_last_day
from ledgerloom.operators.lookups import not_in
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.prices.valuation import ASSET_KEY, load_prices, with_price
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import (
    BALANCE_EVENTS,
    extract_erc20_transfers,
    get_invalid_erc20_transfers,
)
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_DAY, BY_MONTH, Table
from ledgerloom.storage.validation import no_rows_where

ACCOUNT_KEY = ("blockchain", "wallet_address", "token_address")

HOURLY_CHANGES = Table(
    "balance_changes_hourly",
    f"""blockchain string, wallet_address string, token_address string, block_hour timestamp_ntz,
    change {WIDE_SUM_TYPE}""",
    key=(*ACCOUNT_KEY, "block_hour"),
    partition_by=BY_MONTH,
    time_column="block_hour",
)
ROLLING_BALANCES = Table(
    "rolling_balances_hourly",
    """blockchain string, wallet_address string, token_address string, block_hour timestamp_ntz,
    change_raw decimal(38,0), balance_raw decimal(38,0), balance double, recency_index int""",
    key=HOURLY_CHANGES.key,
)
NONCOMPLIANT_TOKENS = Table(
    "noncompliant_tokens",
    """blockchain string, token_address string, wallets bigint, first_day date,
    lowest_balance double""",
    key=ASSET_KEY,
)
BALANCE_GRID = Table(
    "wallet_balance_grid",
    """blockchain string, wallet_address string, token_address string, block_date date,
    balance_raw decimal(38,0), balance double, balance_usd double""",
    key=(*ACCOUNT_KEY, "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
    rebalance=False,
)
HOURLY_GRID = Table(
    "wallet_balance_grid_hourly",
    """blockchain string, wallet_address string, token_address string, block_hour timestamp_ntz,
    balance_raw decimal(38,0), balance double, balance_usd double""",
    key=HOURLY_CHANGES.key,
    partition_by=BY_DAY,
    time_column="block_hour",
    rebalance=False,
)
LATEST_BALANCES = Table(
    "wallet_balances_latest",
    """blockchain string, wallet_address string, token_address string, symbol string,
    last_change_hour timestamp_ntz, balance_raw decimal(38,0), balance double,
    balance_usd double""",
    key=ACCOUNT_KEY,
)

# The threshold is in token units and allows for rounding error.
IS_NEGATIVE_BALANCE = "balance < -0.001D"
# Latest balances are priced this long before the run time, to allow for late-arriving quotes.
PRICE_DELAY = timedelta(minutes=10)


def to_double_entries(token_events: DataFrame) -> DataFrame:
    """Split events into credit and debit entries, each with a signed, widened ``change``."""
    entries = unfold(
        extract_erc20_transfers(token_events, BALANCE_EVENTS)
        .drop("event_name", "block_number")
        .distinct(),
        {"wallet_address": "to_address", "gain": "amount_raw"},
        {"wallet_address": "from_address", "gain": negate("amount_raw")},
    ).filter(f"gain IS NOT NULL AND wallet_address != {literal(ZERO_ADDRESS)}")
    return entries.withColumnRenamed("contract_address", "token_address").withColumns(
        column_map(block_hour=truncate_to_hour("block_time"), change=widen("gain"))
    )


def aggregate_hourly_changes(token_events: DataFrame) -> DataFrame:
    """Sum changes per account and hour, which bounds window partition size for busy accounts."""
    hourly_groups = to_double_entries(token_events).groupBy(*HOURLY_CHANGES.key)
    return hourly_groups.agg(*aliased_columns(change=wide_total("change")))


def _compute_running_balances(
    changes: DataFrame, tokens: DataFrame, period: str
) -> DataFrame:
    return (
        changes.withColumns(
            column_map(total=wide_total("change", over(ACCOUNT_KEY, [period])))
        )
        .transform(
            with_token, tokens, "token_address", symbol="symbol", decimals="decimals"
        )
        .withColumns(
            column_map(
                balance_raw=narrow("total"),
                balance=to_token_units("balance_raw", "decimals"),
            )
        )
        .drop("change", "total", "decimals")
    )


def compute_hourly_balances(changes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute the running balance after each hourly change; ``recency_index`` 1 is the latest."""
    recency_rank = f"row_number() {over(ACCOUNT_KEY, ['block_hour DESC'])}"
    ranked_changes = changes.withColumns(
        column_map(change_raw=narrow("change"), recency_index=recency_rank)
    )
    return _compute_running_balances(ranked_changes, tokens, "block_hour")


def compute_day_end_balances(
    changes: DataFrame, tokens: DataFrame, end_date: date
) -> DataFrame:
    """Compute each account's closing balance on days with a change, valid through ``last_day``."""
    return (
        changes.groupBy(*ACCOUNT_KEY, *aliased_columns(block_date=day_of("block_hour")))
        .agg(
            *aliased_columns(
                change=wide_total("change"), last_change_hour="max(block_hour)"
            )
        )
        .withColumns(
            column_map(
                is_latest=f"lead(false, 1, true) {over(ACCOUNT_KEY, ['block_date'])}"
            )
        )
        .transform(with_last_day, ACCOUNT_KEY, end_date)
        .transform(_compute_running_balances, tokens, "block_date")
    )


def find_noncompliant_tokens(day_end_balances: DataFrame) -> DataFrame:
    """Find tokens with negative balances, which indicate balance changes without an event."""
    return (
        day_end_balances.filter(IS_NEGATIVE_BALANCE)
        .groupBy(*ASSET_KEY)
        .agg(
            *aliased_columns(
                wallets="count(DISTINCT wallet_address)",
                first_day="min(block_date)",
                lowest_balance="min(balance)",
            )
        )
    )


def filter_compliant_tokens(day_end_balances: DataFrame) -> DataFrame:
    """Exclude tokens that have a negative day-end balance in any wallet."""
    day_end_balances = materialize(day_end_balances)
    return not_in(
        day_end_balances, day_end_balances.filter(IS_NEGATIVE_BALANCE), ASSET_KEY
    )


def build_daily_balance_grid(
    day_end_balances: DataFrame, prices: DataFrame
) -> DataFrame:
    """Forward-fill balances to one row per account and day, valued at the day's opening price."""
    price_date = day_of("price_minute")
    opening_prices = prices.filter(f"price_minute = {start_of_day(price_date)}")
    step_bounds = column_map(
        first_step="unix_date(block_date)", last_step="unix_date(last_day)"
    )
    grid = _expand_and_price_periods(
        day_end_balances.withColumns(step_bounds),
        opening_prices,
        f"unix_date({price_date})",
    )
    return grid.withColumns(column_map(block_date="date_from_unix_date(step)"))


def build_hourly_balance_grid(
    changes: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    start_hour: datetime | None,
    end_hour: datetime,
) -> DataFrame:
    """Forward-fill hourly closing balances through ``end_hour``, at each hour's opening price.

    Each account's rows start at its first change. If ``start_hour`` is given, all earlier changes
    are summed into that hour.
    """
    next_change_hour = f"lead(block_hour) {over(ACCOUNT_KEY, ['block_hour'])}"
    opening_prices = prices.filter(f"price_minute = {truncate_to_hour('price_minute')}")
    if start_hour:
        opening_prices = opening_prices.filter(f"price_minute >= {literal(start_hour)}")
        clamped_hour = aliased_columns(
            block_hour=f"greatest(block_hour, {literal(start_hour)})"
        )
        changes = changes.groupBy(*ACCOUNT_KEY, *clamped_hour).agg(
            *aliased_columns(change=wide_total("change"))
        )
    periods = (
        changes.filter(f"block_hour <= {literal(end_hour)}")
        .withColumns(
            column_map(
                until=f"least({next_change_hour} - INTERVAL 1 HOUR, {literal(end_hour)})"
            )
        )
        .transform(_compute_running_balances, tokens, "block_hour")
        .withColumns(
            column_map(
                first_step=to_epoch_hour("block_hour"), last_step=to_epoch_hour("until")
            )
        )
    )
    grid = _expand_and_price_periods(
        periods, opening_prices, to_epoch_hour("price_minute")
    )
    return grid.withColumns(column_map(block_hour=from_epoch_hour("step")))


def _expand_and_price_periods(
    periods: DataFrame, opening_prices: DataFrame, step_expr: str
) -> DataFrame:
    """Expand each balance period to one row per time step, valued at that step's opening price."""
    price_series = opening_prices.selectExpr(
        *ASSET_KEY, f"{step_expr} AS step", "price AS value"
    )
    return (
        periods.select(
            *ACCOUNT_KEY, "balance_raw", "balance", "first_step", "last_step"
        )
        .transform(expand_along, price_series, ASSET_KEY, "wallet_address")
        .withColumns(column_map(balance_usd="balance * value"))
    )


def price_latest_balances(
    day_end_balances: DataFrame, prices: DataFrame, run_time: datetime
) -> DataFrame:
    """Value each account's latest balance at the minute price ``PRICE_DELAY`` before the run."""
    price_minute = literal((run_time - PRICE_DELAY).replace(second=0, microsecond=0))
    return (
        day_end_balances.filter("is_latest")
        .transform(
            with_price,
            prices.filter(f"price_minute = {price_minute}"),
            "token_address",
            at=price_minute,
        )
        .withColumns(column_map(balance_usd="balance * price_usd"))
    )


def load_day_end_balances(inputs: Inputs) -> DataFrame:
    changes = inputs.shared(
        HOURLY_CHANGES, lambda: to_double_entries(inputs["token_events"])
    )
    return compute_day_end_balances(changes, load_tokens(inputs), inputs.run.run_date)


def rolling_balances_hourly(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute each wallet's hourly running token balances from events.

    Only the hourly changes are persisted between runs, because a late-arriving event affects every
    subsequent balance.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(HOURLY_CHANGES)
    run.merge(
        HOURLY_CHANGES.quarantine, get_invalid_erc20_transfers(inputs["token_events"])
    )
    changes = run.merge(
        HOURLY_CHANGES, aggregate_hourly_changes(inputs["token_events"])
    )
    return run.report(
        ROLLING_BALANCES, compute_hourly_balances(changes, load_tokens(inputs))
    )


def noncompliant_tokens(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report tokens whose balances can't be reconstructed from their events.

    A real balance can't be negative, so a negative day-end balance means the token mints or
    transfers without emitting an event. The balance grids and latest balances exclude these tokens.
    """
    run = Run(spark, source_dir, **options)
    day_end_balances = load_day_end_balances(run.history(NONCOMPLIANT_TOKENS))
    return run.report(NONCOMPLIANT_TOKENS, find_noncompliant_tokens(day_end_balances))


def wallet_balance_grid(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build a dense daily grid of balances and USD values per wallet and token.

    The grid has no date gaps, so a point-in-time query is a simple filter. It is published only if
    the negative balance check passes.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(BALANCE_GRID)
    grid = build_daily_balance_grid(
        filter_compliant_tokens(load_day_end_balances(inputs)), load_prices(inputs)
    )
    return run.replace(
        BALANCE_GRID, grid, checks=[no_rows_where(BALANCE_GRID, IS_NEGATIVE_BALANCE)]
    )


def wallet_balance_grid_hourly(
    spark: SparkSession, source_dir: str, hours: int | None = None, **options
) -> DataFrame:
    """Build a dense hourly grid of balances and USD values per wallet and token.

    The grid spans from each account's first change through the hour of the run. ``hours`` limits
    the output to that many trailing hours, but balances still reflect the full history. As in the
    daily grid, noncompliant tokens are excluded.
    """
    if hours is not None and hours < 1:
        raise ValueError("hours must be positive")
    run = Run(spark, source_dir, **options)
    inputs = run.history(HOURLY_GRID)
    tokens = load_tokens(inputs)
    changes = inputs.reusable(
        HOURLY_CHANGES,
        lambda sources: aggregate_hourly_changes(sources["token_events"]),
    )
    negative_balances = compute_day_end_balances(changes, tokens, run.run_date).filter(
        IS_NEGATIVE_BALANCE
    )
    end_hour = run.run_time.replace(minute=0, second=0, microsecond=0)
    start_hour = None if hours is None else end_hour - timedelta(hours=hours - 1)
    compliant_changes = not_in(changes, negative_balances, ASSET_KEY)
    return run.report(
        HOURLY_GRID,
        build_hourly_balance_grid(
            compliant_changes, tokens, load_prices(inputs), start_hour, end_hour
        ),
    )


def wallet_balances_latest(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report the latest balance and USD value per wallet and token.

    Noncompliant tokens are excluded.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(LATEST_BALANCES)
    day_end_balances = filter_compliant_tokens(load_day_end_balances(inputs))
    return run.report(
        LATEST_BALANCES,
        price_latest_balances(day_end_balances, load_prices(inputs), run.run_time),
    )
