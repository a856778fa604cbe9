"""DEX trades enriched with symbols, token amounts and USD values."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, literal
from ledgerloom.functions.times import month_of
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.dex.base_trades import (
    BASE_TRADES,
    load_base_trades,
    normalise_swaps,
)
from ledgerloom.plans.dex.pools import load_pools
from ledgerloom.plans.prices.valuation import load_prices, minute_prices, with_price
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import BY_MONTH_CHAIN_PROJECT, Table
from ledgerloom.storage.validation import row_count_matches_keys, unique_key

TRADES = Table(
    "dex_trades",
    """blockchain string, tx_hash string, evt_index int, block_month date, block_number bigint,
    block_time timestamp_ntz, project string, pool_version string, pool_address string,
    token_bought_address string, token_sold_address string, token_bought_symbol string,
    token_sold_symbol string, token_pair string, token_bought_amount double,
    token_sold_amount double, amount_usd double, taker string, maker string, tx_from string""",
    extra="""token_bought_amount_raw decimal(38,0), token_sold_amount_raw decimal(38,0),
    token_bought_trusted boolean, token_sold_trusted boolean""",
    key=EVENT_KEY,
    partition_by=BY_MONTH_CHAIN_PROJECT,
)
SCHEDULED_TRADES = replace(
    TRADES,
    name="dex_trades_incremental",
    schema="""blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    project string, token_pair string, amount_usd double, written_at timestamp_ntz""",
    extra="""block_number bigint, pool_version string, pool_address string,
    token_bought_address string, token_sold_address string, token_bought_symbol string,
    token_sold_symbol string, token_bought_amount double, token_sold_amount double, taker string,
    maker string, tx_from string""",
)

SIDES = ("bought", "sold")

# Canonical pair name, independent of trade direction.
TOKEN_PAIR = """IF(lower(token_bought_symbol) > lower(token_sold_symbol),
    concat(token_sold_symbol, '-', token_bought_symbol),
    concat(token_bought_symbol, '-', token_sold_symbol))"""


def enrich_trades(
    base_trades: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add token metadata, token amounts and a USD value taken from one side of each trade.

    Trusted tokens take precedence because illiquid tokens have unreliable prices.
    """
    trades = base_trades
    for side in SIDES:
        prefix = f"token_{side}"
        metadata_columns = {
            f"{prefix}_symbol": "symbol",
            f"{prefix}_decimals": "decimals",
            f"{prefix}_trusted": "is_trusted",
        }
        trades = with_token(trades, tokens, f"{prefix}_address", **metadata_columns)
        trades = with_price(trades, prices, f"{prefix}_address", f"{prefix}_price")

    amounts = {
        f"token_{side}_amount": to_token_units(
            f"token_{side}_amount_raw",
            f"coalesce(amount_decimals, token_{side}_decimals)",
        )
        for side in SIDES
    }
    return trades.withColumns(
        column_map(
            **amounts,
            amount_usd="""coalesce(
                IF(token_bought_trusted, token_bought_amount * token_bought_price, NULL),
                IF(token_sold_trusted, token_sold_amount * token_sold_price, NULL),
                token_bought_amount * token_bought_price,
                token_sold_amount * token_sold_price)""",
            token_pair=TOKEN_PAIR,
            taker="coalesce(taker, tx_from)",
            block_month=month_of("block_time"),
        )
    )


def explode_trade_sides(trades: DataFrame) -> DataFrame:
    """Return one row per trade side, with its ``token_address``, ``symbol`` and ``amount``."""
    return unfold(
        trades,
        *(
            {
                "is_bought": literal(side == "bought"),
                "token_address": f"token_{side}_address",
                "symbol": f"token_{side}_symbol",
                "is_trusted": f"token_{side}_trusted IS TRUE",
                "amount": f"token_{side}_amount",
            }
            for side in SIDES
        ),
    )


def load_trades(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        TRADES,
        lambda: enrich_trades(
            load_base_trades(inputs), load_tokens(inputs), load_prices(inputs)
        ),
    )


def dex_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert trades with symbols, token amounts and USD values into the main trade table.

    Volume, price and label jobs all depend on it. It is published only if it has exactly one row
    per base trade.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(TRADES)
    base_trades = inputs.reusable(BASE_TRADES, load_base_trades)
    trades = enrich_trades(base_trades, load_tokens(inputs), load_prices(inputs))
    window_filter = inputs.in_window()
    checks = [
        unique_key(TRADES, window_filter),
        row_count_matches_keys(TRADES, base_trades, window_filter),
    ]
    return run.merge(TRADES, trades, checks=checks)


def refresh_scheduled_trades(run: Run) -> None:
    """Run one incremental load, using only the swaps and prices ingested by its run time."""
    inputs = run.scheduled(SCHEDULED_TRADES, days=1)
    ingestion_filter = f"loaded_at <= {literal(run.run_time)}"
    swaps = inputs["swap_events"].filter(ingestion_filter)
    trades = enrich_trades(
        normalise_swaps(swaps, load_pools(inputs), inputs.transactions_of(swaps)),
        load_tokens(inputs),
        minute_prices(inputs["minute_prices"].filter(ingestion_filter)),
    )
    run.merge(
        SCHEDULED_TRADES,
        trades.withColumns(column_map(written_at=literal(run.run_time))),
    )
    run.stored(SCHEDULED_TRADES).compact()


def dex_trades_incremental(
    spark: SparkSession, source_dir: str, backfill_days: int = 3, **options
) -> DataFrame:
    """Load trades in daily increments, each using only the data ingested by its run time.

    Each load recomputes its own day and the previous day, and sets ``written_at`` on those rows.
    Late-arriving data outside this lookback window is only picked up by a full refresh.

    A new table is built in full as of ``backfill_days`` before the run time, and then backfilled
    one day at a time. A table that is one day behind gets a single refresh.
    """
    run = Run(spark, source_dir, **options)
    for daily_run in run.backfill(SCHEDULED_TRADES, range(1, backfill_days + 1)):
        refresh_scheduled_trades(daily_run)
    return run.read(SCHEDULED_TRADES)
