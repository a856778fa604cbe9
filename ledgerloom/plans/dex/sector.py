"""End-to-end build of the DEX sector, and reconciliation against raw swaps."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.dex.base_trades import BASE_TRADES, load_base_trades
from ledgerloom.plans.dex.pools import POOLS, load_named_pools
from ledgerloom.plans.dex.trades import TRADES, load_trades
from ledgerloom.plans.registries.tokens import TOKENS, load_tokens
from ledgerloom.run import Run
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table
from ledgerloom.storage.validation import unique_key

MONTHLY_VOLUME = Table(
    "dex_sector_build",
    """blockchain string, project string, block_month date, trades bigint, priced_trades bigint,
    takers bigint, volume_usd double""",
    key=("blockchain", "project", "block_month"),
)
RECONCILIATION = Table(
    "trade_reconciliation",
    """blockchain string, block_date date, source_rows bigint, distinct_swaps bigint, trades bigint,
    counts_match boolean, unpriced_trades bigint, pricing_ok boolean, control_total_usd double""",
    key=("blockchain", "block_date"),
)
SWAPS_WITHOUT_TRADE = Table(
    "swaps_without_trade",
    "blockchain string, tx_hash string, evt_index int, block_date date",
    key=EVENT_KEY,
)

# The sector's tables in build order: each is derived from the sources and the ones before it.
SECTOR_TABLES = (
    (TOKENS, load_tokens),
    (POOLS, load_named_pools),
    (BASE_TRADES, load_base_trades),
    (TRADES, load_trades),
)

MAX_UNPRICED_PERCENT = 5


def aggregate_monthly_volume(trades: DataFrame) -> DataFrame:
    """Aggregate trade counts, distinct takers and USD volume per chain, project and month."""
    return trades.groupBy(*MONTHLY_VOLUME.key).agg(
        *aliased_columns(
            trades="count(*)",
            priced_trades="count(amount_usd)",
            takers="count(DISTINCT taker)",
            volume_usd="sum(amount_usd)",
        )
    )


def match_swaps_to_trades(swaps: DataFrame, trades: DataFrame) -> DataFrame:
    """Deduplicate swaps and left join them to trades, keeping the source row count as ``copies``."""
    distinct_swaps = swaps.groupBy(
        *EVENT_KEY, *aliased_columns(block_date=day_of("block_time"))
    ).agg(*aliased_columns(copies="count(*)"))
    return lookup(
        distinct_swaps, trades, EVENT_KEY, is_trade="true", amount_usd="amount_usd"
    )


def reconcile_daily_counts(matched_swaps: DataFrame) -> DataFrame:
    """Compare swap and trade counts and check price coverage per chain and day."""
    return (
        matched_swaps.groupBy(*RECONCILIATION.key)
        .agg(
            *aliased_columns(
                source_rows="sum(copies)",
                distinct_swaps="count(*)",
                trades="count(is_trade)",
                unpriced_trades="count(is_trade) - count(amount_usd)",
                control_total_usd="coalesce(sum(amount_usd), 0)",
            )
        )
        .withColumns(
            column_map(
                counts_match="trades = distinct_swaps",
                pricing_ok=f"100 * unpriced_trades <= {MAX_UNPRICED_PERCENT} * trades",
            )
        )
    )


def dex_sector_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the four DEX sector tables and report monthly volume per project.

    Each table must pass a unique key check before downstream tables read it.

    Tables already completed for this run time are skipped, so an interrupted build can resume.
    """
    run = Run(spark, source_dir, **options)
    for table, loader in SECTOR_TABLES:
        run.build(table, loader, [unique_key(table)])
    return run.report(MONTHLY_VOLUME, aggregate_monthly_volume(run.read(TRADES)))


def trade_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Reconcile each day's raw swaps against the number of trades and priced trades.

    This surfaces a missing pool or price feed before the volume is used downstream. Unmatched
    swaps are stored for investigation.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(RECONCILIATION)
    joined_swaps = materialize(
        match_swaps_to_trades(inputs["swap_events"], load_trades(inputs))
    )
    run.stored(SWAPS_WITHOUT_TRADE).replace(joined_swaps.filter("is_trade IS NULL"))
    return run.report(RECONCILIATION, reconcile_daily_counts(joined_swaps))
