"""Point-in-time pool fee rates."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.expressions import column_map
from ledgerloom.functions.times import truncate_to_minute
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.operators.scans import as_of_join
from ledgerloom.plans.dex.pools import POOL_KEY, load_pools
from ledgerloom.plans.dex.trades import load_trades
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

TRADE_FEES = Table(
    "swap_fee_rates",
    """blockchain string, tx_hash string, evt_index int, pool_address string, fee_ppm int,
    fee_changed_time timestamp_ntz, fee_usd double""",
    extra="block_number bigint, block_time timestamp_ntz",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
CLOSING_RATES = Table(
    "pool_fee_rates_minutely",
    "blockchain string, pool_address string, block_minute timestamp_ntz, fee_ppm int",
    key=(*POOL_KEY, "block_minute"),
    partition_by=BY_MONTH,
    time_column="block_minute",
)

PPM_SCALE = 1_000_000


def extract_fee_changes(events: DataFrame) -> DataFrame:
    """Return the deduplicated fee changes whose new rate is between 0 and 100%."""
    return (
        parse_valid_events(events, "FeeChanged")
        .filter(f"fee_ppm BETWEEN 0 AND {PPM_SCALE}")
        .selectExpr(
            *EVENT_HEADER, "contract_address AS pool_address", "int(fee_ppm) AS fee_ppm"
        )
    )


def with_fee_rates(
    trades: DataFrame, pools: DataFrame, changes: DataFrame
) -> DataFrame:
    """As-of join each trade to its pool's last prior fee change, defaulting to the initial rate."""
    trades_with_initial_fee = lookup(
        trades.select(*EVENT_HEADER, "pool_address", "amount_usd"),
        pools,
        POOL_KEY,
        fee_ppm="fee_ppm",
    )
    return (
        as_of_join(
            materialize(trades_with_initial_fee),
            changes,
            POOL_KEY,
            EVENT_ORDER,
            changed_ppm="fee_ppm",
            fee_changed_time="block_time",
        )
        .withColumns(column_map(fee_ppm="coalesce(changed_ppm, fee_ppm)"))
        .withColumns(column_map(fee_usd=f"amount_usd * fee_ppm / {PPM_SCALE}"))
    )


def compute_closing_rates(trade_fees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each pool's closing fee rate for every minute with a trade or fee change."""
    columns = (
        *POOL_KEY,
        *EVENT_ORDER,
        f"{truncate_to_minute('block_time')} AS block_minute",
        "fee_ppm",
    )
    activity = trade_fees.selectExpr(*columns, "false AS is_change").union(
        changes.selectExpr(*columns, "true")
    )
    return last_per_key(activity, CLOSING_RATES.key, [*EVENT_ORDER, "is_change"])


def swap_fee_rates(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each trade's fee using the pool's rate in effect at the time of the trade.

    A pool's rate can change even within a block. Also stores each pool's closing rate per active
    minute.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(CLOSING_RATES)
    changes = materialize(extract_fee_changes(inputs.history["decoded_events"]))
    run.merge(
        TRADE_FEES, with_fee_rates(load_trades(inputs), load_pools(inputs), changes)
    )
    trade_fees = run.stored(TRADE_FEES).read(inputs.since)
    run.merge(
        CLOSING_RATES,
        compute_closing_rates(trade_fees, changes.filter(inputs.in_window())),
    )
    return run.read(TRADE_FEES)
