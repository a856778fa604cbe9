"""Break down router swaps into their individual pool trades (hops)."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TX_KEY
from ledgerloom.functions.expressions import column_map, over
from ledgerloom.plans.dex.base_trades import load_base_trades
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_MONTH, Table

ROUTER_HOPS = Table(
    "router_swap_hops",
    """blockchain string, tx_hash string, evt_index int, swap_evt_index int, token_in string,
    token_out string, swaps_in_tx int, hops int, hop_number int, pool_address string,
    token_sold_address string, token_bought_address string""",
    extra="block_time timestamp_ntz",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)


def assign_hops(base_trades: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each trade to the next ``RouterSwap`` event, which routers emit after the hops."""
    trades = base_trades.select(
        *EVENT_KEY,
        "block_time",
        "pool_address",
        "token_sold_address",
        "token_bought_address",
    )
    swaps = parse_valid_events(events, "RouterSwap").selectExpr(
        *EVENT_KEY,
        "struct(evt_index AS swap_evt_index, token_in, token_out) AS reported",
    )
    swap_key = (*TX_KEY, "swap_evt_index")
    return (
        trades.unionByName(swaps, allowMissingColumns=True)
        .withColumns(
            column_map(
                swap=f"min(reported) {over(TX_KEY, ['evt_index DESC'])}",
                swaps_in_tx=f"int(count(reported) {over(TX_KEY)})",
            )
        )
        .filter("reported IS NULL AND swap.swap_evt_index > evt_index")
        .select("*", "swap.*")
        .withColumns(
            column_map(
                hops=f"int(count(*) {over(swap_key)})",
                hop_number=f"row_number() {over(swap_key, ['evt_index'])}",
            )
        )
    )


def router_swap_hops(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Reconstruct the route of each router swap, with one row per hop.

    The result shows which exchanges a router sends its volume to.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(ROUTER_HOPS)
    return run.merge(
        ROUTER_HOPS, assign_hops(load_base_trades(inputs), inputs["decoded_events"])
    )
