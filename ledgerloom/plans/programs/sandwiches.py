"""Sandwich attacks on the instruction-based chain."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import PROGRAM_CHAIN
from ledgerloom.functions.expressions import column_map, literal, over
from ledgerloom.plans.dex.sandwiches import flag_attacks, find_trades_within_attacks
from ledgerloom.plans.programs.swaps import INSTRUCTION_KEY, load_program_swaps
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

_SWAP_SCHEMA = """tx_id string, instruction_number int, block_slot bigint, block_time timestamp_ntz,
    trader string, pool_id string, sold_mint string, sold_amount bigint, bought_mint string,
    bought_amount bigint"""

PROGRAM_SANDWICHES = Table(
    "program_sandwiches",
    f"{_SWAP_SCHEMA}, is_front boolean, is_back boolean",
    key=INSTRUCTION_KEY,
    partition_by=BY_MONTH,
)
PROGRAM_VICTIMS = Table(
    "program_sandwich_victims", _SWAP_SCHEMA, key=INSTRUCTION_KEY, partition_by=BY_MONTH
)

# Maps swap columns to their names in the trade schema used by the other chains.
_SWAP_TO_TRADE_COLUMNS = {
    "tx_id": "tx_hash",
    "block_slot": "block_number",
    "pool_id": "pool_address",
    "trader": "tx_from",
    "sold_mint": "token_sold_address",
    "bought_mint": "token_bought_address",
}
_TRADE_TO_SWAP_COLUMNS = {
    trade_col: swap_col for swap_col, trade_col in _SWAP_TO_TRADE_COLUMNS.items()
}


def _flag_swaps_as_trades(swaps: DataFrame) -> DataFrame:
    """Map swaps to the trade schema and flag sandwich attacks.

    A swap's row number within its pool and slot is used as the event index.
    """
    pool_slot_window = over(["pool_id", "block_slot"], ["tx_index", *INSTRUCTION_KEY])
    return (
        swaps.filter("pool_id IS NOT NULL")
        .withColumns(
            column_map(
                blockchain=literal(PROGRAM_CHAIN),
                evt_index=f"row_number() {pool_slot_window}",
            )
        )
        .withColumnsRenamed(_SWAP_TO_TRADE_COLUMNS)
        .transform(flag_attacks)
    )


def find_program_sandwiches(swaps: DataFrame) -> DataFrame:
    """Return swaps that are the front-run or back-run of at least one sandwich attack."""
    return (
        _flag_swaps_as_trades(swaps)
        .filter("is_front OR is_back")
        .withColumnsRenamed(_TRADE_TO_SWAP_COLUMNS)
    )


def find_program_victims(swaps: DataFrame) -> DataFrame:
    """Return swaps sandwiched by another trader and in the same direction as the front-run."""
    sandwiched_trades = find_trades_within_attacks(_flag_swaps_as_trades(swaps))
    return sandwiched_trades.filter("is_victim").withColumnsRenamed(
        _TRADE_TO_SWAP_COLUMNS
    )


def program_sandwiches(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find the front-run and back-run swaps of sandwich attacks.

    Uses the same detection rule as the DEX plans, with slots in place of blocks.
    """
    run = Run(spark, source_dir, **options)
    swaps = load_program_swaps(run.recent_days(PROGRAM_SANDWICHES))
    return run.merge(PROGRAM_SANDWICHES, find_program_sandwiches(swaps))


def program_sandwich_victims(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Find swaps that executed at a worse price because of a sandwich attack.

    Their amounts measure the impact of these attacks.
    """
    run = Run(spark, source_dir, **options)
    swaps = load_program_swaps(run.recent_days(PROGRAM_VICTIMS))
    return run.merge(PROGRAM_VICTIMS, find_program_victims(swaps))
