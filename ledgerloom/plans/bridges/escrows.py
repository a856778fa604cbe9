"""Cross-chain swaps, which lock funds in an escrow on each chain under a shared hashlock."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.expressions import aliased_columns, struct_of
from ledgerloom.functions.times import truncate_to_hour, seconds_between
from ledgerloom.operators.scans import running_count, with_running_aggregates
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_MONTH, Table

ESCROWS = Table(
    "cross_chain_escrows",
    """blockchain string, tx_hash string, evt_index int, block_number bigint,
    block_time timestamp_ntz, hashlock string, side string, amount_raw decimal(38,0)""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
SETTLEMENTS = Table(
    "cross_chain_settlements",
    """blockchain string, tx_hash string, evt_index int, hashlock string, fill_number int,
    src_amount_raw decimal(38,0), dst_blockchain string, dst_tx_hash string,
    dst_amount_raw decimal(38,0), delay_seconds bigint""",
    extra="block_time timestamp_ntz",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)


def extract_escrow_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated source and destination escrow events."""
    escrows = parse_valid_events(events, "EscrowCreated").filter(
        "side IN ('src', 'dst')"
    )
    return escrows.select(*EVENT_HEADER, "hashlock", "side", "amount_raw")


def pair_escrows(escrows: DataFrame) -> DataFrame:
    """Pair source and destination escrows by hashlock and fill number.

    Partial fills of an order reuse its hashlock, so the hashlock alone is not a unique key.
    """
    numbered_escrows = with_running_aggregates(
        escrows,
        ["hashlock", "side"],
        ["block_time", "blockchain", *EVENT_ORDER],
        truncate_to_hour("block_time"),
        number=running_count(),
    )
    escrow = struct_of(*EVENT_KEY, "block_time", "amount_raw")
    side_aggs = {
        side: f"max({escrow}) FILTER (WHERE side = '{side}')" for side in ("src", "dst")
    }
    return (
        numbered_escrows.groupBy("hashlock", "number")
        .agg(*aliased_columns(**side_aggs))
        .filter("src IS NOT NULL")
        .select(
            "src.*",
            "hashlock",
            *aliased_columns(
                fill_number="int(number)",
                src_amount_raw="src.amount_raw",
                dst_blockchain="dst.blockchain",
                dst_tx_hash="dst.tx_hash",
                dst_amount_raw="dst.amount_raw",
                delay_seconds=seconds_between("src.block_time", "dst.block_time"),
            ),
        )
    )


def cross_chain_settlements(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Pair the source and destination escrows for each fill of a cross-chain swap.

    Parsed escrows are stored in their own table. An incremental run reprocesses the hashlocks with
    new escrows, so a late-arriving destination escrow updates the existing settlement row.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(SETTLEMENTS)
    escrows = run.merge(ESCROWS, extract_escrow_events(inputs["decoded_events"]))
    return run.merge(SETTLEMENTS, pair_escrows(inputs.touched(escrows, ["hashlock"])))
