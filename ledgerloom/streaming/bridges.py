"""Streaming join of bridge departure and arrival events."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from ledgerloom.functions.times import day_of, seconds_between
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.bridges.transfers import ARRIVAL, DEPARTURE
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import persisted
from ledgerloom.storage.table import BY_MONTH_DAY, Table
from ledgerloom.streaming.runner import await_streams, open_stream, start_stream

BUFFERED_EVENTS = Table(
    "stream_bridge_events",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    transfer_id string, is_arrival boolean, amount_raw decimal(38,0)""",
    key=EVENT_KEY,
    partition_by=BY_MONTH_DAY,
)
BRIDGE_MATCHES = Table(
    "stream_bridge_matches",
    """src_blockchain string, src_tx_hash string, src_evt_index int, dst_blockchain string,
    dst_tx_hash string, dst_evt_index int, transfer_id string, delay_seconds bigint,
    fee_raw decimal(38,0)""",
    extra="block_time timestamp_ntz",
    key=tuple(f"{side}_{column}" for side in ("src", "dst") for column in EVENT_KEY),
    partition_by=BY_MONTH_DAY,
)

MAX_DAYS_APART = 1

_DAY = day_of("block_time")
_EXPLODE_NEARBY_DAYS = (
    f"explode(sequence({_DAY} - {MAX_DAYS_APART}, {_DAY} + {MAX_DAYS_APART}))"
)


def extract_bridge_events(events: DataFrame) -> DataFrame:
    """Return deduplicated departures and arrivals in the ``BUFFERED_EVENTS`` schema."""
    arrival_flag = column_map(is_arrival=f"event_name = {literal(ARRIVAL)}")
    return BUFFERED_EVENTS.conform(
        parse_valid_events(events, DEPARTURE, ARRIVAL).withColumns(arrival_flag)
    )


def match_bridge_events(new_events: DataFrame, buffered_events: DataFrame) -> DataFrame:
    """Join new events to their buffered counterparts. The day is part of the join key."""
    event_struct = struct_of(*EVENT_KEY, "block_time", "amount_raw")
    join_keys = ["transfer_id", ("NOT is_arrival", "is_arrival"), ("nearby_day", _DAY)]
    key_columns = {name: name.replace("_", ".", 1) for name in BRIDGE_MATCHES.key}
    return (
        new_events.withColumns(column_map(nearby_day=_EXPLODE_NEARBY_DAYS))
        .transform(lookup, buffered_events, join_keys, "inner", other=event_struct)
        .filter("blockchain != other.blockchain")
        .filter(f"abs(block_time - other.block_time) <= INTERVAL {MAX_DAYS_APART} DAYS")
        .withColumns(
            column_map(
                src=f"IF(is_arrival, other, {event_struct})",
                dst=f"IF(is_arrival, {event_struct}, other)",
            )
        )
        .select(
            "transfer_id",
            "src.block_time",
            *aliased_columns(
                **key_columns,
                delay_seconds=seconds_between("src.block_time", "dst.block_time"),
                fee_raw="try_subtract(src.amount_raw, dst.amount_raw)",
            ),
        )
        .distinct()
    )


def stream_bridge_matches(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Match streaming bridge departures and arrivals that occur within a day of each other.

    Either side may be ingested arbitrarily late, which a watermark would not allow. Events are
    therefore buffered in a table, and each batch reads only the day partitions it can match.
    """
    run = Run(spark, source_dir, **options)
    buffer_table = run.stored(BUFFERED_EVENTS)
    matches_table = run.stored(BRIDGE_MATCHES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(extract_bridge_events(batch_df)) as events:
            if days := events.selectExpr(_EXPLODE_NEARBY_DAYS).distinct().collect():
                buffer_table.insert_new(events)
                candidate_events = buffer_table.read_days(day for (day,) in days)
                matches_table.insert_new(match_bridge_events(events, candidate_events))

    stream = open_stream(run, "decoded_events", files_per_batch)
    bridge_events = stream.filter(is_in("event_name", [DEPARTURE, ARRIVAL]))
    await_streams(start_stream(run, BRIDGE_MATCHES, bridge_events, process_batch))
    return run.read(BRIDGE_MATCHES)
