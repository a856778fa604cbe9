"""Swap volume attributed to concentrated liquidity positions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import wide_to_double, wide_sum
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.operators.overlaps import overlap_join
from ledgerloom.operators.scans import (
    next_non_null,
    previous_non_null,
    running_sum,
    running_wide_sum,
    with_running_aggregates,
)
from ledgerloom.plans.dex.pools import POOL_KEY
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

RANGE_VOLUME = Table(
    "range_liquidity_volume",
    """blockchain string, tx_hash string, evt_index int, owner_address string, pool_address string,
    positions bigint, volume0_raw double, volume1_raw double""",
    key=(*EVENT_KEY, "owner_address"),
)

# The price at tick t is 1.0001^t. Pools support ticks in [-MAX_TICK, MAX_TICK].
TICK_BASE = 1.0001
MAX_TICK = 887_272

_POSITION_KEY = (*POOL_KEY, "owner_address", "tick_lower", "tick_upper")
_STEPS_PER_SLICE = 65_536


def build_pool_timeline(swaps: DataFrame, events: DataFrame) -> DataFrame:
    """Union swaps and range changes into a timeline. ``step`` is the pool's running swap count."""
    common_columns = ("blockchain", "contract_address AS pool_address", *EVENT_ORDER)
    swap_ticks = (
        swaps.filter(f"tick BETWEEN -{MAX_TICK} AND {MAX_TICK}")
        .transform(
            only_in,
            events.filter("event_name = 'RangeChanged'"),
            chain_join_keys("contract_address"),
        )
        .selectExpr(*common_columns, "tick", "false AS is_change")
        .distinct()
    )
    range_changes = parse_valid_events(events, "RangeChanged").selectExpr(
        *common_columns,
        "owner AS owner_address",
        "tick_lower",
        "tick_upper",
        "liquidity",
        "true AS is_change",
    )
    return with_running_aggregates(
        materialize(swap_ticks.unionByName(range_changes, allowMissingColumns=True)),
        POOL_KEY,
        [*EVENT_ORDER, "is_change"],
        step=running_sum("int(NOT is_change)"),
        tick_before=previous_non_null("tick"),
    )


def compute_position_states(timeline: DataFrame) -> DataFrame:
    """Return the step intervals in which each position had constant, positive ``liquidity``."""
    net_changes = (
        timeline.filter("is_change")
        .groupBy(*_POSITION_KEY, "step")
        .agg(*aliased_columns(change=wide_sum("liquidity")))
    )
    states = with_running_aggregates(
        net_changes,
        _POSITION_KEY,
        ["step"],
        f"step div {_STEPS_PER_SLICE}",
        held=running_wide_sum("change"),
        next_change=next_non_null("step"),
    )
    final_steps = timeline.groupBy(*POOL_KEY).agg(
        *aliased_columns(final_step="max(step)")
    )
    return (
        lookup(states, final_steps, POOL_KEY, final_step="final_step")
        .select(
            *POOL_KEY,
            "owner_address",
            *aliased_columns(
                liquidity=wide_to_double("held"),
                first_step="step + 1",
                last_step="coalesce(next_change, final_step)",
                box_low=_clamp_tick("tick_lower"),
                box_high=_clamp_tick("tick_upper"),
            ),
        )
        .filter("liquidity > 0")
    )


def _clamp_tick(tick: str) -> str:
    return f"int(greatest(least({tick}, {MAX_TICK}), -{MAX_TICK}))"


def compute_range_volume(swaps: DataFrame, events: DataFrame) -> DataFrame:
    """Compute volume per swap and owner from the positions that overlap the swap's tick range."""
    timeline = materialize(build_pool_timeline(swaps, events))
    swap_ranges = timeline.filter("NOT is_change AND tick_before IS NOT NULL").select(
        *POOL_KEY,
        "tx_hash",
        "evt_index",
        "step",
        *aliased_columns(
            low="least(tick, tick_before)", high="greatest(tick, tick_before)"
        ),
    )
    return (
        overlap_join(
            swap_ranges, materialize(compute_position_states(timeline)), POOL_KEY
        )
        .withColumns(
            column_map(
                root_low=f"pow({TICK_BASE}D, low / 2)",
                root_high=f"pow({TICK_BASE}D, high / 2)",
            )
        )
        .groupBy(*RANGE_VOLUME.key, "pool_address")
        .agg(
            *aliased_columns(
                positions="count(*)",
                volume0_raw="sum(liquidity * (1 / root_low - 1 / root_high))",
                volume1_raw="sum(liquidity * (root_high - root_low))",
            )
        )
    )


def range_liquidity_volume(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Attribute each swap's volume to the owners of the price ranges it traded through.

    Fees are proportional to volume, so this measures how well a manager allocated its liquidity.
    """
    run = Run(spark, source_dir, **options)
    volume = compute_range_volume(
        run.source("swap_events"), run.source("decoded_events")
    )
    return run.report(RANGE_VOLUME, volume)
