"""Per-minute time series of liquidity index components."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_ORDER
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    is_in,
    over,
    struct_of,
)
from ledgerloom.functions.times import day_of, start_of_day, truncate_to_minute
from ledgerloom.operators.calendars import expand_days, spread
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_DAY, Table

INDEX_KEY = ("blockchain", "contract_address")

INDEX_COMPONENTS = Table(
    "index_components_minutely",
    """blockchain string, contract_address string, block_minute timestamp_ntz, pool_amount double,
    reserved_amount double, short_amount double""",
    key=(*INDEX_KEY, "block_minute"),
    partition_by=BY_DAY,
    time_column="block_minute",
)

SERIES = ("pool", "reserved", "short")


def extract_series_updates(events: DataFrame) -> DataFrame:
    """Return each series' latest update (sort key and amount) per index and minute with events."""
    update_struct = struct_of(
        f"{struct_of(*EVENT_ORDER)} AS place",
        f"{to_token_units('amount_raw')} AS amount",
    )
    return (
        parse_valid_events(events, "IndexState")
        .filter(is_in("series", SERIES))
        .groupBy(
            *INDEX_KEY, *aliased_columns(block_minute=truncate_to_minute("block_time"))
        )
        .agg(
            *aliased_columns(
                **{
                    name: f"max({update_struct}) FILTER (WHERE series = '{name}')"
                    for name in SERIES
                }
            )
        )
    )


def to_seed_updates(snapshot: DataFrame) -> DataFrame:
    """Convert stored rows to seed updates with a null sort key, so any event overrides them."""
    update_exprs = {
        name: f"struct(NULL AS place, {name}_amount AS amount)" for name in SERIES
    }
    return snapshot.select(*INDEX_COMPONENTS.key, *aliased_columns(**update_exprs))


def forward_fill_minutes(updates: DataFrame, run_time: datetime) -> DataFrame:
    """Forward-fill every series to ``run_time``. Expects at most one row per index and minute.

    Each state interval is first exploded into days and repartitioned, because one row can expand
    to a year of per-minute rows.
    """
    running_window = over(INDEX_KEY, ["block_minute"])
    interval_end = f"lead(block_minute) {running_window} - INTERVAL 1 MINUTE"
    state_intervals = updates.select(
        *INDEX_KEY,
        *aliased_columns(
            first_minute="block_minute",
            last_minute=f"least({interval_end}, {literal(run_time)})",
            **{
                f"{name}_amount": f"coalesce((max({name}) {running_window}).amount, 0)"
                for name in SERIES
            },
        ),
    ).filter("first_minute <= last_minute")
    minute_sequence = f"""sequence(
        greatest(first_minute, {start_of_day("block_date")}),
        least(last_minute, {start_of_day("block_date + 1")} - INTERVAL 1 MINUTE),
        INTERVAL 1 MINUTE)"""
    return (
        expand_days(state_intervals, day_of("first_minute"), day_of("last_minute"))
        .transform(spread, INDEX_KEY)
        .withColumns(column_map(block_minute=f"explode({minute_sequence})"))
    )


def index_components_minutely(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Resample the three components of each liquidity index to one row per minute.

    The components are reported at different times, so combining them requires a common time grid.
    An incremental run is seeded from the stored minute just before its window.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(INDEX_COMPONENTS)
    updates = extract_series_updates(inputs["decoded_events"])
    if inputs.since:
        seed_minute = inputs.since - timedelta(minutes=1)
        snapshot = (
            run.stored(INDEX_COMPONENTS)
            .read(seed_minute)
            .filter(f"block_minute = {literal(seed_minute)}")
        )
        updates = updates.union(to_seed_updates(snapshot))
    minute_grid = forward_fill_minutes(updates, run.run_time).filter(
        inputs.in_window("block_minute")
    )
    return run.merge(INDEX_COMPONENTS, minute_grid)
