"""Insurance cover and the staking pools that back it."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import to_token_units, wide_to_double, wide_sum
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.medians import exact_median
from ledgerloom.plans.prices.valuation import (
    aggregate_daily_prices,
    with_daily_price,
    with_units,
)
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

COVER_KEY = ("blockchain", "contract_address", "cover_id")

COVER_STATS = Table(
    "cover_owner_stats",
    """blockchain string, owner_address string, pool_address string, covers bigint,
    first_date date, last_date date, cover_usd double, median_cover_usd double""",
    key=("blockchain", "owner_address", "pool_address"),
)


def price_cover_allocations(
    events: DataFrame, tokens: DataFrame, minute_prices: DataFrame
) -> DataFrame:
    """Split each cover's sum assured across its pools pro rata by allocation, valued in USD."""
    allocations = materialize(parse_valid_events(events, "CoverAllocated"))
    cover_totals = allocations.groupBy(*COVER_KEY).agg(
        *aliased_columns(total=wide_sum("allocation"))
    )
    share = "try_divide(double(allocation), allocated)"
    return (
        lookup(allocations, cover_totals, COVER_KEY, allocated=wide_to_double("total"))
        .withColumns(column_map(block_date=day_of("block_time")))
        .transform(with_units, tokens, "token_address")
        .transform(with_daily_price, aggregate_daily_prices(minute_prices, "avg"))
        .select(
            *COVER_KEY,
            "block_date",
            *aliased_columns(
                owner_address="owner",
                pool_address="pool",
                value_usd=f"{to_token_units('sum_assured', 'decimals')} * {share} * price_usd",
            ),
        )
    )


def summarise_cover(allocations: DataFrame) -> DataFrame:
    """Aggregate cover allocations by owner and pool.

    Allocations with a null USD value count as covers but are excluded from the sum and median.
    """
    totals = allocations.groupBy(*COVER_STATS.key).agg(
        *aliased_columns(
            covers="count(DISTINCT contract_address, cover_id)",
            first_date="min(block_date)",
            last_date="max(block_date)",
            cover_usd="sum(value_usd)",
        )
    )
    medians = exact_median(
        allocations, COVER_STATS.key, "value_usd", "median_cover_usd"
    )
    return totals.join(medians, list(COVER_STATS.key), "left")


def cover_owner_stats(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute cover statistics per owner and staking pool.

    A cover can be backed by several pools, and each is credited only with its own share.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(COVER_STATS)
    allocations = price_cover_allocations(
        inputs["decoded_events"], load_tokens(inputs), inputs["minute_prices"]
    )
    return run.report(COVER_STATS, summarise_cover(allocations))
