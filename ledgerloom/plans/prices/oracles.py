"""On-chain prices published by oracle contracts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import truncate_to_hour
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import BY_MONTH, Table

FEED_KEY = ("blockchain", "contract_address", "feed")

ORACLE_BLOCK_PRICES = Table(
    "oracle_block_prices",
    """blockchain string, contract_address string, feed string, block_hour timestamp_ntz,
    block_number bigint, price double""",
    key=(*FEED_KEY, "block_hour", "block_number"),
    partition_by=BY_MONTH,
    time_column="block_hour",
)
ORACLE_HOURLY_PRICES = Table(
    "oracle_feed_prices",
    """blockchain string, contract_address string, feed string, block_hour timestamp_ntz,
    base_asset string, quote_asset string, price_mean double, blocks bigint""",
    key=(*FEED_KEY, "block_hour"),
    partition_by=BY_MONTH,
    time_column="block_hour",
)


def average_answers_per_block(events: DataFrame) -> DataFrame:
    """Average oracle answers per feed and block, skipping updates with out-of-range decimals."""
    return (
        parse_valid_events(events, "AnswerUpdated")
        .filter("decimals BETWEEN 0 AND 38")
        .groupBy(
            *FEED_KEY,
            *aliased_columns(block_hour=truncate_to_hour("block_time")),
            "block_number",
        )
        .agg(*aliased_columns(price=f"avg({to_token_units('answer', 'decimals')})"))
    )


def average_answers_per_hour(block_prices: DataFrame) -> DataFrame:
    """Compute hourly mean prices, weighting blocks equally regardless of their update count."""
    return (
        block_prices.groupBy(*ORACLE_HOURLY_PRICES.key)
        .agg(*aliased_columns(price_mean="avg(price)", blocks="count(*)"))
        .withColumns(
            column_map(
                base_asset="split(feed, ' / ')[0]",
                quote_asset="get(split(feed, ' / '), 1)",
            )
        )
    )


def oracle_feed_prices(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each on-chain oracle feed's average price per block and per hour.

    These are the prices used by smart contracts, and can differ from the off-chain feed.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(ORACLE_HOURLY_PRICES)
    run.merge(ORACLE_BLOCK_PRICES, average_answers_per_block(inputs["decoded_events"]))
    block_prices = run.stored(ORACLE_BLOCK_PRICES).read(inputs.since)
    return run.merge(ORACLE_HOURLY_PRICES, average_answers_per_hour(block_prices))
