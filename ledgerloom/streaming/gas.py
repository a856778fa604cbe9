"""Hourly gas totals from a stream of transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.times import truncate_to_hour
from ledgerloom.run import Run
from ledgerloom.session import create_session_with_shuffle_partitions
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.storage.table import BY_MONTH, Table
from ledgerloom.streaming.runner import await_streams, open_stream, start_stream

HOURLY_GAS = Table(
    "stream_gas_hourly",
    """blockchain string, block_hour timestamp_ntz, tx_count bigint, failed_count bigint,
    gas_used bigint, gas_price_max bigint, gas_price_mean double""",
    key=("blockchain", "block_hour"),
)
LATE_TRANSACTIONS = Table(
    "stream_gas_too_late",
    SOURCE_SCHEMAS["chain_transactions"],
    key=TX_KEY,
    partition_by=BY_MONTH,
)

# Spark keeps one state store per shuffle partition. Few are needed, because map-side aggregation
# already reduces the rows to hourly totals.
STATE_STORE_PARTITIONS = 2


def aggregate_hourly_gas(transactions: DataFrame) -> DataFrame:
    """Aggregate a streaming or batch DataFrame of transactions by chain and hour."""
    return transactions.groupBy(
        "blockchain", *aliased_columns(block_hour=truncate_to_hour("block_time"))
    ).agg(
        *aliased_columns(
            tx_count="count(*)",
            failed_count="count_if(NOT success)",
            gas_used="try_sum(gas_used)",
            gas_price_max="max(gas_price)",
            gas_price_mean="avg(gas_price)",
        )
    )


def stream_gas_hourly(
    spark: SparkSession,
    source_dir: str,
    max_delay: timedelta = timedelta(hours=24),
    files_per_batch: int | None = None,
    state_stores: int = STATE_STORE_PARTITIONS,
    **options,
) -> DataFrame:
    """Maintain hourly transaction and gas totals, routing late rows to a separate table.

    Lateness is based on each row's own ``loaded_at``. A watermark would depend on previously read
    rows, and therefore on batch sizes. Without one, the state holds one row per chain and hour.
    """
    run = Run(spark, source_dir, **options)
    is_late = (
        f"loaded_at > block_time + INTERVAL {int(max_delay.total_seconds())} SECONDS"
    )
    totals_table = run.stored(HOURLY_GAS)
    late_table = run.stored(LATE_TRANSACTIONS)

    def read_transactions(session: SparkSession) -> DataFrame:
        return open_stream(run, "chain_transactions", files_per_batch, session)

    on_time_df = read_transactions(
        create_session_with_shuffle_partitions(spark, state_stores)
    ).filter(f"NOT {is_late}")
    late_df = read_transactions(spark).filter(is_late)
    await_streams(
        start_stream(
            run,
            HOURLY_GAS,
            aggregate_hourly_gas(on_time_df),
            lambda df, _: totals_table.merge(df),
        ),
        start_stream(
            run, LATE_TRANSACTIONS, late_df, lambda df, _: late_table.insert_new(df)
        ),
    )
    return totals_table.read()
