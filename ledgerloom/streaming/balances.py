"""Current wallet balances from a stream of balance readings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import parse_raw_amount
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.plans.balances.snapshots import HOLDING_KEY, HOLDING_SCHEMA
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_CHAIN, Table
from ledgerloom.streaming.runner import await_streams, open_stream, start_stream

CURRENT_BALANCES = Table(
    "stream_latest_balances",
    f"{HOLDING_SCHEMA}, block_number bigint, block_time timestamp_ntz, balance_raw decimal(38,0)",
    key=HOLDING_KEY,
    partition_by=BY_CHAIN,
    newest_by="block_number",
)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest block number for each holding."""
    parsed = readings.selectExpr(
        *HOLDING_KEY,
        "block_number",
        "block_time",
        f"{parse_raw_amount('balance_raw')} AS balance_raw",
    )
    return last_per_key(parsed, HOLDING_KEY, ["block_number"])


def stream_latest_balances(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Upsert the latest balance for each holding from a stream of readings.

    Readings are ordered by block number, so late and duplicate readings are safe, and each batch
    is merged without reading or rewriting the stored balances.
    """
    run = Run(spark, source_dir, **options)
    balances_table = run.stored(CURRENT_BALANCES)

    def process_batch(readings: DataFrame, _: int) -> None:
        balances_table.merge(get_latest_readings(readings))

    stream = open_stream(run, "balance_readings", files_per_batch)
    await_streams(start_stream(run, CURRENT_BALANCES, stream, process_batch))
    return balances_table.read()
