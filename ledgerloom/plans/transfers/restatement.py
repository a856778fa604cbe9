"""Daily transfer counts, restated to include late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import only_in
from ledgerloom.run import Run
from ledgerloom.storage.table import Table

DAILY_COUNTS = Table(
    "late_row_restatement",
    """blockchain string, block_date date, contract_address string, transfers bigint,
    senders bigint, revision int""",
    key=("blockchain", "block_date", "contract_address"),
    partition_by=("blockchain", "block_date"),
    time_column="block_date",
)

DEFAULT_CUTOFF_TIME = datetime(2024, 2, 20)
AS_CLOSED, RESTATED = 1, 2


def extract_transfers_with_date(token_events: DataFrame) -> DataFrame:
    """Return ERC-20 transfer events with ``block_date`` added, without deduplicating."""
    return token_events.filter(
        "token_standard = 'erc20' AND event_name = 'Transfer'"
    ).withColumns(column_map(block_date=day_of("block_time")))


def aggregate_daily_counts(transfers: DataFrame, revision: int) -> DataFrame:
    """Count distinct transfers and senders per token and day, tagging rows with ``revision``."""
    return (
        transfers.select(*EVENT_KEY, "block_date", "contract_address", "from_address")
        .distinct()
        .groupBy(*DAILY_COUNTS.key)
        .agg(
            *aliased_columns(
                transfers="count(*)", senders="count(DISTINCT from_address)"
            )
        )
        .withColumns(column_map(revision=literal(revision)))
    )


def late_row_restatement(
    spark: SparkSession,
    source_dir: str,
    closed_at: datetime = DEFAULT_CUTOFF_TIME,
    **options,
) -> DataFrame:
    """Count daily transfers as of ``closed_at``, then restate days with rows loaded since.

    Distinct counts aren't additive, so each affected chain and date partition is recomputed from
    all of its events. These partitions are overwritten atomically. Subsequent runs only restate
    partitions with rows loaded since the previous run.
    """
    run = Run(spark, source_dir, **options)
    transfers = extract_transfers_with_date(run.source("token_events"))
    target_table = run.stored(DAILY_COUNTS)
    last_run = run.last_run_time(DAILY_COUNTS)
    if last_run is None:
        on_time_rows = transfers.filter(f"loaded_at < {literal(closed_at)}")
        run.at(closed_at).stored(DAILY_COUNTS).replace(
            aggregate_daily_counts(on_time_rows, AS_CLOSED)
        )
    new_rows = transfers.filter(
        f"loaded_at >= {literal(max(closed_at, last_run or closed_at))}"
    )
    affected_rows = only_in(transfers, new_rows, DAILY_COUNTS.partition_by)
    target_table.replace_partitions(aggregate_daily_counts(affected_rows, RESTATED))
    return target_table.read()
