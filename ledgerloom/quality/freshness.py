"""Freshness checks for source tables."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.functions.times import seconds_between
from ledgerloom.run import Run
from ledgerloom.storage.table import Table

FRESHNESS = Table(
    "source_freshness",
    """table_name string, blockchain string, event_name string, newest_time timestamp_ntz,
    age_seconds bigint, freshness string""",
    key=("table_name", "blockchain", "event_name"),
)

MONITORED_TABLES = (
    "chain_transactions",
    "token_events",
    "swap_events",
    "decoded_events",
    "balance_readings",
)
# The check runs at the end of the default run date, before the nightly jobs.
DEFAULT_CHECK_TIME = datetime(2024, 3, 3, 23)


class StaleSourceError(RuntimeError):
    """Raised when a source has had no new data for longer than its error threshold."""


def get_latest_event_times(
    df: DataFrame, table_name: str, check_time: datetime
) -> DataFrame:
    """Return the latest block time per chain and event type among rows loaded by ``check_time``."""
    event_name_expr = "event_name" if "event_name" in df.columns else "string(NULL)"
    return (
        df.groupBy("blockchain", *aliased_columns(event_name=event_name_expr))
        .agg(
            *aliased_columns(
                newest_time=f"max(block_time) FILTER (WHERE loaded_at <= {literal(check_time)})"
            )
        )
        .withColumns(column_map(table_name=literal(table_name)))
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = DEFAULT_CHECK_TIME,
    warn_after: timedelta = timedelta(hours=12),
    error_after: timedelta = timedelta(hours=24),
    **options,
) -> DataFrame:
    """Assign each source a freshness status based on the age of its latest row.

    Event types are checked separately, because one can go stale while its table keeps growing.
    Pass the report to ``require_fresh`` to fail a pipeline on stale sources.
    """
    run = Run(spark, source_dir, run_time=run_time, **options)
    latest_time_dfs = (
        get_latest_event_times(run.source(name), name, run_time)
        for name in MONITORED_TABLES
    )
    freshness_df = reduce(DataFrame.union, latest_time_dfs).withColumns(
        column_map(
            age_seconds=seconds_between("newest_time", literal(run_time)),
            freshness=f"""CASE
                WHEN newest_time IS NULL THEN 'error'
                WHEN newest_time < {literal(run_time - error_after)} THEN 'error'
                WHEN newest_time < {literal(run_time - warn_after)} THEN 'warn'
                ELSE 'pass' END""",
        )
    )
    return run.report(FRESHNESS, freshness_df)


def require_fresh(report: DataFrame) -> None:
    """Raise ``StaleSourceError`` if any source in the freshness report has status ``error``."""
    stale_counts = (
        report.filter("freshness = 'error'").groupBy("table_name").count().collect()
    )
    if stale_counts:
        details = ", ".join(
            f"{count} in {table_name}" for table_name, count in sorted(stale_counts)
        )
        raise StaleSourceError(f"stale sources: {details}")
