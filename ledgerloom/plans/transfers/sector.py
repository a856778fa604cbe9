"""Scheduled incremental refresh of the token sector tables, with handling for late-arriving data."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.plans.balances.snapshots import SNAPSHOTS, load_snapshots
from ledgerloom.plans.registries.tokens import TOKENS, load_tokens
from ledgerloom.plans.transfers.movements import (
    BASE_TRANSFERS,
    TRANSFERS,
    extract_base_transfers,
    filter_confirmed_transfers,
    load_base_transfers,
    load_transfers,
)
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import Table
from ledgerloom.storage.validation import row_count_matches_source, unique_key

SECTOR_LOG = Table(
    "token_sector_refresh",
    """run_time timestamp_ntz, blockchain string, block_date date, transfers bigint,
    priced_transfers bigint, volume_usd double, snapshots bigint, positive_snapshots bigint""",
    key=("run_time", "blockchain", "block_date"),
)
PENDING_TRANSACTIONS = Table(
    "token_sector_awaited_transactions",
    "blockchain string, tx_hash string, block_time timestamp_ntz",
    key=(*TX_KEY, "block_time"),
)

_NULLABLE_KEY_COLUMNS = ("evt_index", "trace_index", "token_address", "token_id")


def aggregate_daily_totals(transfers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate transfer and snapshot metrics by blockchain and date."""
    transfers_df = transfers.selectExpr(
        "blockchain",
        f"{day_of('block_time')} AS block_date",
        "amount_usd",
        "true AS is_transfer",
    )
    snapshots_df = snapshots.selectExpr(
        "blockchain", "block_date", "balance_raw", "false AS is_transfer"
    )
    return (
        transfers_df.unionByName(snapshots_df, allowMissingColumns=True)
        .groupBy("blockchain", "block_date")
        .agg(
            *aliased_columns(
                transfers="count_if(is_transfer)",
                priced_transfers="count(amount_usd)",
                volume_usd="sum(amount_usd)",
                snapshots="count_if(NOT is_transfer)",
                positive_snapshots="count_if(balance_raw > 0)",
            )
        )
    )


def _load_raw_transfers(inputs: Inputs) -> DataFrame:
    return extract_base_transfers(inputs["chain_traces"], inputs["token_events"])


def _load_confirmed_transfers(inputs: Inputs) -> DataFrame:
    return filter_confirmed_transfers(
        _load_raw_transfers(inputs), inputs.transactions_of(_load_raw_transfers(inputs))
    )


def _get_newly_confirmed_dates(run: Run) -> list[date]:
    """Return the dates of pending transfers whose transaction has arrived since the last run."""
    inputs = run.recent_days(PENDING_TRANSACTIONS, days=0)
    confirmed_df = only_in(
        inputs.carried(PENDING_TRANSACTIONS), inputs["chain_transactions"], TX_KEY
    )
    return [
        day
        for (day,) in confirmed_df.selectExpr(day_of("block_time")).distinct().collect()
    ]


def _record_pending_transactions(run: Run, confirmed_dates: Sequence[date]) -> None:
    inputs = run.recent_days(PENDING_TRANSACTIONS, days=0, also=confirmed_dates)
    unconfirmed_df = lookup(
        _load_raw_transfers(inputs), load_base_transfers(inputs), TX_KEY, "left_anti"
    )
    pending_df = PENDING_TRANSACTIONS.conform(unconfirmed_df).distinct()
    run.stored(PENDING_TRANSACTIONS).replace(
        pending_df.union(inputs.stored_before_window())
    )


def _refresh_table(
    run: Run,
    table: Table,
    load: Callable[[Inputs], DataFrame],
    extra_dates: Sequence[date] = (),
) -> None:
    if run.is_due(table):
        inputs = run.recent_days(table, days=0, also=extra_dates).unless_lists_changed()
        window_filter = inputs.in_window(table.time_column)
        checks = [unique_key(table, window_filter, _NULLABLE_KEY_COLUMNS)]
        if table == TRANSFERS:
            # Base transfers already passed their unique key check, so a plain row count is enough.
            checks.append(
                row_count_matches_source(
                    table, load_base_transfers(inputs), window_filter
                )
            )
        run.merge_changes(table, load(inputs), inputs.since, checks)


def refresh_token_sector(run: Run) -> None:
    """Run one scheduled refresh, skipping tables already completed by an interrupted attempt."""
    run.build(TOKENS, load_tokens, [unique_key(TOKENS)])
    confirmed_dates = _get_newly_confirmed_dates(run)
    _refresh_table(run, BASE_TRANSFERS, _load_confirmed_transfers, confirmed_dates)
    _refresh_table(run, TRANSFERS, load_transfers, confirmed_dates)
    if run.is_due(PENDING_TRANSACTIONS):
        _record_pending_transactions(run, confirmed_dates)
    _refresh_table(run, SNAPSHOTS, load_snapshots)
    if run.is_due(SECTOR_LOG):
        run_time_literal = literal(run.run_time)
        totals_df = aggregate_daily_totals(run.read(TRANSFERS), run.read(SNAPSHOTS))
        run.stored(SECTOR_LOG).merge(
            totals_df.withColumns(column_map(run_time=run_time_literal)),
            f"run_time = {run_time_literal}",
        )


def token_sector_refresh(
    spark: SparkSession,
    source_dir: str,
    days_before: Sequence[int] = (10, 1),
    **options,
) -> DataFrame:
    """Refresh the token, transfer and snapshot tables, and log each run's daily totals.

    A run reads only the rows that had arrived by its run time. It recomputes every date with new
    rows in any source, however old, and rewrites only the dates whose results changed.

    Earlier runs are backfilled first, one per offset in ``days_before``, unless the tables are
    already past that time. Pass an empty sequence to skip the backfill.
    """
    run = Run(spark, source_dir, arrived_only=True, **options)
    last_run_time = run.last_run_time(BASE_TRANSFERS) or datetime.min
    for scheduled_run in run.backfill(SECTOR_LOG, days_before):
        if scheduled_run is run or scheduled_run.run_time >= last_run_time:
            refresh_token_sector(scheduled_run)
    return run.read(SECTOR_LOG)
