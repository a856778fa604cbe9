"""Running vault balances from a stream that may contain duplicate and out-of-order events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import WIDE_SUM_TYPE, narrow, wide_add, wide_sum
from ledgerloom.functions.expressions import (
    column_map,
    aliased_columns,
    is_in,
    struct_of,
)
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.vaults.balances import (
    VAULT_EVENTS,
    VAULT_KEY,
    extract_balance_changes,
)
from ledgerloom.run import Run
from ledgerloom.storage.scratch import persisted
from ledgerloom.storage.table import BY_MONTH_DAY, Table
from ledgerloom.streaming.runner import await_streams, open_stream, start_stream

VAULT_JOURNAL = Table(
    "stream_vault_journal",
    """blockchain string, tx_hash string, evt_index int, block_number bigint,
    block_time timestamp_ntz, contract_address string, is_reset boolean, amount decimal(38,0),
    batch_id bigint""",
    key=EVENT_KEY,
    partition_by=BY_MONTH_DAY,
)
VAULT_BALANCES = Table(
    "stream_vault_balances",
    """blockchain string, contract_address string, balance_raw decimal(38,0), event_count bigint,
    last_block_number bigint""",
    extra=f"""balance {WIDE_SUM_TYPE}, last_batch_id bigint,
    last_reset struct<block_number: bigint, evt_index: int, tx_hash: string>""",
    key=VAULT_KEY,
)

_EVENT_POSITION = struct_of(*EVENT_ORDER)


def update_balances(
    balances: DataFrame, journal: DataFrame, batch_id: int
) -> DataFrame:
    """Return the updated state of each vault in this batch, unless the batch was already applied.

    Normally only the new balance changes are added. If a vault has a newer reset, its balance is
    recomputed from that reset and all subsequent changes, including those ingested earlier.
    """
    in_current_batch = f"batch_id = {batch_id}"
    affected_vaults = (
        journal.filter(in_current_batch)
        .groupBy(*VAULT_KEY)
        .agg(
            *aliased_columns(
                new_events="count(*)",
                new_block="max(block_number)",
                new_reset=f"max({_EVENT_POSITION}) FILTER (WHERE is_reset)",
            )
        )
        .join(balances, list(VAULT_KEY), "left")
        .filter(f"last_batch_id IS NULL OR last_batch_id < {batch_id}")
        .withColumns(
            column_map(
                reset="greatest(last_reset, new_reset)",
                restarts="NOT reset <=> last_reset",
            )
        )
    )
    net_changes = (
        lookup(
            journal,
            affected_vaults,
            VAULT_KEY,
            "inner",
            reset="reset",
            restarts="restarts",
        )
        .filter(
            f"(reset IS NULL OR {_EVENT_POSITION} >= reset) AND (restarts OR {in_current_batch})"
        )
        .groupBy(*VAULT_KEY)
        .agg(*aliased_columns(change=wide_sum("amount")))
    )
    return (
        affected_vaults.join(net_changes, list(VAULT_KEY), "left")
        .select(
            *VAULT_KEY,
            *aliased_columns(
                balance=wide_add("IF(restarts, NULL, balance)", "change"),
                event_count="coalesce(event_count, 0) + new_events",
                last_block_number="greatest(last_block_number, new_block)",
                last_reset="reset",
                last_batch_id=f"{batch_id}L",
            ),
        )
        .withColumns(column_map(balance_raw=narrow("balance")))
    )


def journal_balance_changes(run: Run, changes: DataFrame) -> DataFrame:
    """Insert new ``changes`` into the journal and read the days that may hold them or later events.

    Partitions are pruned using the highest block per chain and day, kept in the journal's metadata.
    """
    block_ranges = changes.groupBy(
        "blockchain", *aliased_columns(day=f"string({day_of('block_time')})")
    ).agg(*aliased_columns(first="min(block_number)", last="max(block_number)"))
    last_blocks = run.last_notes(VAULT_JOURNAL).get("last_blocks", {})
    days_to_read = set()
    for chain, day, min_block, max_block in block_ranges.collect():
        last_block_by_day = last_blocks.setdefault(chain, {})
        last_block_by_day[day] = max(last_block_by_day.get(day, max_block), max_block)
        days_to_read.update(
            journal_day
            for journal_day, block in last_block_by_day.items()
            if block >= min_block
        )
    journal_table = run.stored(VAULT_JOURNAL, last_blocks=last_blocks)
    journal_table.insert_new(changes)
    return journal_table.read_days(map(date.fromisoformat, days_to_read))


def stream_vault_balances(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Maintain the current balance of each vault from a stream of events.

    State is stored in a table and updated by aggregation, so a hot vault key doesn't skew one task.
    """
    run = Run(spark, source_dir, **options)
    balances_table = run.stored(VAULT_BALANCES)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with persisted(extract_balance_changes(events)) as changes:
            journal = journal_balance_changes(
                run, changes.withColumns(column_map(batch_id=f"{batch_id}L"))
            )
        balances_table.merge(update_balances(balances_table.read(), journal, batch_id))

    stream = open_stream(run, "decoded_events", files_per_batch)
    vault_events = stream.filter(is_in("event_name", VAULT_EVENTS))
    await_streams(start_stream(run, VAULT_BALANCES, vault_events, process_batch))
    return run.read(VAULT_BALANCES)
