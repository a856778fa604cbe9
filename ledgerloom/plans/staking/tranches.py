"""Deposits rolled over from one staking period (tranche) to the next."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import narrow, wide_subtract, widen
from ledgerloom.functions.expressions import column_map
from ledgerloom.operators.scans import (
    next_non_null,
    last_non_null,
    previous_non_null,
    running_count,
    running_wide_sum,
    with_running_aggregates,
)
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

EXTENSION_CHAINS = Table(
    "stake_extension_chains",
    """blockchain string, tx_hash string, evt_index int, contract_address string, token_id string,
    chain_level int, initial_tranche string, current_tranche string, total_raw decimal(38,0),
    is_last boolean""",
    key=EVENT_KEY,
)

STAKE_KEY = ("blockchain", "contract_address", "token_id")


def resolve_extension_chains(events: DataFrame) -> DataFrame:
    """Resolve extension chains of any length in two passes, without recursion.

    The first pass links each event to its predecessor. The second forward-fills the first event
    (head) of each linked sequence; only sequences that start with a deposit are chains. The level
    and total come from the difference between each event's running aggregates and its head's.
    """
    stake_events = parse_valid_events(
        events, "TrancheDeposit", "TrancheExtended"
    ).selectExpr(
        *STAKE_KEY,
        *EVENT_ORDER,
        "event_name = 'TrancheDeposit' AS is_deposit",
        "tranche",
        "coalesce(new_tranche, tranche) AS current_tranche",
        f"{widen('amount_raw')} AS amount",
    )
    linked_events = with_running_aggregates(
        materialize(stake_events),
        STAKE_KEY,
        EVENT_ORDER,
        number=running_count(),
        total=running_wide_sum("amount"),
        tranche_before=previous_non_null("current_tranche"),
        next_step=next_non_null("struct(is_deposit, tranche)"),
    )
    head_expr = f"""IF(NOT is_deposit AND tranche = tranche_before, NULL,
        struct(is_deposit, tranche, number, {wide_subtract("total", "amount")} AS total_before))"""
    is_extended = "NOT next_step.is_deposit AND next_step.tranche = current_tranche"
    return (
        with_running_aggregates(
            materialize(linked_events),
            STAKE_KEY,
            EVENT_ORDER,
            head=last_non_null(head_expr),
        )
        .filter("head.is_deposit")
        .withColumns(column_map(total=wide_subtract("total", "head.total_before")))
        .withColumns(
            column_map(
                chain_level="int(number - head.number + 1)",
                initial_tranche="head.tranche",
                total_raw=narrow("total"),
                is_last=f"({is_extended}) IS NOT TRUE",
            )
        )
    )


def stake_extension_chains(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Track each stake from its initial deposit through all tranche extensions.

    Extension events report only the added amount, so the stake size is a running total.
    """
    run = Run(spark, source_dir, **options)
    return run.report(
        EXTENSION_CHAINS, resolve_extension_chains(run.source("decoded_events"))
    )
