"""Hourly activity metrics per chain and per address pair."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.functions.times import (
    SECONDS_PER_HOUR,
    exact_seconds_between,
    truncate_to_hour,
)
from ledgerloom.operators.lookups import lookup, chain_join_keys
from ledgerloom.operators.reshape import unfold
from ledgerloom.run import Run
from ledgerloom.sources.records import filter_contract_creations
from ledgerloom.storage.table import BY_MONTH, Table

_CHAIN_HOUR_KEY = ("blockchain", "block_hour")
_ADDRESS_KEY = ("blockchain", "address")

SENDERS = Table(
    "sender_first_seen",
    "blockchain string, address string, first_seen timestamp_ntz",
    key=_ADDRESS_KEY,
)
NETWORK_METRICS = Table(
    "network_metrics_hourly",
    """blockchain string, block_hour timestamp_ntz, mean_block_seconds double, tx_count bigint,
    tx_success_count bigint, tx_success_rate double, tx_per_second double, new_addresses bigint,
    new_contracts bigint""",
    extra="last_block_time timestamp_ntz",
    key=_CHAIN_HOUR_KEY,
    time_column="block_hour",
)
ADDRESS_PROFILES = Table(
    "address_profiles",
    """blockchain string, address string, first_sent timestamp_ntz, first_received timestamp_ntz,
    is_contract boolean""",
    key=_ADDRESS_KEY,
)
PAIR_METRICS = Table(
    "address_pair_metrics",
    """blockchain string, block_hour timestamp_ntz, from_address string, to_address string,
    tx_count bigint, tx_success_rate double, from_is_new boolean, to_is_new boolean,
    from_is_contract boolean, to_is_contract boolean""",
    key=(*_CHAIN_HOUR_KEY, "from_address", "to_address"),
    partition_by=BY_MONTH,
    time_column="block_hour",
)


def _aggregate_hourly(
    df: DataFrame, time_column: str = "block_time", **aggregates: str
) -> DataFrame:
    return df.groupBy(
        "blockchain", *aliased_columns(block_hour=truncate_to_hour(time_column))
    ).agg(*aliased_columns(**aggregates))


def merge_senders(existing_senders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Update each sender's first-seen time. A late-arriving transaction can move it earlier."""
    all_senders = existing_senders.union(
        transactions.select("blockchain", "from_address", "block_time")
    )
    return all_senders.groupBy(*_ADDRESS_KEY).agg(
        *aliased_columns(first_seen="min(first_seen)")
    )


def compute_hourly_block_times(
    blocks: DataFrame, previous_metrics: DataFrame
) -> DataFrame:
    """Compute the mean interval since the previous block, per chain and hour.

    The intervals sum to the time since the preceding hour's last block, so only hourly aggregates
    are sorted, not individual blocks. ``previous_metrics`` supplies that block's time for the
    first hour of an incremental window.
    """
    hourly_blocks = _aggregate_hourly(
        blocks,
        blocks="count(*)",
        first_block_time="min(block_time)",
        last_block_time="max(block_time)",
    )
    elapsed_seconds = exact_seconds_between(
        "coalesce(before, first_block_time)", "last_block_time"
    )
    return (
        hourly_blocks.unionByName(
            previous_metrics.select(*_CHAIN_HOUR_KEY, "last_block_time"),
            allowMissingColumns=True,
        )
        .withColumns(
            column_map(
                before=f"lag(last_block_time) {over(['blockchain'], ['block_hour'])}"
            )
        )
        .filter("blocks IS NOT NULL")
        .withColumns(
            column_map(
                mean_block_seconds=f"try_divide({elapsed_seconds}, blocks - int(before IS NULL))"
            )
        )
    )


def with_hourly_activity(
    hours: DataFrame, transactions: DataFrame, traces: DataFrame, senders: DataFrame
) -> DataFrame:
    """Add transaction, new-sender and new-contract metrics; each is null for hours with no data."""
    tx_metrics = _aggregate_hourly(
        transactions,
        tx_count="count(*)",
        tx_success_count="count_if(success)",
        tx_success_rate="count_if(success) / count(*)",
        tx_per_second=f"count(*) / {SECONDS_PER_HOUR}",
    )
    new_sender_counts = _aggregate_hourly(
        senders, "first_seen", new_addresses="count(*)"
    )
    new_contract_counts = _aggregate_hourly(
        filter_contract_creations(traces),
        new_contracts="count(DISTINCT contract_address)",
    )
    for metrics in (tx_metrics, new_sender_counts, new_contract_counts):
        hours = hours.join(metrics, list(_CHAIN_HOUR_KEY), "left")
    return hours


def merge_profiles(
    existing_profiles: DataFrame, transactions: DataFrame, traces: DataFrame
) -> DataFrame:
    """Update each address's first-sent time, first-received time and contract flag."""
    address_activity = unfold(
        transactions,
        {
            "address": "from_address",
            "first_sent": "block_time",
            "first_received": "NULL",
        },
        {"address": "to_address", "first_sent": "NULL", "first_received": "block_time"},
    ).selectExpr(*_ADDRESS_KEY, "first_sent", "first_received", "false")
    contracts = filter_contract_creations(traces).selectExpr(
        "blockchain", "contract_address", "NULL", "NULL", "true"
    )
    return (
        existing_profiles.union(address_activity.filter("address IS NOT NULL"))
        .union(contracts)
        .groupBy(*_ADDRESS_KEY)
        .agg(
            *aliased_columns(
                first_sent="min(first_sent)",
                first_received="min(first_received)",
                is_contract="bool_or(is_contract)",
            )
        )
    )


def aggregate_hourly_pairs(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute hourly metrics per address pair and add profile flags.

    Aggregating before the profile join reduces lookups for high-volume addresses.
    """
    pairs = (
        transactions.filter("to_address IS NOT NULL")
        .withColumns(column_map(block_hour=truncate_to_hour("block_time")))
        .groupBy(*PAIR_METRICS.key)
        .agg(
            *aliased_columns(
                tx_count="count(*)", tx_success_rate="count_if(success) / count(*)"
            )
        )
    )
    for side, first_seen_column in (("from", "first_sent"), ("to", "first_received")):
        profile_columns = {
            f"{side}_first_hour": truncate_to_hour(first_seen_column),
            f"{side}_is_contract": "is_contract",
        }
        pairs = lookup(
            pairs,
            profiles,
            chain_join_keys(f"{side}_address", "address"),
            **profile_columns,
        )
    return pairs.withColumns(
        column_map(
            from_is_new="from_first_hour = block_hour",
            to_is_new="to_first_hour = block_hour",
        )
    )


def network_metrics_hourly(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute hourly transaction, block time, new-address and new-contract metrics per chain.

    Sender first-seen times are persisted, so an incremental run can identify new senders without
    scanning the full history.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(NETWORK_METRICS)
    transactions = inputs["chain_transactions"]
    senders = run.replace(SENDERS, merge_senders(inputs.carried(SENDERS), transactions))
    metrics = with_hourly_activity(
        compute_hourly_block_times(
            inputs["chain_blocks"], inputs.stored_before_window()
        ),
        transactions,
        inputs["chain_traces"],
        senders.filter(inputs.in_window("first_seen")),
    )
    return run.merge(NETWORK_METRICS, metrics)


def address_pair_metrics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count the hourly transactions between each sender and recipient.

    Flags distinguish new from returning addresses and contracts from wallets, for adoption
    analysis.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(PAIR_METRICS)
    transactions = inputs["chain_transactions"]
    existing_profiles = inputs.carried(ADDRESS_PROFILES)
    traces = inputs["chain_traces"]
    profiles = run.replace(
        ADDRESS_PROFILES, merge_profiles(existing_profiles, transactions, traces)
    )
    return run.merge(PAIR_METRICS, aggregate_hourly_pairs(transactions, profiles))
