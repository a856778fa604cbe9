"""Inflows and outflows of known addresses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import narrow, wide_sum
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.plans.transfers.movements import TRANSFER_KEY, load_transfers
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_CHAIN, BY_MONTH, Table

_DIRECTIONAL_TOTALS_SCHEMA = (
    "transfers_in bigint, usd_in double, transfers_out bigint, usd_out double"
)

EXCHANGE_FLOWS = Table(
    "exchange_flows",
    """blockchain string, tx_hash string, evt_index int, trace_index int, flow_type string,
    block_time timestamp_ntz, exchange_address string, exchange_name string, wallet_name string,
    contract_address string, symbol string, amount double, amount_usd double""",
    key=(*TRANSFER_KEY, "flow_type"),
    partition_by=BY_MONTH,
)
EXCHANGE_FIRST_USE = Table(
    "exchange_first_use",
    "blockchain string, address string, first_used timestamp_ntz",
    key=("blockchain", "address"),
)
OWNER_SUMMARY = Table(
    "owner_transfer_summary",
    f"""blockchain string, address string, token_address string, owner_name string,
    {_DIRECTIONAL_TOTALS_SCHEMA}, first_tx_hash string, last_tx_hash string""",
    key=("blockchain", "address", "token_address"),
    partition_by=BY_CHAIN,
)
COUNTERPARTY_ACTIVITY = Table(
    "counterparty_activity_daily",
    f"""blockchain string, address string, block_date date, counterparty string,
    token_address string, {_DIRECTIONAL_TOTALS_SCHEMA}""",
    key=("blockchain", "address", "block_date", "counterparty", "token_address"),
    partition_by=BY_CHAIN,
    time_column="block_date",
)
GROUP_FLOWS = Table(
    "address_group_flows",
    """blockchain string, block_date date, from_category string, to_category string,
    token_address string, transfers bigint, amount_raw decimal(38,0), amount_usd double""",
    key=("blockchain", "block_date", "from_category", "to_category", "token_address"),
    partition_by=BY_MONTH,
    time_column="block_date",
)

# Totals are null, not zero, for a direction with no transfers.
_DIRECTIONAL_AGGREGATES = {
    "transfers_in": "sum(1) FILTER (WHERE is_incoming)",
    "usd_in": "sum(amount_usd) FILTER (WHERE is_incoming)",
    "transfers_out": "sum(1) FILTER (WHERE NOT is_incoming)",
    "usd_out": "sum(amount_usd) FILTER (WHERE NOT is_incoming)",
}


def explode_transfer_sides(transfers: DataFrame) -> DataFrame:
    """Explode transfers into recipient and sender rows so both can equi-join on ``address``."""
    return unfold(
        transfers,
        {
            "address": "to_address",
            "other_address": "from_address",
            "is_incoming": "true",
        },
        {
            "address": "from_address",
            "other_address": "to_address",
            "is_incoming": "false",
        },
    )


def build_exchange_flows(transfers: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return one row per transfer and exchange wallet. A self-transfer yields a single outflow."""
    sides = explode_transfer_sides(transfers).filter(
        "NOT (is_incoming AND address <=> other_address)"
    )
    return with_known(
        sides,
        exchanges,
        "address",
        "inner",
        exchange_name="owner_name",
        wallet_name="label_name",
    ).withColumns(
        column_map(
            exchange_address="address",
            flow_type="IF(is_incoming, 'Inflow', 'Outflow')",
            amount="IF(is_incoming, amount, 0 - amount)",
            amount_usd="IF(is_incoming, amount_usd, 0 - amount_usd)",
        )
    )


def get_first_use_times(traces: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the timestamp of the earliest incoming trace for each of ``addresses``."""
    return (
        with_known(traces, addresses, "to_address", "left_semi")
        .groupBy("blockchain", *aliased_columns(address="to_address"))
        .agg(*aliased_columns(first_used="min(block_time)"))
    )


def aggregate_lifetime_totals(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate totals per known address and token. Self-transfers count in both directions."""
    return (
        explode_transfer_sides(transfers.filter("amount_usd IS NOT NULL"))
        .transform(with_known, registry, "address", "inner", owner_name="owner_name")
        .groupBy(*OWNER_SUMMARY.key, "owner_name")
        .agg(
            *aliased_columns(
                **_DIRECTIONAL_AGGREGATES,
                first_tx_hash="min(struct(block_time, tx_hash)).tx_hash",
                last_tx_hash="max(struct(block_time, tx_hash)).tx_hash",
            )
        )
    )


def aggregate_daily_counterparty_totals(
    transfers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate daily totals of priced transfers whose sender and recipient are both known."""
    return (
        explode_transfer_sides(transfers.filter("amount_usd IS NOT NULL"))
        .transform(with_known, registry, "address", "left_semi")
        .transform(
            with_known, registry, "other_address", "inner", counterparty="owner_name"
        )
        .withColumns(column_map(block_date=day_of("block_time")))
        .groupBy(*COUNTERPARTY_ACTIVITY.key)
        .agg(*aliased_columns(**_DIRECTIONAL_AGGREGATES))
    )


def aggregate_category_flows(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate daily totals by sender and recipient category, including unpriced transfers."""
    return (
        with_known(
            transfers, registry, "from_address", "inner", from_category="category"
        )
        .transform(with_known, registry, "to_address", "inner", to_category="category")
        .withColumns(column_map(block_date=day_of("block_time")))
        .groupBy(*GROUP_FLOWS.key)
        .agg(
            *aliased_columns(
                transfers="count(*)",
                total=wide_sum("amount_raw"),
                amount_usd="sum(amount_usd)",
            )
        )
        .withColumns(column_map(amount_raw=narrow("total")))
    )


def _refresh_first_use(run: Run, exchanges: DataFrame) -> None:
    """Refresh each exchange wallet's first-use timestamp.

    Newly registered wallets need a full history scan, and late-arriving traces can make a stored
    timestamp earlier.
    """
    inputs = run.recent_days(EXCHANGE_FIRST_USE).unless_lists_changed()
    candidates = get_first_use_times(inputs["chain_traces"], exchanges).union(
        inputs.carried(EXCHANGE_FIRST_USE)
    )
    earliest = candidates.groupBy(*EXCHANGE_FIRST_USE.key).agg(
        *aliased_columns(first_used="min(first_used)")
    )
    run.stored(EXCHANGE_FIRST_USE).replace(earliest)


def exchange_flows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert inflows and outflows of centralised exchange wallets.

    Outflows are negative, so amounts sum to the net flow. Also stores each wallet's first-use time.
    """
    run = Run(spark, source_dir, **options)
    exchanges = filter_by_category(
        load_registry(run.history(EXCHANGE_FLOWS)), "exchange"
    )
    _refresh_first_use(run, exchanges)
    inputs = run.recent_days(EXCHANGE_FLOWS)
    flows = build_exchange_flows(load_transfers(inputs, exchanges), exchanges)
    return run.merge(EXCHANGE_FLOWS, flows)


def owner_transfer_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Aggregate lifetime inflows and outflows per known address and token.

    Only priced transfers are included, which filters out worthless spam tokens.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(OWNER_SUMMARY)
    registry = load_registry(inputs)
    return run.replace(
        OWNER_SUMMARY,
        aggregate_lifetime_totals(load_transfers(inputs, registry), registry),
    )


def counterparty_activity_daily(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Aggregate each known address's daily transfers by counterparty owner and token.

    Both sides of a transfer are recorded, so a token's daily inflows and outflows balance.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(COUNTERPARTY_ACTIVITY)
    registry = load_registry(inputs)
    totals = aggregate_daily_counterparty_totals(
        load_transfers(inputs, registry), registry
    )
    # The owner name is part of the key, so remove stale rows to avoid double-counting on rename.
    return run.merge(
        COUNTERPARTY_ACTIVITY, totals, retire=inputs.in_window("block_date")
    )


def address_group_flows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Aggregate daily flows between address categories, per token.

    For example, this shows how much treasuries send to exchanges.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(GROUP_FLOWS)
    registry = load_registry(inputs)
    flows = aggregate_category_flows(load_transfers(inputs, registry), registry)
    return run.merge(GROUP_FLOWS, flows, retire=inputs.in_window("block_date"))
