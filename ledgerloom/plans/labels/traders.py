"""Address labels for DEX trading behaviour and volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    tier_label,
)
from ledgerloom.functions.times import day_of, month_of
from ledgerloom.operators.lookups import not_in
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.addresses.summary import cadence_label
from ledgerloom.plans.dex.base_trades import load_base_trades
from ledgerloom.plans.dex.trades import load_trades
from ledgerloom.plans.registries.addresses import load_registry, filter_by_category
from ledgerloom.run import Run
from ledgerloom.storage.table import Table

TRADER_BEHAVIOUR = Table(
    "trader_behaviour_labels",
    """blockchain string, address string, projects array<string>, diversity_label string,
    trades_per_day double, frequency_label string""",
    key=("blockchain", "address"),
)
LABEL_RECORDS = Table(
    "trader_label_records",
    "blockchain string, address string, name string, category string, label_type string",
    key=("blockchain", "address", "name"),
)
TRADER_CLASSES = Table(
    "trader_classes",
    "address string, label_name string, label_basis double",
    key=("address", "label_name"),
)

RECENT_PERIOD = timedelta(days=30)
# A trader's USD volume must exceed the lowest tier's threshold to get a label.
SIZE_TIERS = (
    (10_000, "Turtle trader"),
    (100_000, "Shark trader"),
    (500_000, "Whale trader"),
)
# Monthly transaction count above which a sender is treated as a likely bot.
MAX_HUMAN_TRANSACTIONS = 1_000


def summarise_behaviour(base_trades: DataFrame) -> DataFrame:
    """Summarise the DEXs used and trading frequency per trader.

    ``trades_per_day`` is null for traders active on only one day.
    """
    span_days = f"datediff({day_of('max(block_time)')}, {day_of('min(block_time)')})"
    return (
        base_trades.groupBy(
            "blockchain", *aliased_columns(address="coalesce(taker, tx_from)")
        )
        .agg(
            *aliased_columns(
                projects="sort_array(collect_set(project))",
                trades_per_day=f"try_divide(count(DISTINCT tx_hash), {span_days})",
            )
        )
        .withColumns(
            column_map(
                diversity_label="concat('Number of DEXs traded on: ', size(projects))",
                frequency_label=cadence_label("trades_per_day", "Trader"),
            )
        )
    )


def to_behaviour_records(behaviour: DataFrame) -> DataFrame:
    """Unpivot behaviour labels to one row per label in the common label schema."""
    return (
        unfold(behaviour, {"name": "diversity_label"}, {"name": "frequency_label"})
        .filter("name IS NOT NULL")
        .withColumns(column_map(category="'dex'", label_type="'usage'"))
    )


def classify_by_volume(trades: DataFrame, run_time: datetime) -> DataFrame:
    """Classify senders by recent volume, falling back to their highest earlier monthly volume."""
    min_volume = SIZE_TIERS[0][0]
    return (
        trades.groupBy(
            *aliased_columns(
                address="tx_from",
                is_recent=f"block_time > {literal(run_time - RECENT_PERIOD)}",
                month=month_of("block_time"),
            )
        )
        .agg(*aliased_columns(volume="sum(amount_usd)"))
        .groupBy("address")
        .agg(
            *aliased_columns(
                recent="sum(volume) FILTER (WHERE is_recent)",
                best_month="max(volume) FILTER (WHERE NOT is_recent)",
            )
        )
        .withColumns(
            column_map(label_basis=f"IF(recent > {min_volume}, recent, best_month)")
        )
        .filter(f"label_basis > {min_volume}")
        .select(
            "address",
            *aliased_columns(
                label_name=f"""concat(
                    IF(recent > {min_volume}, '', 'Former '), {tier_label("label_basis", SIZE_TIERS)})"""
            ),
            "label_basis",
        )
    )


def find_likely_bots(
    transactions: DataFrame, institutions: DataFrame, run_time: datetime
) -> DataFrame:
    """Return senders over the monthly transaction threshold on a chain where they are still active.

    Addresses in ``institutions`` are excluded.
    """
    return (
        transactions.groupBy(
            "blockchain",
            *aliased_columns(address="from_address", month=month_of("block_time")),
        )
        .agg(*aliased_columns(sent="count(*)", last_sent="max(block_time)"))
        .groupBy("blockchain", "address")
        .agg(*aliased_columns(sent="max(sent)", last_sent="max(last_sent)"))
        .filter(
            f"sent > {MAX_HUMAN_TRANSACTIONS} AND last_sent > {literal(run_time - RECENT_PERIOD)}"
        )
        .transform(not_in, institutions, ["address"])
        .groupBy("address")
        .agg(
            *aliased_columns(label_name="'Likely Bot'", label_basis="double(max(sent))")
        )
    )


def trader_behaviour_labels(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Label traders by trading frequency and by the number of DEXs they use.

    The labels are also stored one per row in the common label schema.
    """
    run = Run(spark, source_dir, **options)
    base_trades = load_base_trades(run.history(TRADER_BEHAVIOUR))
    behaviour = run.replace(TRADER_BEHAVIOUR, summarise_behaviour(base_trades))
    run.stored(LABEL_RECORDS).replace(to_behaviour_records(behaviour))
    return behaviour


def trader_classes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Classify current and former traders into three volume tiers, and label likely bots.

    The same private key controls an address on every chain, so results are combined across chains.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(TRADER_CLASSES)
    exchanges = filter_by_category(load_registry(inputs), "exchange").select("address")
    institutions = exchanges.union(inputs["chain_blocks"].select("miner"))
    bots = find_likely_bots(inputs["chain_transactions"], institutions, run.run_time)
    traders = classify_by_volume(load_trades(inputs), run.run_time)
    return run.report(TRADER_CLASSES, traders.unionByName(bots))
