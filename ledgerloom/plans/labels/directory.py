"""Consolidated address labels from curated lists and label models."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import literal, aliased_columns
from ledgerloom.operators.lookups import not_in, chain_join_keys
from ledgerloom.operators.reshape import first_per_key, unfold
from ledgerloom.plans.dex.base_trades import load_base_trades
from ledgerloom.plans.labels.rankings import load_smart_traders, rank_top_nft_traders
from ledgerloom.plans.labels.traders import TRADER_BEHAVIOUR, summarise_behaviour
from ledgerloom.plans.lending.markets import extract_flash_loan_events
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.plans.registries.addresses import load_registry, filter_by_category
from ledgerloom.plans.registries.names import get_latest_name_records
from ledgerloom.plans.staking.validators import load_deposits
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import Table

ADDRESS_LABELS = Table(
    "address_labels_build",
    """blockchain string, address string, model_name string, label_name string, category string,
    label_type string""",
    key=("blockchain", "address", "model_name", "label_name"),
)


class LabelSource(NamedTuple):
    """A source of address labels.

    ``load`` returns a DataFrame with ``blockchain`` and ``address`` columns, and ``models`` maps
    each model name to the SQL expression for its label.
    """

    load: Callable[[Inputs], DataFrame]
    category: str
    label_type: str
    models: dict[str, str]


def _load_exchanges(inputs: Inputs) -> DataFrame:
    return filter_by_category(load_registry(inputs), "exchange")


def _load_traders(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        TRADER_BEHAVIOUR, lambda: summarise_behaviour(load_base_trades(inputs))
    )


def _load_nft_traders(inputs: Inputs) -> DataFrame:
    return rank_top_nft_traders(load_sales(inputs))


def _load_miners(inputs: Inputs) -> DataFrame:
    return inputs["chain_blocks"].selectExpr("blockchain", "miner AS address")


def _load_deployers(inputs: Inputs) -> DataFrame:
    """Load the addresses that deployed a contract and are not contracts themselves."""
    creations = inputs["chain_traces"].filter("success AND trace_type = 'create'")
    creators = creations.selectExpr("blockchain", "from_address AS address").distinct()
    return not_in(creators, creations, chain_join_keys("address", "contract_address"))


def _load_flash_borrowers(inputs: Inputs) -> DataFrame:
    return extract_flash_loan_events(inputs["decoded_events"]).withColumnRenamed(
        "user_address", "address"
    )


def _load_stakers(inputs: Inputs) -> DataFrame:
    """Load one row per depositor and curated entity, with a null entity if none is known."""
    return (
        load_deposits(inputs)
        .groupBy("blockchain", *aliased_columns(address="depositor"))
        .agg(*aliased_columns(entities="collect_set(entity)"))
        .selectExpr("blockchain", "address", "explode_outer(entities) AS entity")
    )


def _load_named_addresses(inputs: Inputs) -> DataFrame:
    records = get_latest_name_records(inputs["decoded_events"])
    return first_per_key(
        records, ["blockchain", "address"], ["block_time", "domain_name"]
    )


LABEL_SOURCES = (
    LabelSource(
        _load_exchanges, "institution", "identifier", {"exchanges": "label_name"}
    ),
    LabelSource(
        _load_traders,
        "dex",
        "usage",
        {
            "trader_frequencies": "frequency_label",
            "trader_dex_diversity": "diversity_label",
        },
    ),
    LabelSource(
        load_smart_traders,
        "dex",
        "persona",
        {"smart_dex_traders": "'Top 10% Dex Traders (Retail)'"},
    ),
    LabelSource(
        _load_nft_traders, "nft", "usage", {"nft_traders_volume_usd": "label_name"}
    ),
    LabelSource(_load_miners, "infrastructure", "persona", {"miners": "'Miner'"}),
    LabelSource(
        _load_deployers,
        "infrastructure",
        "persona",
        {"contract_deployers": "'Contract Deployer'"},
    ),
    LabelSource(
        _load_flash_borrowers,
        "infrastructure",
        "persona",
        {"flashloan_users": "project || ' Flashloan User'"},
    ),
    LabelSource(
        _load_stakers,
        "infrastructure",
        "identifier",
        {"stakers": "nvl(entity, 'Unidentified staker')"},
    ),
    LabelSource(
        _load_named_addresses, "social", "identifier", {"names": "domain_name"}
    ),
)


def to_label_records(df: DataFrame, source: LabelSource) -> DataFrame:
    """Convert a source's rows to the common label schema, without deduplicating."""
    label_exprs = (
        {"model_name": literal(model), "label": sql}
        for model, sql in source.models.items()
    )
    metadata_columns = aliased_columns(
        category=literal(source.category), label_type=literal(source.label_type)
    )
    return (
        unfold(df, *label_exprs)
        .select(
            "blockchain",
            "address",
            "model_name",
            *aliased_columns(label_name="label"),
            *metadata_columns
        )
        .dropna()
    )


def address_labels_build(
    spark: SparkSession,
    source_dir: str,
    sources: Sequence[LabelSource] = LABEL_SOURCES,
    **options
) -> DataFrame:
    """Union the labels from all models into one address lookup table for reports.

    To add a model, add its ``LabelSource``. Rankings can change with every trade, so the table is
    always rebuilt in full.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(ADDRESS_LABELS)
    labels = reduce(
        DataFrame.union,
        (to_label_records(source.load(inputs), source) for source in sources),
    )
    return run.replace(ADDRESS_LABELS, labels.distinct())
