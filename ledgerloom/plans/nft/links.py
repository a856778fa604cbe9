"""Pairs of addresses that have traded NFTs with each other."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_CHAIN, Table

LINKED_ADDRESSES = Table(
    "nft_linked_addresses",
    """blockchain string, master_address string, alternative_address string,
    last_trade timestamp_ntz""",
    key=("blockchain", "master_address", "alternative_address"),
    partition_by=BY_CHAIN,
    time_column="last_trade",
)


def find_counterparty_pairs(sales: DataFrame) -> DataFrame:
    """Return one row per unordered buyer-seller pair, with the time of its latest trade."""
    pair_columns = aliased_columns(
        master_address="least(buyer, seller)",
        alternative_address="greatest(buyer, seller)",
    )
    return (
        sales.filter("buyer IS NOT NULL AND seller IS NOT NULL")
        .groupBy("blockchain", *pair_columns)
        .agg(*aliased_columns(last_trade="max(block_time)"))
    )


def nft_linked_addresses(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List the pairs of addresses that have been counterparties in an NFT sale.

    A direct trade is an initial signal that two addresses may share an owner.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(LINKED_ADDRESSES).unless_lists_changed()
    pairs = find_counterparty_pairs(load_sales(inputs))
    return run.merge(LINKED_ADDRESSES, pairs, retire=inputs.in_window("last_trade"))
