"""Discovery of candidate NFT routers for the address registry."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.plans.contracts.lineage import CONTRACT_KEY
from ledgerloom.plans.nft.transfers import load_nft_transfers
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Run
from ledgerloom.sources.records import filter_contract_creations
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

NFT_ROUTERS = Table(
    "nft_router_discovery",
    """blockchain string, contract_address string, deployer string, owner_name string,
    outside_txs bigint, collections bigint""",
    key=(*CONTRACT_KEY, "deployer"),
)

# A router must exceed both thresholds: transactions from senders other than its deployer, and
# distinct NFT collections transferred.
EXTERNAL_TX_THRESHOLD = 10
COLLECTION_THRESHOLD = 2


def discover_routers(
    traces: DataFrame,
    transactions: DataFrame,
    transfers: DataFrame,
    deployers: DataFrame,
) -> DataFrame:
    """Return contracts created by ``deployers`` that exceed both router thresholds."""
    candidates = materialize(
        filter_contract_creations(traces)
        .selectExpr(*CONTRACT_KEY, "from_address AS deployer")
        .transform(with_known, deployers, "deployer", "inner", owner_name="owner_name")
        .distinct()
    )
    txs = transactions.selectExpr(
        *TX_KEY, "to_address AS contract_address", "from_address AS sender"
    )
    inbound_txs = materialize(only_in(txs, candidates, CONTRACT_KEY))
    sender_counts = inbound_txs.groupBy(*CONTRACT_KEY, "sender").agg(
        *aliased_columns(sent="count(*)")
    )
    total_counts = sender_counts.groupBy(*CONTRACT_KEY).agg(
        *aliased_columns(sent="sum(sent)")
    )
    collection_counts = (
        transfers.selectExpr(*TX_KEY, "contract_address AS collection")
        .join(inbound_txs, list(TX_KEY))
        .groupBy(*CONTRACT_KEY)
        .agg(*aliased_columns(collections="count(DISTINCT collection)"))
        .filter(f"collections > {COLLECTION_THRESHOLD}")
    )
    deployer_join_keys = [*chain_join_keys("contract_address"), ("deployer", "sender")]
    return (
        lookup(
            candidates,
            collection_counts,
            CONTRACT_KEY,
            "inner",
            collections="collections",
        )
        .transform(lookup, total_counts, CONTRACT_KEY, all_txs="sent")
        .transform(lookup, sender_counts, deployer_join_keys, own_txs="sent")
        .withColumns(column_map(outside_txs="all_txs - coalesce(own_txs, 0)"))
        .filter(f"outside_txs > {EXTERNAL_TX_THRESHOLD}")
    )


def nft_router_discovery(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Detect NFT routers among the contracts created by known deployers.

    The results are candidates for the manually maintained address registry.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(NFT_ROUTERS)
    routers = discover_routers(
        inputs["chain_traces"],
        inputs["chain_transactions"],
        load_nft_transfers(inputs),
        filter_by_category(load_registry(inputs), "project_deployer"),
    )
    return run.merge_changes(NFT_ROUTERS, routers)
