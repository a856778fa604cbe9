"""Contract creator lineage, resolved through any intermediate factory contracts."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TRACE_ORDER
from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup, not_in, chain_join_keys, only_in
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.operators.scans import running_count, with_running_aggregates
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import filter_contract_creations, with_transaction
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.stored import StoredTable
from ledgerloom.storage.table import BY_MONTH, Table

CONTRACT_KEY = ("blockchain", "contract_address")

LINEAGE = Table(
    "contract_creator_lineage",
    """blockchain string, contract_address string, created_time timestamp_ntz,
    created_tx_hash string, deployer string, lineage array<string>, creator_address string,
    code_bytes int, code_deploy_rank bigint""",
    extra="block_number bigint, tx_index int, trace_index int, tx_from string, code_hash string",
    key=CONTRACT_KEY,
    partition_by=BY_MONTH,
    time_column="created_time",
    keys_move=True,
)

MAX_FACTORY_DEPTH = 5
# A permissionless factory. Anyone can call it, so its contracts aren't attributed to its deployer.
SHARED_FACTORY = "deterministic_deployer"
# Maximum days of traces that an incremental run processes before committing a batch.
WINDOW_DAYS = 30


def extract_creations(traces: DataFrame, transactions: DataFrame) -> DataFrame:
    """Extract contract creations, hashing the bytecode first to avoid shuffling it."""
    return (
        filter_contract_creations(traces)
        .select(
            *CONTRACT_KEY,
            *TRACE_ORDER,
            *aliased_columns(
                created_time="block_time",
                deployer="from_address",
                code_bytes="length(byte_code)",
                code_hash="sha2(byte_code, 256)",
            ),
        )
        .transform(with_transaction, transactions, "left", tx_from="from_address")
    )


def build_deployer_lineages(
    contracts: DataFrame, all_contracts: DataFrame, shared_factories: DataFrame
) -> DataFrame:
    """Return one row per ``deployer`` in ``contracts``, with its ancestry in ``lineage``.

    A factory may have deployed millions of contracts, but its ancestry is traversed only once.
    """
    lineages = contracts.selectExpr(
        "blockchain", "deployer", "array(deployer) AS lineage"
    ).distinct()
    factories = materialize(
        only_in(
            all_contracts,
            all_contracts,
            chain_join_keys("contract_address", "deployer"),
        )
        .transform(with_known, shared_factories, "contract_address", "left_anti")
        .select(*CONTRACT_KEY, "deployer")
    )
    parent_join_keys = chain_join_keys("element_at(lineage, -1)", "contract_address")
    for _ in range(MAX_FACTORY_DEPTH):
        lineages = lookup(
            lineages, factories, parent_join_keys, parent="deployer"
        ).selectExpr(
            "blockchain",
            "deployer",
            "IF(parent IS NULL, lineage, array_append(lineage, parent)) AS lineage",
        )
    return lineages


def resolve_creators(
    contracts: DataFrame, all_contracts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add each contract's lineage, creator and deployment rank among those with the same bytecode.

    For each code hash it contains, ``contracts`` must include every contract with that hash.
    """
    shared_factories = filter_by_category(registry, SHARED_FACTORY)
    lineages = with_known(
        build_deployer_lineages(contracts, all_contracts, shared_factories),
        shared_factories,
        "element_at(lineage, -1)",
        is_shared="true",
    )
    return (
        with_running_aggregates(
            contracts,
            ["blockchain", "code_hash"],
            TRACE_ORDER,
            copy_number=running_count(),
        )
        .transform(
            lookup,
            lineages,
            chain_join_keys("deployer"),
            lineage="lineage",
            is_shared="is_shared",
        )
        .withColumnRenamed("tx_hash", "created_tx_hash")
        .withColumns(
            column_map(
                creator_address="IF(is_shared, tx_from, element_at(lineage, -1))",
                code_deploy_rank="IF(code_hash IS NULL, NULL, copy_number)",
            )
        )
    )


def load_lineage(inputs: Inputs) -> DataFrame:
    def compute_lineage() -> DataFrame:
        creations = extract_creations(
            inputs["chain_traces"], inputs["chain_transactions"]
        )
        contracts = materialize(last_per_key(creations, CONTRACT_KEY, TRACE_ORDER))
        return resolve_creators(contracts, contracts, load_registry(inputs))

    return inputs.shared(LINEAGE, compute_lineage)


def _iter_window_predicates(first_day: date, last_day: date) -> Iterator[str]:
    for offset in range(0, (last_day - first_day).days + 1, WINDOW_DAYS):
        start = first_day + timedelta(days=offset)
        end = start + timedelta(days=WINDOW_DAYS)
        yield f"block_time >= {literal(start)} AND block_time < {literal(end)}"


def _compute_lineage_updates(inputs: Inputs, predicate: str) -> DataFrame:
    """Return the lineage rows to upsert for the contract creations in one time window.

    Besides the new contracts, these can include descendants of a created address and contracts that
    share bytecode with either group, whose ranks may shift. Lineage and rank are not recomputed for
    any other contract.
    """
    stored = inputs.carried(LINEAGE)
    creations = materialize(
        extract_creations(
            inputs["chain_traces"].filter(predicate),
            inputs["chain_transactions"].filter(predicate),
        )
    )
    existing = stored.withColumnRenamed("created_tx_hash", "tx_hash")
    ancestry = existing.selectExpr(
        "*", "explode(array_append(lineage, contract_address)) AS kin"
    )
    related = only_in(ancestry, creations, chain_join_keys("kin", "contract_address"))
    affected = materialize(creations.union(related.select(*creations.columns)))
    existing = existing.select(*creations.columns)
    bytecode_matches = only_in(existing, affected, chain_join_keys("code_hash"))
    # A transaction may arrive after its creation was stored, so prefer the row that has tx_from.
    order_by = [*TRACE_ORDER, "tx_from IS NOT NULL"]
    contracts = materialize(
        last_per_key(affected.union(bytecode_matches), CONTRACT_KEY, order_by)
    )
    all_contracts = not_in(existing, contracts, CONTRACT_KEY).unionByName(contracts)
    recomputed = LINEAGE.conform(
        resolve_creators(contracts, all_contracts, load_registry(inputs))
    )
    return recomputed.subtract(only_in(stored, contracts, CONTRACT_KEY))


def contract_creator_lineage(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Resolve each contract's creator account and rank deployments of identical bytecode.

    Most contracts are deployed by factories, whose address does not identify the project. An
    incremental run resumes from the latest stored creation, or from an earlier day with
    late-arriving traces.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.after_newest(LINEAGE).unless_lists_changed()
    if inputs.since is None:
        return run.replace(LINEAGE, load_lineage(inputs))
    last_day = inputs["chain_traces"].selectExpr(day_of("max(block_time)")).first()[0]
    *earlier, last = _iter_window_predicates(
        inputs.since.date(), last_day or inputs.since.date()
    )
    for window in earlier:
        # Commit without the run metadata, which would mark all traces as processed.
        StoredTable(spark, run.output_dir, LINEAGE).merge(
            _compute_lineage_updates(inputs, window)
        )
    return run.merge(LINEAGE, _compute_lineage_updates(inputs, last))
