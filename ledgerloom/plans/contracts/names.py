"""Mapping of contracts to names and projects."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map
from ledgerloom.functions.sql_functions import explorer_url, register_sql_function
from ledgerloom.operators.lookups import lookup, chain_join_keys
from ledgerloom.plans.contracts.lifecycle import load_self_destructs
from ledgerloom.plans.contracts.lineage import (
    CONTRACT_KEY,
    SHARED_FACTORY,
    load_lineage,
)
from ledgerloom.plans.dex.pools import load_pools
from ledgerloom.plans.registries.addresses import load_registry, with_known
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_CHAIN, Table

CONTRACT_NAMES = Table(
    "contract_name_mapping",
    """blockchain string, contract_address string, contract_project string, contract_name string,
    token_symbol string, creator_address string, is_self_destruct boolean, explorer_url string""",
    key=CONTRACT_KEY,
    partition_by=BY_CHAIN,
)


def _first_non_empty(*exprs: str) -> str:
    nullif_exprs = (f"nullif({expr}, '')" for expr in exprs)
    return f"coalesce({', '.join(nullif_exprs)})"


def _title_case(name: str) -> str:
    capitalise_word = "word -> concat(upper(left(word, 1)), lower(substring(word, 2)))"
    return f"array_join(transform(split({name}, '[ _]'), {capitalise_word}), ' ')"


def resolve_contract_names(
    contracts: DataFrame, registry: DataFrame, pools: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Resolve each contract's name and project from the most specific non-empty source."""
    project_expr = _first_non_empty(
        "own_owner",
        "creator_owner",
        "pool_project",
        f"IF(deployer_category = '{SHARED_FACTORY}', 'Deterministic Deployer', NULL)",
    )
    return (
        with_known(
            contracts,
            registry,
            "contract_address",
            own_owner="owner_name",
            label="label_name",
        )
        .transform(with_known, registry, "creator_address", creator_owner="owner_name")
        .transform(with_known, registry, "deployer", deployer_category="category")
        .transform(
            lookup,
            pools,
            chain_join_keys("contract_address", "pool_address"),
            pool_project="project",
        )
        .transform(
            with_token,
            tokens,
            "contract_address",
            token_symbol="symbol",
            token="token_name",
        )
        .withColumns(
            column_map(
                contract_project=_title_case(project_expr),
                contract_name=_first_non_empty("label", "token"),
                explorer_url=explorer_url("blockchain", "contract_address"),
            )
        )
    )


def flag_destroyed(contracts: DataFrame, self_destructs: DataFrame) -> DataFrame:
    """Flag contracts that self-destructed and were not redeployed afterwards."""
    flagged = lookup(
        contracts, self_destructs, CONTRACT_KEY, is_self_destruct="NOT is_recreated"
    )
    return flagged.fillna({"is_self_destruct": False})


def contract_name_mapping(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Map each contract to a name and project from the highest-priority source available.

    Also registers the ``explorer_url`` function so that SQL users can build the same links.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(CONTRACT_NAMES)
    register_sql_function(spark, "explorer_url")
    contracts = resolve_contract_names(
        load_lineage(inputs),
        load_registry(inputs),
        load_pools(inputs),
        load_tokens(inputs),
    )
    return run.merge_changes(
        CONTRACT_NAMES, flag_destroyed(contracts, load_self_destructs(inputs))
    )
