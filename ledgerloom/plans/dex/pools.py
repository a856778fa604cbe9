"""The DEX pool registry."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_ORDER
from ledgerloom.functions.expressions import column_map
from ledgerloom.operators.reshape import first_per_key
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import Table

POOL_KEY = ("blockchain", "pool_address")

POOLS = Table(
    "dex_pools",
    """blockchain string, pool_address string, project string, pool_version string, fee_ppm int,
    amount_decimals int, tokens array<string>, token_symbols array<string>,
    created_time timestamp_ntz""",
    key=POOL_KEY,
)

# Fee charged by all version 2 pools, in parts per million. Their creation events may omit it.
VERSION_2_FEE_PPM = 3000


def deduplicate_pools(creations: DataFrame) -> DataFrame:
    """Keep the first creation event per pool; another project may emit the same address later."""
    return first_per_key(creations, POOL_KEY, EVENT_ORDER).selectExpr(
        *POOL_KEY,
        "project",
        "pool_version",
        f"coalesce(fee_ppm, IF(pool_version = '2', {VERSION_2_FEE_PPM}, NULL)) AS fee_ppm",
        "amount_decimals",
        "array(token0, token1) AS tokens",
        "block_time AS created_time",
    )


def with_pool_symbols(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each pool's token symbols in token order, with null for unknown tokens."""
    return (
        pools.transform(with_token, tokens, "tokens[0]", symbol0="symbol")
        .transform(with_token, tokens, "tokens[1]", symbol1="symbol")
        .withColumns(column_map(token_symbols="array(symbol0, symbol1)"))
    )


def load_pools(inputs: Inputs) -> DataFrame:
    """Load the pool registry. The result may not include token symbols."""
    return inputs.history.shared(
        POOLS, lambda: deduplicate_pools(inputs["pool_creations"])
    )


def load_named_pools(inputs: Inputs) -> DataFrame:
    return with_pool_symbols(load_pools(inputs), load_tokens(inputs))


def dex_pools(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Maintain one row per DEX pool, with its token pair and fee.

    Swap events identify only the pool, so they are joined to this table for tokens and project.
    """
    run = Run(spark, source_dir, **options)
    return run.merge_changes(POOLS, load_named_pools(run.history(POOLS)))
