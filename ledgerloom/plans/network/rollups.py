"""Rollup fee revenue, settlement costs and blob usage."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import BLOCK_KEY, TX_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.functions.payloads import calldata_gas, unpadded_length
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.reshape import first_per_key, unfold
from ledgerloom.plans.network.gas import EXECUTION_FEE, with_fee_components
from ledgerloom.plans.prices.valuation import load_prices
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

ROLLUP_ECONOMICS = Table(
    "rollup_economics",
    """rollup_name string, block_date date, data_fee double, verification_fee double,
    blob_fee double, calldata_gas bigint, revenue double, cost_usd double, revenue_usd double,
    profit_usd double""",
    key=("rollup_name", "block_date"),
)
BLOB_SUBMISSIONS = Table(
    "blob_submissions",
    """blockchain string, tx_hash string, block_number bigint, block_time timestamp_ntz,
    submitter string, blob_count int, blob_indexes array<int>, blob_hashes array<string>""",
    key=TX_KEY,
    partition_by=BY_MONTH,
)
BLOB_USAGE = Table(
    "blob_usage",
    """blockchain string, block_number bigint, blob_index int, tx_hash string, submitter string,
    versioned_hash string, blob_bytes int, used_bytes int""",
    extra="block_time timestamp_ntz",
    key=(*BLOCK_KEY, "blob_index"),
    partition_by=BY_MONTH,
)

INBOX = "rollup_inbox"
VERIFIER = "rollup_verifier"


def classify_rollup_transactions(
    transactions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per rollup transaction and ``role`` (a cost category or revenue)."""
    contracts = filter_by_category(registry, INBOX, VERIFIER).filter(
        "owner_name IS NOT NULL"
    )
    rollups = contracts.select("owner_name").distinct()
    enriched_transactions = with_known(
        transactions,
        contracts,
        "to_address",
        paying_rollup="owner_name",
        cost_kind="category",
    ).transform(
        lookup, rollups, [("blockchain", "owner_name")], earning_rollup="owner_name"
    )
    return (
        unfold(
            enriched_transactions,
            {"rollup_name": "paying_rollup", "role": "cost_kind"},
            {"rollup_name": "earning_rollup", "role": "'revenue'"},
        )
        .filter("rollup_name IS NOT NULL")
        .withColumns(
            column_map(
                calldata_gas=f"IF(role = '{INBOX}', {calldata_gas('call_data')}, 0)"
            )
        )
    )


def aggregate_daily_rollup_economics(fees: DataFrame) -> DataFrame:
    """Sum all costs and revenue in a single aggregation, giving one row per rollup and day."""

    def sum_if(value_expr: str, condition: str) -> str:
        return f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)"

    non_blob_fee = f"{EXECUTION_FEE} + l1_fee"
    return (
        fees.groupBy("rollup_name", *aliased_columns(block_date=day_of("block_time")))
        .agg(
            *aliased_columns(
                data_fee=sum_if(non_blob_fee, f"role = '{INBOX}'"),
                verification_fee=sum_if(non_blob_fee, f"role = '{VERIFIER}'"),
                blob_fee=sum_if("blob_fee", "role != 'revenue'"),
                calldata_gas="sum(calldata_gas)",
                revenue=sum_if("tx_fee", "role = 'revenue'"),
                cost_usd=sum_if("tx_fee_usd", "role != 'revenue'"),
                revenue_usd=sum_if("tx_fee_usd", "role = 'revenue'"),
            )
        )
        .withColumns(column_map(profit_usd="revenue_usd - cost_usd"))
    )


def assign_blob_indexes(transactions: DataFrame) -> DataFrame:
    """Return blob-carrying transactions with the indexes of their blobs within the block."""
    running_blob_count = (
        f"int(sum(blob_count) {over(BLOCK_KEY, ['tx_index', 'tx_hash'])})"
    )
    return (
        transactions.filter("array_size(blob_hashes) > 0")
        .withColumns(
            column_map(submitter="from_address", blob_count="array_size(blob_hashes)")
        )
        .withColumns(
            column_map(
                blob_indexes=f"sequence({running_blob_count} - blob_count, {running_blob_count} - 1)"
            )
        )
    )


def measure_blob_usage(submissions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each submitted blob to its block data to get its total and used bytes.

    Sizes are computed during the scan to avoid shuffling blob bodies.
    """
    blob_key = [*BLOB_USAGE.key, "versioned_hash"]
    block_blobs = blocks.selectExpr(
        *BLOCK_KEY, "posexplode(blobs) AS (position, blob)"
    ).select(
        *BLOCK_KEY,
        "position",
        "blob.blob_index",
        *aliased_columns(
            versioned_hash="concat('0x01', substring(sha2(blob.commitment, 256), 3))",
            blob_bytes="length(blob.body)",
            used_bytes=unpadded_length("blob.body"),
        ),
    )
    submitted_blobs = submissions.selectExpr(
        "*",
        "inline(arrays_zip(blob_indexes, blob_hashes)) AS (blob_index, versioned_hash)",
    )
    return submitted_blobs.join(
        first_per_key(block_blobs, blob_key, ["position"]), blob_key
    )


def rollup_economics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each rollup's daily fee revenue, settlement costs and profit.

    Costs are split into data posting, verification and blob fees.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(ROLLUP_ECONOMICS)
    transactions = classify_rollup_transactions(
        inputs["chain_transactions"], load_registry(inputs)
    )
    fees = with_fee_components(
        transactions, inputs["chain_blocks"], load_prices(inputs)
    )
    return run.merge(ROLLUP_ECONOMICS, aggregate_daily_rollup_economics(fees))


def blob_usage(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record the utilization and submitter of each data blob.

    A blob costs the same regardless of utilization. The submitting transactions are also stored,
    along with their blob indexes.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(BLOB_USAGE)
    run.merge(BLOB_SUBMISSIONS, assign_blob_indexes(inputs["chain_transactions"]))
    submissions = run.stored(BLOB_SUBMISSIONS).read(inputs.since)
    return run.merge(
        BLOB_USAGE, measure_blob_usage(submissions, inputs["chain_blocks"])
    )
