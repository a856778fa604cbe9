"""First funding and first transaction of each address."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TRACE_ORDER, TX_ORDER
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.payloads import selector
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.reshape import first_per_key
from ledgerloom.plans.registries.signatures import load_signatures
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import filter_native_transfers, with_transaction
from ledgerloom.storage.table import Table

FIRST_FUNDING = Table(
    "first_funded_by",
    """blockchain string, address string, funder string, executed_by string, block_number bigint,
    block_time timestamp_ntz, tx_hash string""",
    key=("blockchain", "address"),
)
FIRST_ACTIVITY = Table(
    "first_activity",
    """blockchain string, address string, first_to_address string, first_block_time timestamp_ntz,
    first_tx_hash string, first_function string, first_amount double""",
    key=("blockchain", "address"),
)

# Gas used by a transaction that executes no contract code.
PLAIN_TRANSFER_GAS = 21_000


def get_first_payments(traces: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the first native transfer to each address, including contract creation traces."""
    payments = (
        filter_native_transfers(traces)
        .select(
            "blockchain",
            *TRACE_ORDER,
            "block_time",
            *aliased_columns(
                address="coalesce(to_address, contract_address)", funder="from_address"
            ),
        )
        .filter("address IS NOT NULL")
        .transform(with_transaction, transactions, executed_by="from_address")
    )
    return first_per_key(payments, FIRST_FUNDING.key, TRACE_ORDER)


def get_first_transactions(transactions: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each sender's first transaction, resolving unambiguous selectors to function names."""
    is_plain_transfer = (
        f"length(call_data) = 0 AND gas_used = {PLAIN_TRANSFER_GAS} AND value_raw > 0"
    )
    sent_transactions = transactions.select(
        "blockchain",
        *TX_ORDER,
        "value_raw",
        *aliased_columns(
            address="from_address",
            first_to_address="to_address",
            first_block_time="block_time",
            method=f"IF({is_plain_transfer}, 'native_transfer', {selector('call_data')})",
        ),
    )
    unambiguous_signatures = (
        signatures.groupBy("selector")
        .agg(
            *aliased_columns(candidates="count(*)", function_name="min(function_name)")
        )
        .filter("candidates = 1")
    )
    return (
        first_per_key(sent_transactions, FIRST_ACTIVITY.key, TX_ORDER)
        .transform(
            lookup,
            unambiguous_signatures,
            [("method", "selector")],
            function_name="function_name",
        )
        .withColumns(
            column_map(
                first_tx_hash="tx_hash",
                first_function="coalesce(function_name, method)",
                first_amount=to_token_units("value_raw"),
            )
        )
    )


def load_first_funding(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        FIRST_FUNDING,
        lambda: get_first_payments(
            inputs["chain_traces"], inputs["chain_transactions"]
        ),
    )


def first_funded_by(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record the source of the first native transfer to each address.

    A new address can't transact until it is funded, so the funder is a signal of ownership. The
    table is insert-only: existing addresses are never updated.
    """
    run = Run(spark, source_dir, **options)
    return run.insert_new(
        FIRST_FUNDING, load_first_funding(run.recent_days(FIRST_FUNDING))
    )


def first_activity(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record the first transaction sent by each address.

    This shows what brings users to a chain. The table is insert-only: existing addresses are never
    updated.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(FIRST_ACTIVITY)
    first_transactions = get_first_transactions(
        inputs["chain_transactions"], load_signatures(inputs)
    )
    return run.insert_new(FIRST_ACTIVITY, first_transactions)
