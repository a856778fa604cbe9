"""Multisig wallet executions and native coin flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TRACE_KEY
from ledgerloom.functions.amounts import negate, to_token_units
from ledgerloom.functions.expressions import column_map, aliased_columns, is_in
from ledgerloom.functions.payloads import selector
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.network.gas import EXECUTION_FEE
from ledgerloom.plans.prices.valuation import load_prices, with_coin_price
from ledgerloom.plans.transfers.flows import explode_transfer_sides
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import filter_native_transfers, with_transaction
from ledgerloom.storage.table import BY_MONTH, Table

MULTISIGS = Table(
    "multisig_wallets",
    "blockchain string, wallet_address string, created_time timestamp_ntz",
    key=("blockchain", "wallet_address"),
)
MULTISIG_FLOWS = Table(
    "multisig_native_flows",
    """blockchain string, tx_hash string, trace_index int, wallet_address string,
    block_time timestamp_ntz, counterparty string, amount_raw decimal(38,0), amount_usd double""",
    key=(*TRACE_KEY, "wallet_address"),
    partition_by=BY_MONTH,
)
MULTISIG_TRANSACTIONS = Table(
    "multisig_transactions",
    """blockchain string, tx_hash string, trace_index int, block_time timestamp_ntz,
    wallet_address string, implementation string, selector string, method_name string,
    success boolean, executed_by string, tx_fee double""",
    key=TRACE_KEY,
    partition_by=BY_MONTH,
)

# Wallet addresses are known in advance and are often funded days before deployment.
LOOKBACK_DAYS = 10
# Selectors of the wallet methods that execute an owner-signed call.
EXECUTION_SELECTORS = ("0xbb934a23",)


def multisig_wallets(events: DataFrame) -> DataFrame:
    """Deduplicate creation events to one row per wallet, keeping the earliest creation time."""
    return (
        parse_valid_events(events, "WalletCreated")
        .groupBy("blockchain", *aliased_columns(wallet_address="wallet"))
        .agg(*aliased_columns(created_time="min(block_time)"))
    )


def build_wallet_flows(
    traces: DataFrame, wallets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per native transfer and matching wallet, excluding self-transfers."""
    return (
        explode_transfer_sides(
            filter_native_transfers(traces).filter("to_address != from_address")
        )
        .withColumnsRenamed(
            {"address": "wallet_address", "other_address": "counterparty"}
        )
        .transform(lookup, wallets, MULTISIGS.key, "left_semi")
        .transform(with_coin_price, prices)
        .withColumns(
            column_map(
                amount_raw=f"IF(is_incoming, value_raw, {negate('value_raw')})",
                amount_usd=f"{to_token_units('amount_raw')} * coin_price",
            )
        )
    )


def extract_wallet_executions(
    traces: DataFrame,
    wallets: DataFrame,
    transactions: DataFrame,
    selectors: Sequence[str],
) -> DataFrame:
    """Extract wallet delegatecalls that match ``selectors``.

    Wallets are proxies that delegate every call, including deposits, so executions must be
    identified by method selector.
    """
    return (
        traces.filter(
            f"call_type = 'delegatecall' AND {is_in(selector('call_data'), selectors)}"
        )
        .select(
            *TRACE_KEY,
            "block_time",
            "success",
            *aliased_columns(
                wallet_address="from_address",
                implementation="to_address",
                selector=selector("call_data"),
                method_name="substring_index(method_signature, '(', 1)",
            ),
        )
        .transform(lookup, wallets, MULTISIGS.key, "left_semi")
        .transform(
            with_transaction,
            transactions,
            executed_by="from_address",
            tx_fee=EXECUTION_FEE,
        )
    )


def multisig_native_flows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert native coin inflows and outflows of multisig wallets.

    Amounts are signed, so they sum to each wallet's net flow. Also stores the list of wallets.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(MULTISIG_FLOWS, LOOKBACK_DAYS)
    wallets = run.insert_new(MULTISIGS, multisig_wallets(inputs["decoded_events"]))
    flows = build_wallet_flows(inputs["chain_traces"], wallets, load_prices(inputs))
    return run.merge(MULTISIG_FLOWS, flows)


def multisig_transactions(
    spark: SparkSession,
    source_dir: str,
    selectors: Sequence[str] = EXECUTION_SELECTORS,
    **options,
) -> DataFrame:
    """Upsert multisig wallet executions with their transaction sender and fee.

    An execution is a call matching ``selectors``. Failed ones are kept because they incur fees too.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(MULTISIG_TRANSACTIONS)
    history = inputs.history
    wallets = history.shared(
        MULTISIGS, lambda: multisig_wallets(history["decoded_events"])
    )
    executions = extract_wallet_executions(
        inputs["chain_traces"], wallets, inputs["chain_transactions"], selectors
    )
    return run.merge(MULTISIG_TRANSACTIONS, executions)
