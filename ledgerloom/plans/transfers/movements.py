"""Native coin and fungible token transfers in a unified table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, TRACE_KEY, ZERO_ADDRESS
from ledgerloom.functions.amounts import DEFAULT_DECIMALS, to_token_units
from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.plans.prices.valuation import (
    NATIVE_SYMBOL,
    NATIVE_TOKEN,
    load_prices,
    with_price,
)
from ledgerloom.plans.registries.addresses import with_known
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import (
    BALANCE_EVENTS,
    extract_erc20_transfers,
    filter_native_transfers,
    get_invalid_erc20_transfers,
    with_transaction,
)
from ledgerloom.storage.table import BY_MONTH_DAY, Table
from ledgerloom.storage.validation import row_count_matches_keys

TRANSFER_KEY = (*EVENT_KEY, "trace_index")

BASE_TRANSFERS = Table(
    "base_transfers",
    """blockchain string, tx_hash string, evt_index int, trace_index int, unique_key string,
    block_number bigint, block_time timestamp_ntz, tx_index int, tx_from string,
    token_standard string, contract_address string, from_address string, to_address string,
    amount_raw decimal(38,0)""",
    key=TRANSFER_KEY,
    partition_by=BY_MONTH_DAY,
)
TRANSFERS = Table(
    "token_transfers",
    """blockchain string, tx_hash string, evt_index int, trace_index int, block_time timestamp_ntz,
    token_standard string, contract_address string, from_address string, to_address string,
    symbol string, amount_raw decimal(38,0), amount double, price_usd double, amount_usd double""",
    extra="token_address string, decimals int",
    key=TRANSFER_KEY,
    partition_by=BY_MONTH_DAY,
)

# Outlier threshold: values this large indicate an incorrect price or token decimals.
MAX_TRANSFER_USD = 25_000_000_000


def extract_base_transfers(traces: DataFrame, token_events: DataFrame) -> DataFrame:
    """Union native and ERC-20 transfers, treating wraps as mints and unwraps as burns."""
    zero_address = literal(ZERO_ADDRESS)
    native_transfers = filter_native_transfers(traces).select(
        *TRACE_KEY,
        "block_number",
        "block_time",
        "from_address",
        *aliased_columns(
            to_address="coalesce(to_address, contract_address)",
            amount_raw="value_raw",
            token_standard="'native'",
        ),
    )
    erc20_transfers = extract_erc20_transfers(token_events, BALANCE_EVENTS).select(
        *EVENT_HEADER,
        "contract_address",
        "amount_raw",
        *aliased_columns(
            from_address=f"IF(event_name = 'Deposit', {zero_address}, from_address)",
            to_address=f"IF(event_name = 'Withdrawal', {zero_address}, to_address)",
            token_standard="'erc20'",
        ),
    )
    return native_transfers.unionByName(erc20_transfers, allowMissingColumns=True)


def filter_by_addresses(transfers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return transfers whose sender or recipient is in ``addresses``."""
    return (
        with_known(transfers, addresses, "from_address", _sent="true")
        .transform(with_known, addresses, "to_address", _received="true")
        .filter("_sent OR _received")
        .drop("_sent", "_received")
    )


def filter_confirmed_transfers(
    transfers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return deduplicated transfers that have a matching transaction."""
    key_suffix = "coalesce(concat('event-', evt_index), concat('trace-', trace_index))"
    return (
        with_transaction(
            transfers, transactions, tx_from="from_address", tx_index="tx_index"
        )
        .distinct()
        .withColumns(
            column_map(unique_key=f"concat_ws('/', blockchain, tx_hash, {key_suffix})")
        )
    )


def price_transfers(
    transfers: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add symbol, amount and USD value. A null ``contract_address`` denotes the native coin."""
    is_native = "contract_address IS NULL"
    return (
        transfers.withColumns(
            column_map(token_address=f"coalesce(contract_address, {NATIVE_TOKEN})")
        )
        .transform(
            with_token, tokens, "contract_address", symbol="symbol", listed="decimals"
        )
        .transform(with_price, prices, "token_address")
        .withColumns(
            column_map(
                symbol=f"IF({is_native}, {NATIVE_SYMBOL}, symbol)",
                decimals=f"IF({is_native}, {DEFAULT_DECIMALS}, listed)",
                amount=to_token_units("amount_raw", "decimals"),
                amount_usd=f"IF(amount * price_usd < {MAX_TRANSFER_USD}, amount * price_usd, NULL)",
            )
        )
    )


def load_base_transfers(
    inputs: Inputs, addresses: DataFrame | None = None
) -> DataFrame:
    """Load base transfers. If ``addresses`` is given, rows not involving them may be omitted."""

    def build_transfers() -> DataFrame:
        transfers = extract_base_transfers(
            inputs["chain_traces"], inputs["token_events"]
        )
        filtered = (
            transfers
            if addresses is None
            else filter_by_addresses(transfers, addresses)
        )
        return filter_confirmed_transfers(filtered, inputs["chain_transactions"])

    return inputs.shared(BASE_TRANSFERS, build_transfers)


def load_transfers(inputs: Inputs, addresses: DataFrame | None = None) -> DataFrame:
    """Load transfers as in ``load_base_transfers``, adding symbols, amounts and USD values."""
    return inputs.shared(
        TRANSFERS,
        lambda: price_transfers(
            load_base_transfers(inputs, addresses),
            load_tokens(inputs),
            load_prices(inputs),
        ),
    )


def base_transfers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert all native coin and fungible token transfers into one table.

    Native transfers come from traces and token transfers from events; downstream jobs get one
    schema for both. Invalid amounts are set to null and their raw text is quarantined.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(BASE_TRANSFERS)
    run.merge(
        BASE_TRANSFERS.quarantine, get_invalid_erc20_transfers(inputs["token_events"])
    )
    return run.merge(BASE_TRANSFERS, load_base_transfers(inputs))


def token_transfers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Refresh the main transfer table, including symbols, token amounts and USD values.

    Flow and treasury jobs depend on this table. It is published only if it has exactly one row per
    base transfer.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(TRANSFERS)
    base = inputs.reusable(BASE_TRANSFERS, load_base_transfers)
    priced = price_transfers(base, load_tokens(inputs), load_prices(inputs))
    return run.merge(
        TRANSFERS,
        priced,
        checks=[row_count_matches_keys(TRANSFERS, base, inputs.in_window())],
    )
