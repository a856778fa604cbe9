"""Transaction fees, gas price statistics and user operation costs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import BLOCK_KEY, EVENT_KEY, TX_KEY
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import truncate_to_minute
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.reshape import first_per_key
from ledgerloom.plans.prices.valuation import load_prices, with_coin_price
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.table import BY_MONTH, BY_MONTH_DAY, Table

GAS_FEES = Table(
    "gas_fees",
    """blockchain string, tx_hash string, block_time timestamp_ntz, from_address string,
    to_address string, base_fee double, priority_fee double, l1_fee double, blob_fee double,
    tx_fee double, tx_fee_usd double, gas_limit_usage double, block_proposer string""",
    extra="components map<string,double>, components_usd map<string,double>",
    key=TX_KEY,
    partition_by=BY_MONTH_DAY,
)
GAS_PRICES = Table(
    "gas_price_quantiles",
    """blockchain string, block_minute timestamp_ntz, tx_count bigint, gas_min double,
    gas_max double, gas_mean double, gas_p10 double, gas_median double, gas_p90 double""",
    key=("blockchain", "block_minute"),
    partition_by=BY_MONTH,
    time_column="block_minute",
)
USER_OPERATIONS = Table(
    "user_operations",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, op_hash string,
    sender string, paymaster string, success boolean, op_fee double, op_fee_usd double,
    bundler string, tx_fee double, tx_fee_usd double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

GAS_PER_BLOB = 131_072
GWEI_DECIMALS = 9

# Execution gas fee in the native coin. Cast to double because the raw product can exceed 64 bits.
EXECUTION_FEE = to_token_units("double(gas_price) * gas_used")

_FEE_COMPONENTS = ("base_fee", "priority_fee", "l1_fee", "blob_fee")


def with_fee_components(
    transactions: DataFrame, blocks: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add the total fee and its components, dropping transactions with no matching block.

    A transaction without a valid priority fee is treated as a legacy transaction: its entire gas
    price counts as the base fee.
    """
    headers = blocks.select(
        *BLOCK_KEY, "block_hash", "miner", "base_fee_per_gas", "blob_base_fee"
    )
    has_priority_fee = "priority_fee_per_gas >= 0"
    base_fee = to_token_units("double(coalesce(base_fee_per_gas, 0)) * gas_used")
    priority_fee = to_token_units("double(priority_fee_per_gas) * gas_used")
    blob_fee = to_token_units(
        f"double(blob_base_fee) * {GAS_PER_BLOB} * array_size(blob_hashes)"
    )
    return (
        lookup(
            transactions,
            first_per_key(headers, BLOCK_KEY, ["block_hash"]),
            BLOCK_KEY,
            "inner",
            block_proposer="miner",
            base_fee_per_gas="base_fee_per_gas",
            blob_base_fee="blob_base_fee",
        )
        .transform(with_coin_price, prices)
        .withColumns(column_map(l1_fee=to_token_units("coalesce(l1_fee, 0)")))
        .withColumns(
            column_map(
                base_fee=f"IF({has_priority_fee}, {base_fee}, {EXECUTION_FEE})",
                priority_fee=f"IF({has_priority_fee}, {priority_fee}, NULL)",
                blob_fee=f"coalesce({blob_fee}, 0)",
                tx_fee=f"{EXECUTION_FEE} + l1_fee + blob_fee",
                tx_fee_usd="tx_fee * coin_price",
                gas_limit_usage="try_divide(gas_used, gas_limit)",
            )
        )
    )


def with_component_maps(fees: DataFrame) -> DataFrame:
    """Add map columns of the fee components, in the native coin and in USD."""

    def build_map_expr(factor: str) -> str:
        return f"map({', '.join(f'{name!r}, {name} * {factor}' for name in _FEE_COMPONENTS)})"

    return fees.withColumns(
        column_map(
            components=build_map_expr("1"), components_usd=build_map_expr("coin_price")
        )
    )


def compute_gas_price_distribution(transactions: DataFrame) -> DataFrame:
    """Aggregate gas prices per chain and minute.

    Quantiles are approximated with a mergeable sketch that has a rank error of 0.1%.
    """
    return (
        transactions.withColumns(
            column_map(gwei=to_token_units("gas_price", GWEI_DECIMALS))
        )
        .groupBy(
            "blockchain",
            *aliased_columns(block_minute=truncate_to_minute("block_time")),
        )
        .agg(
            *aliased_columns(
                tx_count="count(*)",
                gas_min="min(gwei)",
                gas_max="max(gwei)",
                gas_mean="avg(gwei)",
                quantiles="approx_percentile(gwei, array(0.1, 0.5, 0.9), 1000)",
            )
        )
        .withColumns(
            column_map(
                gas_p10="quantiles[0]",
                gas_median="quantiles[1]",
                gas_p90="quantiles[2]",
            )
        )
    )


def price_user_operations(
    events: DataFrame, transactions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return user operations with their fees in the native coin and in USD.

    Operations with no matching transaction are kept with a null bundler.
    """
    return (
        parse_valid_events(events, "UserOperation")
        .transform(
            with_transaction,
            transactions,
            "left",
            bundler="from_address",
            tx_fee=EXECUTION_FEE,
        )
        .transform(with_coin_price, prices)
        .withColumns(
            column_map(
                success="success = 'true'",
                op_fee=to_token_units("gas_cost"),
                op_fee_usd="op_fee * coin_price",
                tx_fee_usd="tx_fee * coin_price",
            )
        )
    )


def gas_fees(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Split each transaction's fee into components and convert it to USD.

    The components go to different parties: the base fee is burned, the priority fee goes to the
    proposer, and the L1 and blob fees pay for data. They are also stored as map columns.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(GAS_FEES)
    fees = with_fee_components(
        inputs["chain_transactions"], inputs["chain_blocks"], load_prices(inputs)
    )
    return run.merge(GAS_FEES, with_component_maps(fees))


def gas_price_quantiles(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute gas price statistics per chain and minute, in gwei.

    The lower quantiles indicate the price needed for block inclusion.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        GAS_PRICES,
        compute_gas_price_distribution(run.recent(GAS_PRICES)["chain_transactions"]),
    )


def user_operations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Record smart account user operations with their operation and bundle transaction fees.

    A bundler pays for the transaction and charges each operation; the difference is its margin.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(USER_OPERATIONS)
    operations = price_user_operations(
        inputs["decoded_events"], inputs["chain_transactions"], load_prices(inputs)
    )
    return run.merge(USER_OPERATIONS, operations)
