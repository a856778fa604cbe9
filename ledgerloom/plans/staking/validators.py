"""Validator deposits and withdrawals on proof-of-stake chains."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import BLOCK_KEY, EVENT_KEY, EVENT_ORDER, TRACE_KEY, TX_KEY
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.operators.pairing import join_by_row_number
from ledgerloom.operators.reshape import first_per_key
from ledgerloom.operators.scans import running_count, with_running_aggregates
from ledgerloom.plans.network.gas import GWEI_DECIMALS
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import filter_native_transfers, with_transaction
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

DEPOSITS = Table(
    "staking_deposits",
    """blockchain string, tx_hash string, evt_index int, block_number bigint,
    block_time timestamp_ntz, pubkey string, amount_staked double, depositor string,
    tx_from string, withdrawal_address string, entity string""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
STAKING_FLOWS = Table(
    "staking_flows",
    """blockchain string, flow_type string, block_number bigint, tx_hash string, item_index int,
    block_time timestamp_ntz, validator_index bigint, pubkey string, validator_entity string,
    amount_staked double, amount_full double, amount_partial double""",
    key=("blockchain", "flow_type", "block_number", "tx_hash", "item_index"),
    partition_by=BY_MONTH,
)

# A validator stakes 32 coins. A withdrawal of 20 or more returns that principal, less penalties.
# Smaller withdrawals, and any amount above the full stake, are rewards.
FULL_STAKE = 32
MIN_EXIT_AMOUNT = 20

# Columns used to attribute a deposit to an entity, highest priority first.
_ENTITY_MATCH_COLUMNS = ("depositor", "tx_from", "pubkey", "credentials")


def attribute_deposits(
    events: DataFrame, traces: DataFrame, transactions: DataFrame, entities: DataFrame
) -> DataFrame:
    """Attribute deposits to a payer and entity. Equal amounts in a batch are matched in order."""
    deposit_events = parse_valid_events(events, "StakeDeposit").withColumns(
        column_map(value_raw=f"try_multiply(amount_gwei, {10**GWEI_DECIMALS})")
    )
    staking_contracts = events.filter("event_name = 'StakeDeposit'")
    payments = (
        filter_native_transfers(traces)
        .selectExpr(
            *TRACE_KEY,
            "to_address AS contract_address",
            "value_raw",
            "from_address AS depositor",
        )
        .transform(only_in, staking_contracts, chain_join_keys("contract_address"))
    )
    deposits = join_by_row_number(
        deposit_events,
        payments,
        [*TX_KEY, "contract_address", "value_raw"],
        "evt_index",
        "trace_index",
    ).transform(with_transaction, transactions, tx_from="from_address")
    for column in _ENTITY_MATCH_COLUMNS:
        deposits = with_known(
            deposits, entities, column, **{f"_by_{column}": "struct(owner_name)"}
        )
    return deposits.withColumns(
        column_map(
            amount_staked=to_token_units("amount_gwei", GWEI_DECIMALS),
            withdrawal_address="""IF(startswith(credentials, '0x01'),
                concat('0x', right(credentials, 40)), NULL)""",
            entity=f"coalesce({', '.join(f'_by_{column}' for column in _ENTITY_MATCH_COLUMNS)}).owner_name",
        )
    )


def assign_validator_indices(deposits: DataFrame) -> DataFrame:
    """Return one row per public key, indexed within each chain in order of first deposit."""
    first_deposits = first_per_key(
        deposits.select("blockchain", "pubkey", *EVENT_ORDER, "entity"),
        ["blockchain", "pubkey"],
        EVENT_ORDER,
        validator_entity="max(entity)",
    )
    return with_running_aggregates(
        first_deposits, ["blockchain"], EVENT_ORDER, number=running_count()
    ).selectExpr(
        "blockchain", "pubkey", "validator_entity", "number - 1 AS validator_index"
    )


def split_withdrawals(blocks: DataFrame) -> DataFrame:
    """Explode each block's withdrawals and split the amounts into principal and rewards."""
    return (
        blocks.selectExpr(
            *BLOCK_KEY, "block_time", "posexplode(withdrawals) AS (item_index, entry)"
        )
        .withColumns(
            column_map(amount=to_token_units("entry.amount_gwei", GWEI_DECIMALS))
        )
        .select(
            *BLOCK_KEY,
            "block_time",
            "item_index",
            "entry.validator_index",
            *aliased_columns(
                flow_type="'withdrawal'",
                amount_staked="0D",
                amount_full=f"IF(amount >= {MIN_EXIT_AMOUNT}, least(amount, {FULL_STAKE}), NULL)",
                amount_partial=f"""CASE WHEN amount < {MIN_EXIT_AMOUNT} THEN amount
                    WHEN amount > {FULL_STAKE} THEN amount - {FULL_STAKE} END""",
            ),
        )
    )


def build_validator_flows(deposits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Union deposits and withdrawals, dropping rows for unknown validators."""
    validators = materialize(assign_validator_indices(deposits))
    inflows = deposits.select(
        *BLOCK_KEY,
        "block_time",
        "tx_hash",
        "pubkey",
        "amount_staked",
        *aliased_columns(
            item_index="evt_index",
            flow_type="'deposit'",
            amount_full="0D",
            amount_partial="0D",
        ),
    )

    def join_validators(
        flows: DataFrame, join_key: str, lookup_column: str
    ) -> DataFrame:
        columns = {lookup_column: lookup_column, "validator_entity": "validator_entity"}
        return lookup(flows, validators, chain_join_keys(join_key), "inner", **columns)

    return join_validators(inflows, "pubkey", "validator_index").unionByName(
        join_validators(split_withdrawals(blocks), "validator_index", "pubkey"),
        allowMissingColumns=True,
    )


def _build_deposits(events: DataFrame, inputs: Inputs) -> DataFrame:
    entities = filter_by_category(load_registry(inputs), "staking_entity")
    return attribute_deposits(
        events, inputs["chain_traces"], inputs["chain_transactions"], entities
    )


def load_deposits(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        DEPOSITS, lambda: _build_deposits(inputs["decoded_events"], inputs)
    )


def staking_deposits(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert validator deposits, attributed to their depositor and staking entity.

    Attribution is needed because the deposit event identifies only the validator's public key.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(DEPOSITS)
    return run.merge(
        DEPOSITS, _build_deposits(inputs.screened_events("StakeDeposit"), inputs)
    )


def staking_flows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report each validator's deposits, withdrawn principal and rewards.

    Withdrawals reference a validator only by index, so indices are derived from the order of
    deposits.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(STAKING_FLOWS)
    flows = build_validator_flows(
        inputs.reusable(DEPOSITS, load_deposits), inputs["chain_blocks"]
    )
    return run.report(STAKING_FLOWS, flows)
