"""Account balances and stake delegations on the instruction-based chain."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, over
from ledgerloom.functions.times import day_of
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.operators.scans import (
    block_slice,
    last_non_null,
    with_running_aggregates,
)
from ledgerloom.plans.programs.swaps import INSTRUCTION_KEY
from ledgerloom.run import Run
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

ACCOUNT_BALANCES = Table(
    "program_account_balances",
    """address string, block_date date, mint string, owner_address string, balance_raw bigint,
    block_slot bigint""",
    key=("address", "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)
LATEST_ACCOUNT_BALANCES = replace(
    ACCOUNT_BALANCES,
    name="program_account_balances_latest",
    key=("address",),
    partition_by=(),
)
TOKEN_ACCOUNTS = Table(
    "program_token_accounts",
    "address string, mint string, owner_address string, last_seen timestamp_ntz",
    key=("address",),
)
DELEGATIONS = Table(
    "program_stake_delegations",
    """tx_id string, instruction_number int, block_time timestamp_ntz, stake_account string,
    vote_account string, inherited_from string""",
    extra="block_slot bigint, tx_index int",
    key=INSTRUCTION_KEY,
    partition_by=BY_MONTH,
)

_INSTRUCTION_ORDER = ("block_slot", "tx_index", "instruction_number", "tx_id")


def extract_account_entries(transactions: DataFrame) -> DataFrame:
    """Explode the account activity of successful transactions, adding ``place`` as a sort key."""
    sort_key = "struct(block_slot, tx_index, position, tx_id) AS place"
    return (
        transactions.filter("success")
        .selectExpr("*", "posexplode(account_activity) AS (position, entry)")
        .selectExpr("entry.*", "block_slot", "block_time", sort_key)
        .filter("address IS NOT NULL")
    )


def get_closing_balances(transactions: DataFrame) -> DataFrame:
    """Return the last balance change per account and day.

    Most entries leave the balance unchanged, so they are filtered out first.
    """
    balance_changes = (
        extract_account_entries(transactions)
        .filter("pre_balance != post_balance")
        .withColumns(
            column_map(block_date=day_of("block_time"), balance_raw="post_balance")
        )
        .drop("block_time", "pre_balance", "post_balance")
    )
    return last_per_key(balance_changes, ACCOUNT_BALANCES.key, ["place"])


def get_token_account_owners(transactions: DataFrame) -> DataFrame:
    """Return the latest mint and owner of each token account.

    An account can change owners or be reopened for a different mint.
    """
    token_account_entries = (
        extract_account_entries(transactions)
        .filter("mint IS NOT NULL")
        .selectExpr(
            "address", "mint", "owner_address", "block_time AS last_seen", "place"
        )
    )
    return last_per_key(token_account_entries, TOKEN_ACCOUNTS.key, ["place"])


def extract_stake_instructions(transactions: DataFrame) -> DataFrame:
    """Extract successful delegate and split instructions where both accounts are non-null."""
    return (
        transactions.filter("success")
        .selectExpr("*", "posexplode(instructions) AS (position, step)")
        .filter("step.action_name IN ('delegate', 'split')")
        .withColumns(column_map(instruction_number="position + 1"))
        .selectExpr(
            *_INSTRUCTION_ORDER,
            "block_time",
            "step.from_account",
            "step.to_account",
            "step.action_name = 'split' AS is_split",
        )
        .dropna()
    )


def get_latest_delegate_instructions(delegations: DataFrame) -> DataFrame:
    """Convert each account's latest stored direct delegation back to a delegate instruction."""
    delegate_instructions = delegations.filter("inherited_from IS NULL").selectExpr(
        *_INSTRUCTION_ORDER,
        "block_time",
        "stake_account AS from_account",
        "vote_account AS to_account",
        "false AS is_split",
    )
    return last_per_key(delegate_instructions, ["from_account"], _INSTRUCTION_ORDER)


def resolve_delegations(instructions: DataFrame) -> DataFrame:
    """Resolve the validator for each delegate or split instruction.

    An account created by a split inherits its source account's most recent direct delegation.
    """
    return (
        with_running_aggregates(
            materialize(instructions),
            ["from_account"],
            _INSTRUCTION_ORDER,
            block_slice("block_slot"),
            vote_account=last_non_null("IF(is_split, NULL, to_account)"),
        )
        .filter("vote_account IS NOT NULL")
        .withColumns(
            column_map(
                stake_account="IF(is_split, to_account, from_account)",
                inherited_from="IF(is_split, from_account, NULL)",
            )
        )
    )


def program_account_balances(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert each account's closing balance for every day on which it changed.

    The latest balance per account is also stored in a separate table for fast lookups.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(LATEST_ACCOUNT_BALANCES)
    daily_balances = run.merge(
        ACCOUNT_BALANCES, get_closing_balances(inputs["program_transactions"])
    )
    recent_balances = run.stored(ACCOUNT_BALANCES).read(inputs.since)
    run.merge(
        LATEST_ACCOUNT_BALANCES,
        last_per_key(recent_balances, ["address"], ["block_date"]),
    )
    # Compute is_latest on read. Storing it would force a rewrite of old monthly partitions
    # whenever a dormant account becomes active again.
    return daily_balances.withColumns(
        column_map(is_latest=f"block_date = max(block_date) {over(['address'])}")
    )


def program_token_accounts(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Upsert the current mint and owner of every token account.

    Transfers reference token accounts, and this table maps those accounts to their owners.
    """
    run = Run(spark, source_dir, **options)
    transactions = run.recent(TOKEN_ACCOUNTS)["program_transactions"]
    return run.merge(TOKEN_ACCOUNTS, get_token_account_owners(transactions))


def program_stake_delegations(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Record which validator each stake account was delegated to, and when.

    An account created by a split inherits its delegation without a delegate instruction.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(DELEGATIONS)
    instructions = extract_stake_instructions(
        inputs["program_transactions"]
    ).unionByName(get_latest_delegate_instructions(inputs.stored_before_window()))
    return run.merge(
        DELEGATIONS, resolve_delegations(instructions).filter(inputs.in_window())
    )
