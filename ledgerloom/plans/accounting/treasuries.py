"""Accounting ledgers for protocol treasuries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import negate, to_token_units, wide_to_double, widen
from ledgerloom.functions.expressions import column_map, literal, translate
from ledgerloom.functions.times import truncate_to_hour
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.operators.scans import (
    previous_non_null,
    running_sum,
    running_wide_sum,
    with_running_aggregates,
)
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.plans.transfers.flows import explode_transfer_sides
from ledgerloom.plans.transfers.movements import TRANSFER_KEY, load_transfers
from ledgerloom.run import Run
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

HOLDING_KEY = ("blockchain", "treasury_address", "token_address")

TREASURY_LEDGER = Table(
    "treasury_ledger",
    """blockchain string, tx_hash string, evt_index int, trace_index int, side string,
    block_time timestamp_ntz, treasury_address string, token_address string, account_code int,
    value_usd double, holding double, book_usd double, market_usd double, revaluation_usd double""",
    key=(*TRANSFER_KEY, "side"),
)
REVALUATIONS = Table(
    "treasury_revaluations",
    """blockchain string, treasury_address string, token_address string, block_time timestamp_ntz,
    account_code int, value_usd double""",
    key=(*HOLDING_KEY, "block_time"),
)

# Chart of accounts. Transfers are coded by counterparty category, defaulting to income or expense.
COUNTERPARTY_ACCOUNTS = {"treasury": 11000, "exchange": 12000}
INCOME_ACCOUNT = 31000
EXPENSE_ACCOUNT = 32000
REVALUATION_ACCOUNT = 39000


def build_transfer_postings(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Build one signed posting for each treasury side of a priced transfer."""
    counterparty_account = translate("category", COUNTERPARTY_ACCOUNTS)
    default_account = f"IF(is_incoming, {INCOME_ACCOUNT}, {EXPENSE_ACCOUNT})"
    return (
        explode_transfer_sides(transfers.filter("amount_usd IS NOT NULL"))
        .transform(
            with_known, filter_by_category(registry, "treasury"), "address", "left_semi"
        )
        .transform(with_known, registry, "other_address", category="category")
        .selectExpr(
            *TRANSFER_KEY,
            "block_time",
            "token_address",
            "decimals",
            "price_usd",
            "address AS treasury_address",
            "IF(is_incoming, 'in', 'out') AS side",
            f"coalesce({counterparty_account}, {default_account}) AS account_code",
            f"IF(is_incoming, amount_raw, {negate('amount_raw')}) AS change",
            "IF(is_incoming, amount_usd, 0 - amount_usd) AS value_usd",
        )
    )


def mark_to_market(postings: DataFrame) -> DataFrame:
    """Add each holding's running balance, book value and market value at the posting's price."""
    return with_running_aggregates(
        materialize(postings),
        HOLDING_KEY,
        ["block_time"],
        truncate_to_hour("block_time"),
        held=running_wide_sum(widen("change")),
        book_usd=running_sum("value_usd"),
    ).withColumns(
        column_map(
            holding=to_token_units(wide_to_double("held"), "decimals"),
            market_usd="holding * price_usd",
            revaluation_usd="market_usd - book_usd",
        )
    )


def build_revaluation_postings(ledger: DataFrame) -> DataFrame:
    """Build a posting for each revaluation change, so a holding's postings sum to market value."""
    revaluations = last_per_key(
        ledger.select(*REVALUATIONS.key, "revaluation_usd"),
        REVALUATIONS.key,
        ["revaluation_usd"],
    )
    return (
        with_running_aggregates(
            revaluations,
            HOLDING_KEY,
            ["block_time"],
            truncate_to_hour("block_time"),
            before=previous_non_null("revaluation_usd"),
        )
        .withColumns(
            column_map(
                value_usd="revaluation_usd - coalesce(before, 0)",
                account_code=literal(REVALUATION_ACCOUNT),
            )
        )
        .filter("value_usd != 0")
    )


def treasury_ledger(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build each treasury's ledger of postings, holdings and revaluation gains or losses.

    Each revaluation change is also written to the revaluations table as a separate posting.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(TREASURY_LEDGER)
    registry = load_registry(inputs)
    postings = build_transfer_postings(
        load_transfers(inputs, filter_by_category(registry, "treasury")), registry
    )
    ledger = run.replace(TREASURY_LEDGER, mark_to_market(postings))
    run.stored(REVALUATIONS).replace(build_revaluation_postings(ledger))
    return ledger
