"""Lifecycle of NFT-backed loans, whose later events reference only the loan ID."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map
from ledgerloom.operators.scans import (
    next_non_null,
    last_non_null,
    with_running_aggregates,
)
from ledgerloom.plans.prices.valuation import load_prices, with_coin_price
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

LOAN_EVENTS = Table(
    "nft_loan_lifecycle",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, lien_id string,
    event_name string, lender string, borrower string, collection_address string, amount double,
    amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

LOAN_KEY = ("blockchain", "contract_address", "lien_id")


def enrich_loan_events(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Forward-fill each loan's parties and collection. Drop loans with no origination event."""
    loan_events = parse_valid_events(
        events, "LoanTaken", "LoanRefinanced", "LoanRepaid", "LoanSeized"
    )
    return (
        with_running_aggregates(
            materialize(loan_events),
            LOAN_KEY,
            EVENT_ORDER,
            lender=last_non_null("lender"),
            borrower=last_non_null("borrower"),
            collection_address=last_non_null("collection"),
            later_borrower=next_non_null("borrower"),
        )
        .filter("coalesce(borrower, later_borrower) IS NOT NULL")
        .transform(with_coin_price, prices)
        .withColumns(
            column_map(
                amount=to_token_units("amount_raw"), amount_usd="amount * coin_price"
            )
        )
    )


def nft_loan_lifecycle(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report every NFT-backed loan event with its lender, borrower and collection.

    Repayments and seizures reference only the loan ID, and refinancing changes the lender.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(LOAN_EVENTS)
    return run.report(
        LOAN_EVENTS, enrich_loan_events(inputs["decoded_events"], load_prices(inputs))
    )
