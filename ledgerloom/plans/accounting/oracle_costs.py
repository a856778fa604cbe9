"""Gas costs that oracle operators pay to update their feeds."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.plans.network.gas import EXECUTION_FEE
from ledgerloom.plans.prices.valuation import load_prices, with_coin_price
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

FEED_CALLS = Table(
    "oracle_feed_calls",
    """blockchain string, tx_hash string, block_time timestamp_ntz, operator_address string,
    success boolean, fee double, fee_usd double""",
    key=TX_KEY,
    partition_by=BY_MONTH,
)
OPERATOR_GAS = Table(
    "operator_gas_daily",
    """blockchain string, operator_address string, block_date date, fulfilled_txs bigint,
    fulfilled_fee double, fulfilled_fee_usd double, reverted_txs bigint, reverted_fee double,
    reverted_fee_usd double""",
    key=("blockchain", "operator_address", "block_date"),
    partition_by=BY_MONTH,
    time_column="block_date",
)

_OUTCOMES = {"fulfilled": "success", "reverted": "NOT success"}


def extract_feed_calls(
    transactions: DataFrame, events: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the transactions to a feed that reverted or updated its answer, with their fees."""
    answers = events.filter("event_name = 'AnswerUpdated'").select(
        *TX_KEY, "contract_address"
    )
    answer_join_keys = [*TX_KEY, ("to_address", "contract_address")]
    return (
        only_in(
            transactions, answers, chain_join_keys("to_address", "contract_address")
        )
        .transform(lookup, answers.distinct(), answer_join_keys, has_answer="true")
        .filter("has_answer OR NOT success")
        .transform(with_coin_price, prices)
        .withColumns(
            column_map(
                operator_address="from_address",
                fee=f"{EXECUTION_FEE} + {to_token_units('nvl(l1_fee, 0)')}",
                fee_usd="fee * coin_price",
            )
        )
    )


def compute_daily_operator_gas(calls: DataFrame) -> DataFrame:
    """Aggregate fees by day and outcome for each sender with at least one successful report.

    Operators race to report, and all but the first pay for a transaction that reverts.
    """
    agg_exprs = {}
    for outcome, condition in _OUTCOMES.items():
        count_expr = agg_exprs[f"{outcome}_txs"] = f"count_if({condition})"
        for fee_col in ("fee", "fee_usd"):
            sum_expr = f"sum({fee_col}) FILTER (WHERE {condition})"
            agg_exprs[f"{outcome}_{fee_col}"] = f"IF({count_expr} = 0, 0, {sum_expr})"
    return (
        only_in(calls, calls.filter("success"), chain_join_keys("operator_address"))
        .withColumns(column_map(block_date=day_of("block_time")))
        .groupBy(*OPERATOR_GAS.key)
        .agg(*aliased_columns(**agg_exprs))
    )


def operator_gas_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute each oracle operator's daily gas spend by outcome.

    USD totals exclude unpriced fees and are null if all fees are unpriced. Calls are persisted
    because a sender's first successful report retroactively makes its earlier reverts count as
    operator costs.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(FEED_CALLS)
    calls = extract_feed_calls(
        inputs["chain_transactions"],
        inputs.history["decoded_events"],
        load_prices(inputs),
    )
    return run.report(
        OPERATOR_GAS, compute_daily_operator_gas(run.merge(FEED_CALLS, calls))
    )
