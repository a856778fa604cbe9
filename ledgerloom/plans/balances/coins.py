"""Wallet balances on chains that use the unspent transaction output (UTXO) model."""

from pyspark.sql import DataFrame

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.amounts import (
    narrow,
    negate,
    wide_subtract,
    wide_sum,
    wide_total,
)
from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.functions.times import day_of
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

WALLET_KEY = ("blockchain", "wallet_address")

SIGNED_RECORDS = Table(
    "utxo_signed_records",
    """blockchain string, tx_hash string, side string, record_index int, block_time timestamp_ntz,
    wallet_address string, amount_raw decimal(38,0)""",
    key=(*TX_KEY, "side", "record_index"),
    partition_by=BY_MONTH,
)
COIN_BALANCES = Table(
    "utxo_wallet_balances",
    """blockchain string, wallet_address string, block_date date, received_raw decimal(38,0),
    spent_raw decimal(38,0), balance_raw decimal(38,0)""",
    key=(*WALLET_KEY, "block_date"),
)


def to_signed_records(records: DataFrame) -> DataFrame:
    """Convert values to signed amounts: positive for outputs, negative for inputs.

    Duplicates and records without a wallet address are dropped.
    """
    return (
        records.filter("wallet_address IS NOT NULL")
        .selectExpr(
            *SIGNED_RECORDS.key,
            "block_time",
            "wallet_address",
            f"IF(side = 'input', {negate('value_raw')}, value_raw) AS amount_raw",
        )
        .distinct()
    )


def aggregate_daily_coin_flows(signed_records: DataFrame) -> DataFrame:
    """Compute each wallet's daily received and spent totals and its closing balance."""
    return (
        signed_records.selectExpr(
            *WALLET_KEY,
            f"{day_of('block_time')} AS block_date",
            "IF(side = 'output', amount_raw, NULL) AS received",
            f"IF(side = 'input', {negate('amount_raw')}, NULL) AS spent",
        )
        .groupBy(*COIN_BALANCES.key)
        .agg(*aliased_columns(received=wide_sum("received"), spent=wide_sum("spent")))
        .withColumns(column_map(change=wide_subtract("received", "spent")))
        .withColumns(
            column_map(balance=wide_total("change", over(WALLET_KEY, ["block_date"])))
        )
        .withColumns(
            column_map(
                received_raw=narrow("received"),
                spent_raw=narrow("spent"),
                balance_raw=narrow("balance"),
            )
        )
    )


def upsert_coin_records(run: Run, records: DataFrame) -> DataFrame:
    """Upsert a batch of transaction inputs and outputs, and report daily balances.

    ``records`` has ``blockchain``, ``tx_hash``, ``side`` ('input' or 'output'), ``record_index``,
    ``block_time``, ``wallet_address`` and ``value_raw``. Records may be delivered more than once.
    """
    signed_records = run.merge(SIGNED_RECORDS, to_signed_records(records))
    return run.report(COIN_BALANCES, aggregate_daily_coin_flows(signed_records))
