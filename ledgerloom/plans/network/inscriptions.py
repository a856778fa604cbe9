"""Inscriptions: tokens that exist only as JSON in transaction calldata."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.amounts import parse_raw_amount
from ledgerloom.functions.expressions import column_map
from ledgerloom.functions.json_text import parse_json_object, extract_json_value
from ledgerloom.operators.reshape import computed_once
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

INSCRIPTIONS = Table(
    "inscriptions",
    """blockchain string, tx_hash string, block_time timestamp_ntz, from_address string,
    full_inscription string, inscription_standard string, operation string, symbol string,
    amount decimal(38,0), max_supply decimal(38,0), mint_limit decimal(38,0)""",
    key=TX_KEY,
    partition_by=BY_MONTH,
)

# A data URL header with no media type, followed by the start of a JSON object.
PREFIX = b'data:,{"'

# Quantities may be JSON strings or numbers; the other fields must be strings.
_JSON_FIELDS = {
    **dict.fromkeys(("p", "op", "tick"), "variant"),
    **dict.fromkeys(("amt", "max", "lim"), "string"),
}


def _parse_quantity(field: str, operation: str) -> str:
    field_expr = f"body.{field}"
    # The JSON parser normalizes the number -0 to 0, so check the raw inscription for the sign.
    is_negative_zero = (
        rf"""{field_expr} = '0' AND full_inscription RLIKE r'"{field}"\s*:\s*-0'"""
    )
    is_negative = f"startswith({field_expr}, '-') OR {is_negative_zero}"
    return f"IF(operation = '{operation}' AND NOT ({is_negative}), {parse_raw_amount(field_expr)}, NULL)"


def parse_inscriptions(transactions: DataFrame) -> DataFrame:
    """Parse inscriptions, keeping rows with malformed JSON. Unparseable fields are null."""
    json_text = (
        f"make_valid_utf8(string(substring(call_data, {PREFIX.index(b'{') + 1})))"
    )
    return (
        transactions.filter(
            f"success AND substring(call_data, 1, {len(PREFIX)}) = X'{PREFIX.hex()}'"
        )
        .withColumns(column_map(full_inscription=json_text))
        .transform(
            computed_once, body=parse_json_object("full_inscription", _JSON_FIELDS)
        )
        .withColumns(
            column_map(
                inscription_standard=extract_json_value("body.p"),
                operation=extract_json_value("body.op"),
                symbol=extract_json_value("body.tick"),
                amount=_parse_quantity("amt", "mint"),
                max_supply=_parse_quantity("max", "deploy"),
                mint_limit=_parse_quantity("lim", "deploy"),
            )
        )
    )


def inscription_mints(inscriptions_df: DataFrame) -> DataFrame:
    return inscriptions_df.filter("operation = 'mint'").drop("max_supply", "mint_limit")


def inscription_deploys(inscriptions_df: DataFrame) -> DataFrame:
    return inscriptions_df.filter("operation = 'deploy'").drop("amount")


def inscriptions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Extract token operations embedded as JSON in calldata.

    No contract executes them, so they emit no events. Mints and deploys are also registered as
    temporary views.
    """
    run = Run(spark, source_dir, **options)
    transactions = run.recent_days(INSCRIPTIONS)["chain_transactions"]
    inscriptions_df = run.merge(INSCRIPTIONS, parse_inscriptions(transactions))
    inscription_mints(inscriptions_df).createOrReplaceTempView("inscription_mints")
    inscription_deploys(inscriptions_df).createOrReplaceTempView("inscription_deploys")
    return inscriptions_df
