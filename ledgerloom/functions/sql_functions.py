"""SQL UDFs that expose shared job logic to SQL users."""

from pyspark.sql import SparkSession

from ledgerloom.chains import NATIVE_COINS
from ledgerloom.functions.amounts import to_token_units, parse_raw_amount
from ledgerloom.functions.expressions import translate
from ledgerloom.functions.payloads import calldata_gas, selector


def explorer_url(blockchain: str, identifier: str, page: str = "address") -> str:
    return f"concat('https://', {blockchain}, '.example/{page}/', {identifier})"


def html_link(url: str, label: str) -> str:
    """Build an HTML link for dashboards. Both inputs are escaped, as token names are untrusted."""
    for character, entity in {
        "&": "&amp;",
        "<": "&lt;",
        ">": "&gt;",
        '"': "&quot;",
    }.items():
        url, label = (
            f"replace({text}, '{character}', '{entity}')" for text in (url, label)
        )
    return f"""concat('<a href="', {url}, '">', {label}, '</a>')"""


# Maps each function name to its (parameters, body).
SQL_FUNCTIONS = {
    "explorer_url": ("chain string, address string", explorer_url("chain", "address")),
    "explorer_tx_url": (
        "chain string, tx_hash string",
        explorer_url("chain", "tx_hash", "tx"),
    ),
    "html_link": ("url string, label string", html_link("url", "label")),
    "native_symbol": (
        "chain string",
        translate(
            "chain", {chain: coin.symbol for chain, coin in NATIVE_COINS.items()}
        ),
    ),
    "raw_amount": ("text string", parse_raw_amount("text")),
    "token_units": (
        "amount decimal(38,0), decimals int",
        to_token_units("amount", "decimals"),
    ),
    "method_selector": ("call_data binary", selector("call_data")),
    "calldata_gas": ("call_data binary", calldata_gas("call_data")),
}


def register_sql_function(spark: SparkSession, name: str) -> None:
    """Register a session-scoped SQL UDF. Spark inlines its body, so there is no call overhead."""
    parameters, body = SQL_FUNCTIONS[name]
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {body}"
    )


def register_sql_functions(spark: SparkSession) -> None:
    for name in SQL_FUNCTIONS:
        register_sql_function(spark, name)
