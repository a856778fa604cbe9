"""Deduplicate conflicting token lists into one metadata record per token."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, translate
from ledgerloom.operators.lookups import lookup, chain_join_keys
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import Table
from ledgerloom.storage.validation import unique_key

TOKENS = Table(
    "token_metadata",
    """blockchain string, contract_address string, token_standard string, symbol string,
    decimals int, token_name string, list_source string, is_trusted boolean""",
    key=("blockchain", "contract_address"),
)

# Higher values take precedence; other list sources default to 0.
LIST_PRIORITY = {"automated": 2, "static": 1}


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep one whole listing per token, ranked by list priority, then recency, then listing ID."""
    return last_per_key(
        listings.withColumns(
            column_map(contract_address="lower(trim(contract_address))")
        ),
        TOKENS.key,
        order=[
            translate("list_source", LIST_PRIORITY, default=0),
            "created_at",
            "listing_id",
        ],
        is_trusted="bool_or(list_source = 'trusted')",
    )


def with_token(
    rows: DataFrame, tokens: DataFrame, address: str, **columns: str
) -> DataFrame:
    """Add metadata ``columns`` for the token at ``address``, with nulls for unknown tokens."""
    return lookup(rows, tokens, chain_join_keys(address, "contract_address"), **columns)


def load_tokens(inputs: Inputs) -> DataFrame:
    return inputs.history.shared(
        TOKENS, lambda: deduplicate_listings(inputs["token_listings"])
    )


def token_metadata(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Select the canonical symbol, name and decimals for each token.

    The source lists overlap and conflict. Every job that scales or labels an amount uses this
    table to keep results consistent.
    """
    run = Run(spark, source_dir, **options)
    return run.replace(
        TOKENS, load_tokens(run.history(TOKENS)), checks=[unique_key(TOKENS)]
    )
