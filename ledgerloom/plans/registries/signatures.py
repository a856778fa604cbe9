"""Cross-chain mapping from four-byte selectors to method signatures."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.payloads import SELECTOR_BYTES, selector
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.table import Table

SIGNATURES = Table(
    "signature_registry",
    """selector string, method_signature string, function_name string, last_seen timestamp_ntz,
    blockchains array<string>, is_swap_like boolean""",
    key=("selector", "method_signature"),
)

# A function is swap-like if its name contains a swap keyword and no non-swap keyword.
SWAP_KEYWORDS = (
    """swap settle change exact batch trade sell buy fill route zap symbiosis aggregate
    multicall execute wrap transform""".split()
)
NON_SWAP_KEYWORDS = (
    """add remove mint increase decrease cancel destroy claim rescue withdraw simulate
    join exit interaction 721 1155 nft create""".split()
)


def aggregate_signatures(traces: DataFrame) -> DataFrame:
    """Return one row per selector and signature. Selectors are short hashes and can collide."""
    normalised_name = "replace(lower(function_name), '_', '')"
    return (
        traces.filter(
            f"method_signature IS NOT NULL AND length(call_data) >= {SELECTOR_BYTES}"
        )
        .groupBy(*aliased_columns(selector=selector("call_data")), "method_signature")
        .agg(
            *aliased_columns(
                last_seen="max(block_time)",
                blockchains="sort_array(collect_set(blockchain))",
            )
        )
        .withColumns(
            column_map(
                function_name="substring_index(method_signature, '(', 1)",
                is_swap_like=f"""{normalised_name} RLIKE '{"|".join(SWAP_KEYWORDS)}'
                    AND {normalised_name} NOT RLIKE '{"|".join(NON_SWAP_KEYWORDS)}'""",
            )
        )
    )


def load_signatures(inputs: Inputs) -> DataFrame:
    history = inputs.history
    return history.shared(
        SIGNATURES, lambda: aggregate_signatures(history["chain_traces"])
    )


def signature_registry(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the selector-to-signature lookup table from traces.

    Other jobs use it to label calls with a missing signature. The table is insert-only: existing
    rows are never updated.
    """
    run = Run(spark, source_dir, **options)
    return run.insert_new(
        SIGNATURES, aggregate_signatures(run.recent(SIGNATURES)["chain_traces"])
    )
