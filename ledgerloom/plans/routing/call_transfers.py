"""Extract transfers from call traces, which unlike events have a position in the call tree."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TRACE_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.payloads import (
    decode_address_argument,
    decode_amount_argument,
    calls_method,
)
from ledgerloom.operators.call_trees import under_deepest_call
from ledgerloom.plans.prices.valuation import NATIVE_TOKEN
from ledgerloom.plans.registries.addresses import (
    load_registry,
    filter_by_category,
    with_known,
)
from ledgerloom.run import Run
from ledgerloom.sources.records import filter_successful_calls
from ledgerloom.storage.table import BY_MONTH, Table

ROUTED_TRANSFERS = Table(
    "aggregator_call_transfers",
    """blockchain string, tx_hash string, trace_index int, router_address string,
    router_trace_index int, token_address string, transfer_from string, transfer_to string,
    amount_raw decimal(38,0)""",
    extra="block_time timestamp_ntz",
    key=TRACE_KEY,
    partition_by=BY_MONTH,
)

# Selectors for the ERC-20 methods transfer(to, amount) and transferFrom(from, to, amount).
TRANSFER_SELECTOR = "0xa9059cbb"
TRANSFER_FROM_SELECTOR = "0x23b872dd"


def filter_router_calls(traces: DataFrame, registry: DataFrame) -> DataFrame:
    """Return successful calls to known routers, with the router's owner as ``project``."""
    routers = filter_by_category(registry, "dex_router")
    return with_known(
        filter_successful_calls(traces),
        routers,
        "to_address",
        "inner",
        project="owner_name",
    )


def extract_call_transfers(traces: DataFrame) -> DataFrame:
    """Extract ERC-20 transfers, plus native coin transfers from all other successful calls."""

    def build_case_expr(
        transfer_expr: str, transfer_from_expr: str, native_expr: str
    ) -> str:
        return f"CASE WHEN is_push THEN {transfer_expr} WHEN is_pull THEN {transfer_from_expr} ELSE {native_expr} END"

    first_arg, second_arg = (
        decode_address_argument("call_data", position) for position in (0, 1)
    )
    return (
        filter_successful_calls(traces)
        .withColumns(
            column_map(
                is_push=calls_method("call_data", TRANSFER_SELECTOR, words=2),
                is_pull=calls_method("call_data", TRANSFER_FROM_SELECTOR, words=3),
            )
        )
        .filter("is_push OR is_pull OR value_raw > 0")
        .select(
            *TRACE_KEY,
            "block_time",
            "trace_address",
            *aliased_columns(
                token_address=build_case_expr("to_address", "to_address", NATIVE_TOKEN),
                transfer_from=build_case_expr(
                    "from_address", first_arg, "from_address"
                ),
                transfer_to=build_case_expr(first_arg, second_arg, "to_address"),
                amount_raw=build_case_expr(
                    decode_amount_argument("call_data", 1),
                    decode_amount_argument("call_data", 2),
                    "value_raw",
                ),
            ),
        )
    )


def aggregator_call_transfers(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Attribute each transfer to the router call that triggered it.

    Router calls can be nested, so each transfer is assigned to its nearest ancestor router call.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(ROUTED_TRANSFERS)
    traces = inputs["chain_traces"]
    routed_transfers = under_deepest_call(
        extract_call_transfers(traces),
        filter_router_calls(traces, load_registry(inputs)),
        router_address="to_address",
        router_trace_index="trace_index",
    )
    return run.merge(ROUTED_TRANSFERS, routed_transfers)
