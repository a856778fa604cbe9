"""User-level aggregator swaps, each of which may span multiple routers and pools."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TRACE_KEY, TX_KEY
from ledgerloom.functions.amounts import (
    RAW_AMOUNT_TYPE,
    narrow,
    to_token_units,
    wide_sum,
)
from ledgerloom.functions.expressions import column_map, literal, aliased_columns
from ledgerloom.functions.payloads import (
    decode_address_argument,
    decode_amount_argument,
    calls_method,
    selector,
)
from ledgerloom.operators.call_trees import outermost_calls, under_outermost_call
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.prices.valuation import (
    NATIVE_TOKEN,
    load_prices,
    resolve_placeholder,
    with_price,
    with_units,
)
from ledgerloom.plans.registries.addresses import load_registry
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.plans.routing.call_transfers import (
    filter_router_calls,
    extract_call_transfers,
)
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

AGGREGATOR_SWAPS = Table(
    "aggregator_swaps",
    """blockchain string, tx_hash string, trace_index int, block_number bigint,
    block_time timestamp_ntz, project string, router_address string, selector string,
    method_name string, tx_from string, taker string, receiver string, token_sold_address string,
    token_sold_symbol string, token_sold_amount_raw decimal(38,0), token_sold_amount double,
    token_bought_address string, token_bought_symbol string, token_bought_amount_raw decimal(38,0),
    token_bought_amount double, declared_amount_raw decimal(38,0), transfers bigint,
    is_reconciled boolean, amount_usd double, users array<string>, funded_users array<string>""",
    key=TRACE_KEY,
    partition_by=BY_MONTH,
)


class SwapMethod(NamedTuple):
    """A router method and the SQL expressions that extract its swap parameters from a trace."""

    selector: str
    name: str
    sold_token: str = "NULL"
    bought_token: str = "NULL"
    sold_amount: str = "NULL"
    receiver: str = "NULL"


SWAP_METHODS = (
    SwapMethod(
        "0x4665fea7",
        "swapExactIn",
        sold_token=decode_address_argument("call_data", 0),
        bought_token=decode_address_argument("call_data", 1),
        sold_amount=decode_amount_argument("call_data", 2),
        receiver=decode_address_argument("call_data", 3),
    ),
    SwapMethod(
        "0x58988cf2",
        "swapNative",
        sold_token=NATIVE_TOKEN,
        bought_token=decode_address_argument("call_data", 0),
        sold_amount="value_raw",
    ),
    SwapMethod(
        "0x9b2238ae", "swapPacked", sold_amount=decode_amount_argument("call_data", 0)
    ),
)

_SWAP_KEY = (*TX_KEY, "swap_index")

# Multiplier (1, 0 or -1) applied to a transfer's amount in each of a swap's flow totals.
_FLOW_WEIGHTS = {
    "sent": "int(transfer_from <=> taker)",
    "received": "int(transfer_to <=> receiver)",
    "net_sent": "int(transfer_from <=> taker) - int(transfer_to <=> taker)",
    "net_received": "int(transfer_to <=> receiver) - int(transfer_from <=> receiver)",
}


def decode_swap_calls(calls: DataFrame, methods: Sequence[SwapMethod]) -> DataFrame:
    """Filter to calls of ``methods`` and decode their parameters into the ``declared`` struct."""
    when_clauses = (
        f"""WHEN {calls_method("call_data", method.selector)} THEN struct(
            {literal(method.name)} AS method_name,
            string({resolve_placeholder(method.sold_token)}) AS sold_token,
            string({resolve_placeholder(method.bought_token)}) AS bought_token,
            CAST({method.sold_amount} AS {RAW_AMOUNT_TYPE}) AS sold_amount,
            coalesce({method.receiver}, from_address) AS receiver)"""
        for method in methods
    )
    return calls.select(
        *TRACE_KEY,
        "trace_address",
        "block_number",
        "block_time",
        "project",
        *aliased_columns(
            router_address="to_address",
            taker="from_address",
            selector=selector("call_data"),
            declared=f"CASE {' '.join(when_clauses)} END",
        ),
    ).filter("declared IS NOT NULL")


def aggregate_token_flows(swaps: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compute taker and receiver flow totals and the ``largest`` transfer per swap and token."""
    swap_transfers = under_outermost_call(
        transfers,
        swaps,
        swap_index="trace_index",
        taker="taker",
        receiver="declared.receiver",
    )
    return (
        swap_transfers.withColumns(
            column_map(
                **{
                    name: f"amount_raw * ({weight})"
                    for name, weight in _FLOW_WEIGHTS.items()
                }
            )
        )
        .groupBy(*_SWAP_KEY, "token_address")
        .agg(
            *aliased_columns(
                **{name: wide_sum(name) for name in _FLOW_WEIGHTS},
                transfers="count(*)",
                largest="max(amount_raw)",
                parties="array_union(collect_set(transfer_from), collect_set(transfer_to))",
                block_time="min(block_time)",
            )
        )
        .withColumns(column_map(**{name: narrow(name) for name in _FLOW_WEIGHTS}))
    )


def infer_swaps_from_flows(
    flows: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Infer each swap's ``sold`` and ``bought`` sides and the ``largest`` transfer on its route.

    Amounts are net of refunds, except in round-trip swaps that buy and sell the same token.
    Candidates for a side are ranked by price availability, then trusted status, then USD value.
    """

    def build_top_token_expr(amount_column: str) -> str:
        units = to_token_units(amount_column, "decimals")
        candidate = f"""struct(
            {units} * price_usd IS NOT NULL AS is_priced, is_trusted, {units} * price_usd AS usd,
            token_address, symbol, {amount_column} AS amount_raw, {units} AS amount)"""
        return f"max({candidate}) FILTER (WHERE {amount_column} > 0)"

    top_token_exprs = {
        name: build_top_token_expr(name) for name in (*_FLOW_WEIGHTS, "largest")
    }
    is_round_trip = "net_sent IS NULL OR net_received IS NULL"
    return (
        with_units(flows, tokens, "token_address")
        .transform(with_token, tokens, "token_address", is_trusted="is_trusted")
        .transform(with_price, prices, "token_address")
        .withColumns(
            column_map(
                is_trusted=f"(is_trusted OR token_address = {NATIVE_TOKEN}) IS TRUE"
            )
        )
        .groupBy(*_SWAP_KEY)
        .agg(
            *aliased_columns(
                **top_token_exprs,
                transfers="sum(transfers)",
                parties="flatten(collect_list(parties))",
            )
        )
        .withColumns(
            column_map(
                sold=f"IF({is_round_trip}, sent, net_sent)",
                bought=f"IF({is_round_trip}, received, net_received)",
            )
        )
    )


def reconcile_swaps(swaps: DataFrame, inferred_swaps: DataFrame) -> DataFrame:
    """Reconcile call parameters with actual transfers and value each swap by its most reliable side."""
    lookup_columns = {
        name: name for name in ("sold", "bought", "largest", "transfers", "parties")
    }
    users_expr = "sort_array(array_distinct(array_compact(array(tx_from, taker, declared.receiver))))"
    side_columns = {}
    for side in ("sold", "bought"):
        side_columns[f"token_{side}_address"] = (
            f"coalesce({side}.token_address, declared.{side}_token)"
        )
        side_columns |= {
            f"token_{side}_{field}": f"{side}.{field}"
            for field in ("symbol", "amount_raw", "amount")
        }
    return lookup(
        swaps,
        inferred_swaps,
        [*TX_KEY, ("trace_index", "swap_index")],
        **lookup_columns,
    ).withColumns(
        column_map(
            **side_columns,
            method_name="declared.method_name",
            receiver="declared.receiver",
            declared_amount_raw="declared.sold_amount",
            transfers="coalesce(transfers, 0)",
            users=users_expr,
            funded_users=f"array_intersect({users_expr}, nvl(parties, array()))",
            is_reconciled="""(sold.amount_raw = coalesce(declared.sold_amount, sold.amount_raw)
                AND sold.token_address = coalesce(declared.sold_token, sold.token_address)
                AND bought.token_address = coalesce(declared.bought_token, bought.token_address)
            ) IS TRUE""",
            amount_usd="""coalesce(
                IF(bought.is_trusted, bought.usd, NULL), IF(sold.is_trusted, sold.usd, NULL),
                bought.usd, sold.usd, largest.usd)""",
        )
    )


def _build_swaps(methods: Sequence[SwapMethod], inputs: Inputs) -> DataFrame:
    traces = inputs["chain_traces"]
    transactions = inputs["chain_transactions"]
    calls = decode_swap_calls(
        filter_router_calls(traces, load_registry(inputs)), methods
    )
    swaps = materialize(outermost_calls(calls))
    flows = aggregate_token_flows(swaps, extract_call_transfers(traces))
    inferred_swaps = infer_swaps_from_flows(
        flows, load_tokens(inputs), load_prices(inputs)
    )
    swaps_with_sender = with_transaction(
        swaps, transactions, "left", tx_from="from_address"
    )
    return reconcile_swaps(swaps_with_sender, inferred_swaps)


def load_aggregator_swaps(inputs: Inputs) -> DataFrame:
    return inputs.shared(AGGREGATOR_SWAPS, lambda: _build_swaps(SWAP_METHODS, inputs))


def aggregator_swaps(
    spark: SparkSession,
    source_dir: str,
    methods: Sequence[SwapMethod] = SWAP_METHODS,
    **options,
) -> DataFrame:
    """List each swap submitted to a router, with the amounts actually transferred.

    Only the outermost call is kept, so a swap through several routers produces one row. ``methods``
    defines how to decode each call; ``is_reconciled`` indicates whether the transfers match it.
    ``users`` holds the sender, caller and receiver; ``funded_users`` is the subset that sent or
    received a transfer.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        AGGREGATOR_SWAPS, _build_swaps(methods, run.recent(AGGREGATOR_SWAPS))
    )
