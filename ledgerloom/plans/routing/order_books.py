"""Order book offers and their fills."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, EVENT_ORDER, TRACE_KEY, TX_KEY
from ledgerloom.functions.amounts import (
    narrow,
    parse_raw_amount,
    wide_to_double,
    wide_subtract,
    wide_sum,
    widen,
)
from ledgerloom.functions.expressions import column_map, aliased_columns, struct_of
from ledgerloom.functions.payloads import decode_amount_argument, calls_method
from ledgerloom.functions.times import truncate_to_minute
from ledgerloom.operators.call_trees import under_outermost_call
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.pairing import join_by_row_number
from ledgerloom.operators.reshape import first_per_key
from ledgerloom.plans.network.gas import EXECUTION_FEE
from ledgerloom.plans.prices.valuation import load_prices, with_value
from ledgerloom.plans.registries.addresses import load_registry
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.plans.routing.call_transfers import filter_router_calls
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import filter_successful_calls, with_transaction
from ledgerloom.storage.table import BY_MONTH, BY_MONTH_CHAIN_PROJECT, Table

OFFER_KEY = ("blockchain", "contract_address", "offer_id")

OFFER_EVENTS = Table(
    "order_book_events",
    """blockchain string, tx_hash string, evt_index int, block_number bigint,
    block_time timestamp_ntz, project string, contract_address string, event_name string,
    offer_id string, maker string, sell_token string, sell_amount decimal(38,0),
    buy_amount decimal(38,0), offer_usd double, tx_from string, tx_cost double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
BOOK_TRADES = Table(
    "order_book_trades",
    """blockchain string, tx_hash string, evt_index int, block_number bigint,
    block_time timestamp_ntz, project string, contract_address string, offer_id string,
    maker string, taker string, token_bought_address string, token_bought_symbol string,
    token_bought_amount_raw decimal(38,0), token_sold_amount_raw decimal(38,0),
    token_bought_amount double, amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH_CHAIN_PROJECT,
)
OFFERS = Table(
    "order_book_offers",
    """blockchain string, contract_address string, offer_id string, maker string,
    created_time timestamp_ntz, sell_amount_raw decimal(38,0), fills bigint,
    sold_raw decimal(38,0), bought_raw decimal(38,0), offer_state string, offer_usd double,
    tx_cost double""",
    key=OFFER_KEY,
    partition_by=BY_MONTH,
    time_column="created_time",
    keys_move=True,
)
ORDER_FILLS = Table(
    "limit_order_matching",
    """blockchain string, tx_hash string, trace_index int, evt_index int, block_number bigint,
    block_time timestamp_ntz, match_status string, project string, contract_address string,
    offer_id string, maker string, taker string, router_address string, router_name string,
    sell_token string, offered_raw decimal(38,0), requested_raw decimal(38,0),
    sold_raw decimal(38,0), bought_raw decimal(38,0), amounts_agree boolean,
    fill_proportion double""",
    key=(*TRACE_KEY, "evt_index"),
    partition_by=BY_MONTH,
)

# Selector of the order book's fillOrder(offer id, amount) method.
FILL_SELECTOR = "0x2ed523ee"


def aggregate_offers(offer_events: DataFrame) -> DataFrame:
    """Aggregate creation, fill and cancellation events into one row per offer in a single pass."""
    offer_struct = struct_of(
        *EVENT_ORDER, "block_time", "maker", "sell_amount", "offer_usd", "tx_cost"
    )
    is_fill = "event_name = 'OfferTaken'"
    return (
        offer_events.groupBy(*OFFER_KEY)
        .agg(
            *aliased_columns(
                made=f"min({offer_struct}) FILTER (WHERE event_name = 'OfferMade')",
                fills=f"count_if({is_fill})",
                sold=wide_sum(f"IF({is_fill}, sell_amount, NULL)"),
                bought=wide_sum(f"IF({is_fill}, buy_amount, NULL)"),
                is_cancelled="bool_or(event_name = 'OfferCancelled')",
            )
        )
        .filter("made IS NOT NULL")
        .selectExpr("*", "made.*", f"{widen('made.sell_amount')} AS offered")
        .withColumns(column_map(left_over=wide_subtract("offered", "sold")))
        .withColumns(
            column_map(
                created_time="block_time",
                sell_amount_raw="sell_amount",
                sold_raw=narrow("sold"),
                bought_raw=narrow("bought"),
                offer_state=f"""CASE WHEN is_cancelled THEN 'cancelled'
                    WHEN {wide_to_double("left_over")} <= 0 THEN 'filled' ELSE 'open' END""",
            )
        )
    )


def enrich_offer_events(
    events: DataFrame, transactions: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich offer events with the transaction sender, fee and offer's USD value at creation."""
    return (
        parse_valid_events(events, "OfferMade", "OfferTaken", "OfferCancelled")
        .transform(with_value, tokens, prices, "sell_token", "sell_amount")
        .withColumnRenamed("amount_usd", "offer_usd")
        .transform(
            with_transaction,
            transactions,
            "left",
            tx_from="from_address",
            tx_cost=EXECUTION_FEE,
        )
    )


def price_fills(
    offer_events: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Price fills as taker purchases of the maker's token. No event identifies the other token."""
    offers = first_per_key(
        offer_events.filter("event_name = 'OfferMade'"), OFFER_KEY, EVENT_ORDER
    )
    return (
        offer_events.filter("event_name = 'OfferTaken' AND tx_from IS NOT NULL")
        .drop("maker")
        .transform(
            lookup, offers, OFFER_KEY, maker="maker", token_bought_address="sell_token"
        )
        .transform(with_value, tokens, prices, "token_bought_address", "sell_amount")
        .withColumnsRenamed(
            {
                "tx_from": "taker",
                "symbol": "token_bought_symbol",
                "amount": "token_bought_amount",
                "sell_amount": "token_bought_amount_raw",
                "buy_amount": "token_sold_amount_raw",
            }
        )
    )


def extract_fill_calls(traces: DataFrame, registry: DataFrame) -> DataFrame:
    """Extract successful fill calls. For routed calls, the taker is the router's caller."""
    fills = filter_successful_calls(traces).filter(
        calls_method("call_data", FILL_SELECTOR)
    )
    routed_fills = under_outermost_call(
        fills.select(*TRACE_KEY, "trace_address"),
        filter_router_calls(traces, registry),
        router="struct(from_address AS caller, to_address AS address, project AS name)",
    )
    return lookup(fills, routed_fills, TRACE_KEY, router="router").select(
        *TRACE_KEY,
        "block_number",
        "block_time",
        *aliased_columns(
            contract_address="to_address",
            offer_id=f"string({decode_amount_argument('call_data', 0)})",
            requested_raw=decode_amount_argument("call_data", 1),
            taker="coalesce(router.caller, from_address)",
            router_address="router.address",
            router_name="router.name",
        ),
    )


def match_fills(
    calls: DataFrame, events: DataFrame, creation_events: DataFrame
) -> DataFrame:
    """Join each offer's n-th fill call in a transaction to its n-th fill event.

    The call provides the taker and the event provides the amounts. Unmatched rows on either side
    are kept. IDs over 38 digits can't be decoded from a call, so those fills match by position only.
    """
    common_columns = ("block_number", "block_time", "offer_id")
    short_id = column_map(
        short_id=f"coalesce(string({parse_raw_amount('offer_id')}), '')"
    )
    fill_events = parse_valid_events(events, "OfferTaken").selectExpr(
        *EVENT_HEADER,
        "project",
        "contract_address",
        "offer_id",
        "sell_amount AS sold_raw",
        "buy_amount AS bought_raw",
    )
    fills = join_by_row_number(
        calls.withColumns(short_id).withColumnsRenamed(
            {name: f"call_{name}" for name in common_columns}
        ),
        fill_events.withColumns(short_id),
        [*TX_KEY, "contract_address", "short_id"],
        "trace_index",
        "evt_index",
        "full",
    ).withColumns(
        column_map(
            **{name: f"coalesce({name}, call_{name})" for name in common_columns}
        )
    )
    offers = first_per_key(creation_events, OFFER_KEY, EVENT_ORDER)
    return lookup(
        fills,
        offers,
        OFFER_KEY,
        maker="maker",
        sell_token="sell_token",
        offered_raw="sell_amount",
    ).withColumns(
        column_map(
            match_status="""CASE WHEN trace_index IS NULL THEN 'event_only'
                WHEN evt_index IS NULL THEN 'call_only' ELSE 'matched' END""",
            amounts_agree="requested_raw = sold_raw",
            fill_proportion="try_divide(double(coalesce(sold_raw, requested_raw)), offered_raw)",
        )
    )


def _refresh_and_load_active_offer_events(inputs: Inputs) -> DataFrame:
    """Refresh the events table if due, then load all events for offers active in the window."""
    run = inputs.run
    if run.is_due(OFFER_EVENTS):
        recent = run.recent_days(OFFER_EVENTS)
        enriched_events = enrich_offer_events(
            recent["decoded_events"],
            recent["chain_transactions"],
            load_tokens(recent),
            load_prices(recent),
        )
        run.merge(OFFER_EVENTS, enriched_events)
    return inputs.touched(run.read(OFFER_EVENTS), OFFER_KEY)


def order_book_offers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert each offer's state, filled amounts and creation cost.

    Events are parsed and priced once, then persisted. An incremental run re-aggregates only the
    offers with new events.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        OFFERS,
        aggregate_offers(
            _refresh_and_load_active_offer_events(run.recent_days(OFFERS))
        ),
    )


def order_book_trades(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert one trade per offer fill, valued using the token the taker bought.

    An incremental run reprocesses all fills of offers with new events, so a late-arriving offer
    backfills the missing fields of its fills.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(BOOK_TRADES).unless_lists_changed()
    events = _refresh_and_load_active_offer_events(inputs)
    if inputs.since:
        first_fill = events.filter("event_name = 'OfferTaken'").selectExpr(
            truncate_to_minute("min(block_time)")
        )
        inputs = Inputs(run, BOOK_TRADES, since=first_fill.first()[0] or inputs.since)
    return run.merge(
        BOOK_TRADES, price_fills(events, load_tokens(inputs), load_prices(inputs))
    )


def limit_order_matching(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build one record per offer fill by matching its call to its event.

    ``match_status`` indicates whether both were found. The maker and token come from the offer.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(ORDER_FILLS)
    fills = match_fills(
        extract_fill_calls(inputs["chain_traces"], load_registry(inputs)),
        inputs["decoded_events"],
        parse_valid_events(inputs.history["decoded_events"], "OfferMade"),
    )
    # Remove stale rows: matching a late-arriving event to a stored call changes the row's key.
    return run.merge(ORDER_FILLS, fills, retire=inputs.in_window())
