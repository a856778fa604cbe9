"""Test jobs that extract trades from call trees, using examples and reconciliation with events."""

from collections import defaultdict

import pytest

from ledgerloom.chains import NATIVE_PLACEHOLDER, ZERO_ADDRESS
from ledgerloom.crosscheck import build_crosscheck_sql
from ledgerloom.plans.nft import curve_pools, nft_pool_curve_trades
from ledgerloom.plans.routing import (
    aggregator_swaps,
    aggregator_trades,
    limit_order_matching,
)
from ledgerloom.plans.routing.aggregators import SWAP_METHODS
from ledgerloom.plans.routing.call_transfers import (
    TRANSFER_FROM_SELECTOR,
    TRANSFER_SELECTOR,
)
from ledgerloom.plans.routing.order_books import FILL_SELECTOR
from tests.support.compare import collect_rows, run_sql, collect_sorted_tuples
from tests.support.records import (
    UNITS_PER_COIN,
    address,
    call_data,
    event,
    known_address_row,
    listing,
    quote,
    token_event,
    trace,
)

USER, FRIEND, ROUTER, INNER_ROUTER, POOL, BOOK, PLATFORM, ARTIST = map(
    address, range(1, 9)
)
STABLE, THIN, COLLECTION = map(address, range(0xB0, 0xB3))
SELECTORS = {method.name: method.selector for method in SWAP_METHODS}
REGISTRY = [
    known_address_row(1, ROUTER, "dex_router"),
    known_address_row(2, INNER_ROUTER, "dex_router"),
    known_address_row(3, PLATFORM, "fee_wallet"),
]


def call_tree(tx_hash: str, *calls: tuple, **overrides) -> list[dict]:
    """Build trace rows from ``(path, caller, callee, call data, value)`` tuples."""
    return [
        trace(
            index,
            path,
            caller,
            callee,
            call_data=data,
            value_raw=value,
            tx_hash=tx_hash,
            **overrides,
        )
        for index, (path, caller, callee, data, value) in enumerate(calls)
    ]


def transfer_from_call(path: list[int], token: str, amount: int) -> tuple:
    return path, ROUTER, token, call_data(TRANSFER_FROM_SELECTOR, USER, POOL, amount), 0


def transfer_call(path: list[int], token: str, receiver: str, amount: int) -> tuple:
    return path, POOL, token, call_data(TRANSFER_SELECTOR, receiver, amount), 0


def test_aggregator_swaps(spark, sources):
    exact_in_data = call_data(SELECTORS["swapExactIn"], THIN, STABLE, 40, FRIEND)
    packed_call = ([], USER, ROUTER, call_data(SELECTORS["swapPacked"], 40, POOL), 0)
    traces = [
        *call_tree(
            "nested",
            packed_call,
            ([0], ROUTER, INNER_ROUTER, exact_in_data, 0),
            transfer_from_call([0, 0], THIN, 40),
            transfer_call([0, 1], STABLE, USER, 9),
        ),
        *call_tree(
            "refunded",
            (
                [],
                USER,
                ROUTER,
                call_data(SELECTORS["swapNative"], THIN, 1),
                3 * UNITS_PER_COIN,
            ),
            transfer_call([0], THIN, USER, 5),
            ([1], ROUTER, USER, b"", UNITS_PER_COIN),
        ),
        *call_tree(
            "siblings",
            ([0], USER, ROUTER, exact_in_data, 0),
            transfer_from_call([0, 0], THIN, 40),
            transfer_call([0, 1], STABLE, FRIEND, 8),
            ([1], USER, ROUTER, exact_in_data[:40], 0),
            transfer_call([2], STABLE, USER, 777),
        ),
        *call_tree(
            "loop",
            packed_call,
            transfer_from_call([0], STABLE, 40),
            transfer_call([1], STABLE, USER, 41),
        ),
        *call_tree(
            "failed", packed_call, transfer_from_call([0], THIN, 40), success=False
        ),
        *call_tree(
            "other method",
            ([], USER, ROUTER, b"\x01\x02\x03\x04", 0),
            transfer_from_call([0], THIN, 40),
        ),
    ]
    source_dir = sources(
        chain_traces=traces,
        known_addresses=REGISTRY,
        token_listings=[listing(1, THIN), listing(2, STABLE, list_source="trusted")],
        minute_prices=[quote(1000.0, THIN), quote(1.0, STABLE), quote(50.0)],
    )
    token_columns = (
        f"token_{side}_{suffix}"
        for side in ("sold", "bought")
        for suffix in ("address", "amount")
    )
    swaps_df = aggregator_swaps(spark, source_dir)
    users = collect_sorted_tuples(
        swaps_df.filter("tx_hash = 'siblings'"), "trace_index", "users", "funded_users"
    )
    assert users == [(0, [USER, FRIEND], [USER, FRIEND]), (3, [USER], [])]
    assert collect_sorted_tuples(
        swaps_df, "tx_hash", *token_columns, "is_reconciled", "amount_usd"
    ) == [
        ("loop", STABLE, 40, STABLE, 41, True, 41),
        ("nested", THIN, 40, STABLE, 9, True, 9),
        ("refunded", ZERO_ADDRESS, 2, THIN, 5, False, 100),
        ("siblings", THIN, None, None, None, False, None),
        ("siblings", THIN, 40, STABLE, 8, True, 8),
    ]


def test_aggregator_trades_unions_swaps_and_auction_trades(spark, sources):
    order = {"orderUid": "0x1", "owner": FRIEND, "sellToken": STABLE, "sellAmount": 98}
    order |= {"buyToken": NATIVE_PLACEHOLDER, "buyAmount": 2 * UNITS_PER_COIN}
    packed_call = ([], USER, ROUTER, call_data(SELECTORS["swapPacked"], 40, POOL), 0)
    source_dir = sources(
        chain_traces=call_tree(
            "0xa1",
            packed_call,
            transfer_from_call([0], THIN, 40),
            transfer_call([1], STABLE, USER, 9),
        ),
        decoded_events=[event(0, "AuctionTrade", order)] * 2,
        known_addresses=REGISTRY,
        token_listings=[listing(1, THIN), listing(2, STABLE)],
        minute_prices=[quote(1.0, STABLE), quote(50.0)],
    )
    columns = (
        "order_kind taker token_pair token_sold_amount token_bought_amount amount_usd"
    )
    assert collect_sorted_tuples(
        aggregator_trades(spark, source_dir), *columns.split()
    ) == [
        ("auction", FRIEND, "ALD-T2", 98, 2, 100),
        ("swap", USER, "T1-T2", 40, 9, 9),
    ]


def test_limit_order_fills(spark, sources):
    def make_fill_call(
        path: list[int], caller: str, offer_id: int, amount: int
    ) -> tuple:
        return path, caller, BOOK, call_data(FILL_SELECTOR, offer_id, amount), 0

    def make_fill_event(index: int, offer_id: int, amount: int) -> dict:
        params = {"offerId": offer_id, "sellAmount": amount, "buyAmount": 1}
        return event(index, "OfferTaken", params, contract_address=BOOK)

    offer = {
        "offerId": 7,
        "maker": ARTIST,
        "sellToken": THIN,
        "sellAmount": 100,
        "buyAmount": 4,
    }
    source_dir = sources(
        known_addresses=REGISTRY,
        chain_traces=call_tree(
            "0xa1",
            ([0], USER, ROUTER, b"", 0),
            make_fill_call([0, 0], ROUTER, 7, 25),
            make_fill_call([0, 1], ROUTER, 7, 90),
            make_fill_call([1], FRIEND, 8, 5),
            make_fill_call([2], FRIEND, 2**200, 6),
        ),
        decoded_events=[
            event(0, "OfferMade", offer, contract_address=BOOK, tx_hash="0xa0"),
            *[
                make_fill_event(11, 7, 25),
                make_fill_event(12, 7, 75),
                make_fill_event(13, 2**200, 6),
                make_fill_event(14, 9, 3),
            ]
            * 2,
        ],
    )
    columns = """trace_index evt_index match_status offer_id maker taker amounts_agree
        fill_proportion"""
    assert collect_sorted_tuples(
        limit_order_matching(spark, source_dir), *columns.split()
    ) == [
        (None, 14, "event_only", "9", None, None, None, None),
        (1, 11, "matched", "7", ARTIST, USER, True, 0.25),
        (2, 12, "matched", "7", ARTIST, USER, False, 0.75),
        (3, None, "call_only", "8", None, FRIEND, None, None),
        (4, 13, "matched", str(2**200), None, FRIEND, True, None),
    ]


def test_curve_pool_sales(spark, sources):
    def make_nft_transfer_call(
        path: list[int], seller: str, buyer: str, token_id: int
    ) -> tuple:
        data = call_data(curve_pools.MOVE_ITEM_SELECTOR, seller, buyer, token_id)
        return path, POOL, COLLECTION, data, 0

    nft_transfers = [
        (POOL, USER, 1),
        (POOL, USER, 2**255),
        (USER, POOL, 3),
        (POOL, USER, 4),
        (USER, FRIEND, 5),
    ]
    source_dir = sources(
        known_addresses=REGISTRY,
        chain_traces=call_tree(
            "0xa1",
            ([0], ROUTER, POOL, call_data(curve_pools.BUY_SELECTOR, USER), 1001),
            ([0, 0], POOL, PLATFORM, b"", 10),
            ([0, 1], POOL, ARTIST, b"", 50),
            ([0, 1, 0], ARTIST, FRIEND, b"", 50),
            ([0, 2], POOL, ROUTER, b"", 200),
            make_nft_transfer_call([0, 3], *nft_transfers[0]),
            make_nft_transfer_call([0, 4], *nft_transfers[1]),
            ([1], ROUTER, POOL, call_data(curve_pools.SELL_SELECTOR, USER), 0),
            ([1, 0], POOL, PLATFORM, b"", 3),
            ([1, 1], POOL, USER, b"", 297),
            make_nft_transfer_call([1, 2], *nft_transfers[2]),
            ([2], ROUTER, POOL, call_data(curve_pools.BUY_SELECTOR, USER), 70),
            make_nft_transfer_call([2, 0], *nft_transfers[3]),
        ),
        token_events=[
            token_event(
                index,
                COLLECTION,
                seller,
                buyer,
                token_standard="erc721",
                token_id=str(token_id),
            )
            for index, (seller, buyer, token_id) in [*enumerate(nft_transfers)] * 2
        ],
    )
    columns = "evt_index token_id trade_category buyer price_raw platform_fee_raw royalty_fee_raw"
    assert collect_sorted_tuples(
        nft_pool_curve_trades(spark, source_dir), *columns.split()
    ) == [
        (0, "1", "Buy", USER, 400, 5, 25),
        (1, str(2**255), "Buy", USER, 400, 5, 25),
        (2, "3", "Sell", POOL, 300, 3, 0),
        (3, "4", "Buy", USER, 70, 0, 0),
    ]


class TestOnSampleTables:
    @pytest.fixture
    def sample(self, data_dir):
        return data_dir / "sf0.01"

    def test_swap_amounts_match_token_transfer_events(self, spark, sample):
        transfer_amounts = defaultdict(list)
        sql = f"{build_crosscheck_sql('distinct_token_events')} WHERE event_name = 'Transfer'"
        for row in run_sql(sql, sample):
            for side, wallet in (
                ("sold", row["from_address"]),
                ("bought", row["to_address"]),
            ):
                transfer_amounts[
                    row["tx_hash"], side, wallet, row["contract_address"]
                ].append(row["amount"])

        comparison_count = 0
        for swap in collect_rows(aggregator_swaps(spark, sample)):
            for side, wallet in (("sold", swap["taker"]), ("bought", swap["receiver"])):
                token = swap[f"token_{side}_address"]
                amounts = transfer_amounts[swap["tx_hash"], side, wallet, token]
                if token != ZERO_ADDRESS and None not in amounts:
                    assert swap[f"token_{side}_amount_raw"] == sum(map(int, amounts))
                    comparison_count += 1
        assert comparison_count > 500

    def test_every_fill_event_matches_a_call(self, spark, sample):
        events = run_sql(
            f"{build_crosscheck_sql('valid_events')} WHERE event_name = 'OfferTaken'",
            sample,
        )
        fills_df = limit_order_matching(spark, sample).filter("evt_index IS NOT NULL")
        match_results = collect_sorted_tuples(fills_df, "match_status", "amounts_agree")
        assert match_results == [("matched", True)] * len(events)

    def test_curve_pool_platform_fee_rate_is_equal_for_buys_and_sells(
        self, spark, sample
    ):
        sales_df = nft_pool_curve_trades(spark, sample)
        fee_rates = collect_sorted_tuples(
            sales_df, "trade_category", "round(double(platform_fee_raw) / price_raw, 6)"
        )
        assert set(fee_rates) == {("Buy", 0.005), ("Sell", 0.005)}
