"""Example-based tests for NFT rankings, linked trader addresses and unrealized profit."""

from datetime import datetime

import pytest

from ledgerloom.plans import nft
from ledgerloom.plans.nft.orders import ORDER_LINES
from ledgerloom.plans.nft.sector import SECTOR_TABLES
from ledgerloom.plans.nft.trades import SALES
from ledgerloom.run import Run
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    UNITS_PER_COIN,
    address,
    event,
    listing,
    token_event,
    trace,
    transaction,
)
from tests.support.stops import stopped_at

ZERO, ANN, BEN, CY = map(address, range(4))
ART, CARDS, WRAPPED, FAKE = map(address, range(0xB0, 0xB4))


def sale(
    index: int,
    collection: str,
    item: str,
    seller: str,
    buyer: str,
    price: int,
    token=ZERO,
):
    offer = {"itemType": "2", "token": collection, "identifier": item, "amount": "1"}
    consideration = {
        "itemType": str(int(token != ZERO)),
        "token": token,
        "identifier": "0",
    }
    consideration |= {"amount": str(price * UNITS_PER_COIN), "recipient": seller}
    order = {
        "offerer": seller,
        "recipient": buyer,
        "offer": [offer],
        "consideration": [consideration],
    }
    return event(index, "OrderFulfilled", order)


@pytest.fixture
def market(sources):
    ask = {"tokenId": 9, "onlyTo": ZERO, "price": 10 * UNITS_PER_COIN}
    return sources(
        chain_transactions=[transaction()],
        token_listings=[
            listing(1, WRAPPED, symbol="WALD", decimals=18, list_source="trusted"),
            listing(2, FAKE, symbol="WALD", decimals=18),
        ],
        decoded_events=[
            sale(1, ART, "1", ANN, BEN, 4),
            sale(2, ART, "1", BEN, CY, 6),
            sale(3, ART, "2", CY, BEN, 6, WRAPPED),
            sale(4, ART, "3", ANN, BEN, 99, FAKE),
            sale(5, CARDS, "1", ANN, CY, 2),
            sale(6, CARDS, "2", ANN, BEN, 1),
            event(
                7, "Listed", ask, contract_address=ART, block_time=datetime(2024, 3, 2)
            ),
            event(8, "OrderFulfilled", None),
        ],
    )


def test_top_sales_rank_only_native_and_trusted_wrapped_token_sales(spark, market):
    top_sales_df = nft.nft_top_sales(spark, market, count=2).select(
        "sale_rank", "evt_index", "price"
    )
    assert top_sales_df.collect() == [(1, 2, 6), (2, 3, 6), (1, 5, 2), (2, 6, 1)]


def test_open_positions_are_valued_at_ask_with_low_sale_price_fallback(spark, market):
    columns = (
        "wallet_address",
        "open_positions",
        "open_cost",
        "floor_value",
        "unrealized_roi",
    )
    assert collect_sorted_tuples(
        nft.nft_unrealized_profit(spark, market), *columns
    ) == [
        (BEN, 1, 1, 1, 0),
        (CY, 2, 8, 11, 0.375),
    ]


def test_linked_addresses_are_deduplicated_across_trade_directions(spark, market):
    links_df = nft.nft_linked_addresses(spark, market)
    assert collect_sorted_tuples(links_df, "master_address", "alternative_address") == [
        (ANN, BEN),
        (ANN, CY),
        (BEN, CY),
    ]


def test_minters_tied_on_paid_mints_share_rank(spark, sources):
    buyers = [ANN, ANN, BEN, BEN, CY, address(9)]
    nft_fields = {"token_standard": "erc721", "token_id": "1"}
    source = sources(
        chain_transactions=[transaction(tx_hash=f"0x{n}") for n in range(6)],
        token_events=[
            token_event(0, ART, ZERO, buyer, tx_hash=f"0x{n}", **nft_fields)
            for n, buyer in enumerate(buyers)
        ],
        chain_traces=[
            trace(0, [], buyers[n], ART, tx_hash=f"0x{n}", value_raw=UNITS_PER_COIN)
            for n in range(5)
        ],
    )
    ranked_minters = collect_sorted_tuples(
        nft.nft_top_minters(spark, source), "minter", "native_spent", "minter_rank"
    )
    assert ranked_minters == [(ANN, 2, 1), (BEN, 2, 1), (CY, 1, 3)]


def test_interrupted_sector_build_resumes(spark, market, tmp_path):
    with stopped_at(SALES):
        nft.nft_sector_build(spark, market, output_dir=tmp_path)
    report_df = nft.nft_sector_build(spark, market, output_dir=tmp_path)
    assert collect_sorted_tuples(report_df, "trades", "buyers", "transfers") == [
        (2, 2, 0),
        (4, 2, 0),
    ]
    run = Run(spark, market, tmp_path)
    assert {run.stored(table).version().number for table, _ in SECTOR_TABLES} == {1}
    assert collect_sorted_tuples(run.read(ORDER_LINES.quarantine), "evt_index") == [
        (8,)
    ]
