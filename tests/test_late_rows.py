"""Tests that late-arriving data is processed at a cost proportional to it, not to the history."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from ledgerloom import streaming
from ledgerloom.plans import (
    addresses,
    balances,
    bridges,
    contracts,
    dex,
    routing,
    transfers,
)
from ledgerloom.plans.transfers.flows import EXCHANGE_FIRST_USE
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.arrivals import Source
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    address,
    event,
    known_address_row,
    listing,
    pool,
    quote,
    balance_reading,
    swap,
    token_event,
    trace,
    transaction,
    write_rows,
)

WALLET = address(1)
OTHER = address(2)
TOKEN = address(0xB0)
POOL = address(0xD0)
# Day 1 is 1 February 2024, so day 32 is 3 March.
TODAY = 32


def on(day: int) -> dict:
    """Return the hash, block number and block time of the given day's only transaction."""
    block_time = datetime.fromordinal(date(2024, 1, 31).toordinal() + day)
    return {"tx_hash": f"0x{day}", "block_number": day, "block_time": block_time}


def payment(day: int, receiver: str = OTHER) -> dict:
    return trace(0, [], WALLET, receiver, value_raw=10**18, **on(day))


class PipelineHarness:
    """Append files to source directories, run jobs on them and read the output tables."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.sources = folder / "sources"
        self.tables = folder / "tables"
        self._deliveries = count()
        self.deliver(**dict.fromkeys(SOURCE_SCHEMAS, []))
        self.deliver(
            chain_transactions=[transaction(**on(day)) for day in range(1, TODAY + 1)]
        )

    def deliver(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            write_rows(
                self.sources / f"{name}.parquet/{next(self._deliveries)}.parquet",
                name,
                rows,
            )

    def run(self, job, **options):
        return job(self.spark, self.sources, output_dir=self.tables, **options)

    def read(self, table):
        return Run(self.spark, self.sources, self.tables).read(table)

    def spoil(self, pattern: str) -> None:
        paths = list(self.tables.parent.glob(pattern))
        assert paths
        for path in paths:
            path.write_text("Made unreadable for this test.")


@pytest.fixture
def site(spark, tmp_path):
    return PipelineHarness(spark, tmp_path)


def test_only_new_files_are_counted(spark, site):
    site.deliver(chain_traces=[payment(1), payment(2)])
    previous_state = Source(spark, site.sources, "chain_traces").count()
    # This deliberately wrong count survives only if the old files aren't rescanned.
    previous_state.counts["2024-02-01"] = 99
    site.deliver(chain_traces=[payment(2)])
    source = Source(spark, site.sources, "chain_traces")
    assert source.changes(previous_state) == {"2024-02-02"}
    assert source.mark.counts == {"2024-02-01": 99, "2024-02-02": 2}


def test_late_price_rewrites_only_its_date_partition(site):
    site.deliver(chain_traces=[payment(day) for day in (3, 4, 5)])
    initial_files = set(site.run(transfers.token_transfers).inputFiles())
    site.deliver(minute_prices=[quote(7.0, price_minute=on(4)["block_time"])])
    transfers_df = site.run(transfers.token_transfers)
    assert collect_sorted_tuples(transfers_df, "tx_hash", "amount_usd") == [
        ("0x3", None),
        ("0x4", 7),
        ("0x5", None),
    ]
    (rewritten_file,) = set(transfers_df.inputFiles()) - initial_files
    assert "/block_month=2024-02-01/block_date=2024-02-04/" in rewritten_file


@pytest.mark.parametrize("full_refresh", [True, False])
def test_new_source_data_invalidates_stored_table(site, full_refresh):
    site.deliver(
        pool_creations=[pool(POOL, TOKEN, OTHER)], swap_events=[swap(1, POOL, **on(1))]
    )
    site.run(dex.dex_sector_build)
    site.deliver(swap_events=[swap(1, POOL, **on(2))])
    assert site.run(dex.dex_trades, full_refresh=full_refresh).count() == 2


def test_late_rows_propagate_through_upstream_table(site):
    site.deliver(pool_creations=[pool(POOL, TOKEN, OTHER)])
    for day in (9, 2):
        site.deliver(swap_events=[swap(1, POOL, **on(day))])
        site.run(dex.dex_base_trades)
        trades_df = site.run(dex.dex_trades)
    assert collect_sorted_tuples(trades_df, "tx_hash") == [("0x2",), ("0x9",)]


def test_late_pool_creation_backfills_subsequent_swaps(site):
    site.deliver(swap_events=[swap(1, POOL, **on(day)) for day in (5, 9)])
    assert site.run(dex.dex_trades).count() == 0
    site.deliver(pool_creations=[pool(POOL, TOKEN, OTHER, **on(2))])
    assert site.run(dex.dex_trades).count() == 2


def test_first_use_updates_for_new_exchange_and_late_trace(site):
    def refresh_first_use() -> list[tuple]:
        site.run(transfers.exchange_flows)
        return collect_sorted_tuples(
            site.read(EXCHANGE_FIRST_USE), "address", "day(first_used)"
        )

    site.deliver(known_addresses=[known_address_row(1, OTHER, "exchange")])
    site.deliver(chain_traces=[payment(5), payment(6, POOL), payment(TODAY, POOL)])
    assert refresh_first_use() == [(OTHER, 5)]
    site.deliver(known_addresses=[known_address_row(2, POOL, "exchange")])
    assert refresh_first_use() == [(OTHER, 5), (POOL, 6)]
    site.deliver(chain_traces=[payment(2)])
    assert refresh_first_use() == [(OTHER, 2), (POOL, 6)]


def test_late_contract_creation_updates_stored_lineage_and_rank(site):
    def make_creation_trace(
        day: int, deployer: str, contract: str, byte_code: bytes
    ) -> dict:
        fields = {
            "trace_type": "create",
            "contract_address": contract,
            "byte_code": byte_code,
        }
        return trace(0, [], deployer, None, **fields, **on(day))

    site.deliver(
        chain_traces=[
            make_creation_trace(20, "factory", "child", b"1"),
            make_creation_trace(21, "x", "copy", b"2"),
        ]
    )
    site.run(contracts.contract_creator_lineage)
    site.deliver(
        chain_traces=[
            make_creation_trace(1, "maker", "factory", b"2"),
            make_creation_trace(TODAY, "child", "z", b"3"),
        ]
    )
    lineage_df = site.run(contracts.contract_creator_lineage)
    assert collect_sorted_tuples(
        lineage_df, "contract_address", "creator_address", "code_deploy_rank"
    ) == [
        ("child", "maker", 1),
        ("copy", "x", 2),
        ("factory", "maker", 1),
        ("z", "maker", 1),
    ]


def test_late_offer_enriches_and_prices_stored_fill(site):
    amounts = {"offerId": 1, "sellAmount": 3, "buyAmount": 8}
    site.deliver(token_listings=[listing(1, TOKEN)])
    site.deliver(minute_prices=[quote(2.0, TOKEN, price_minute=on(9)["block_time"])])
    site.deliver(decoded_events=[event(0, "OfferTaken", amounts, **on(9))])
    columns = ("maker", "taker", "token_sold_amount_raw", "amount_usd")
    assert collect_sorted_tuples(site.run(routing.order_book_trades), *columns) == [
        (None, WALLET, 8, None)
    ]
    offer_params = amounts | {"maker": OTHER, "sellToken": TOKEN}
    site.deliver(decoded_events=[event(0, "OfferMade", offer_params, **on(2))])
    assert collect_sorted_tuples(site.run(routing.order_book_trades), *columns) == [
        (OTHER, WALLET, 8, 6)
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (dex.dex_trades_incremental, {"backfill_days": 0}),
        (
            balances.subset_balances_incremental,
            {"backfill_days": 0, "wallets": [WALLET]},
        ),
        (routing.order_book_offers, {}),
        (bridges.cross_chain_settlements, {}),
        (addresses.address_summary, {}),
    ],
)
def test_incremental_refresh_skips_old_source_rows(site, monkeypatch, job, options):
    site.deliver(
        pool_creations=[pool(POOL, TOKEN, OTHER)],
        swap_events=[swap(1, POOL, **on(TODAY))],
    )
    site.deliver(balance_readings=[balance_reading(WALLET, 5, **on(1))])
    initial_rows = collect_sorted_tuples(site.run(job, **options))
    site.deliver(decoded_events=[event(0, "Interaction", {}, **on(TODAY))])
    window_starts = []
    original_getitem = Inputs.__getitem__

    def spy_getitem(inputs: Inputs, name: str):
        if name not in ("token_listings", "known_addresses", "pool_creations"):
            window_starts.append(inputs.since or datetime.min)
        return original_getitem(inputs, name)

    monkeypatch.setattr(Inputs, "__getitem__", spy_getitem)
    assert collect_sorted_tuples(site.run(job, **options)) == initial_rows
    assert min(window_starts) >= datetime(2024, 2, 25)


def test_subset_balances_include_late_readings_and_new_wallets(site):
    def refresh_current_balances(*wallets: str) -> list[tuple]:
        balances_df = site.run(
            balances.subset_balances_incremental, wallets=wallets, backfill_days=0
        )
        return collect_sorted_tuples(
            balances_df.filter("block_date = '2024-03-03'"),
            "wallet_address",
            "day(last_updated)",
        )

    site.deliver(
        balance_readings=[
            balance_reading(WALLET, 5, **on(1)),
            balance_reading(OTHER, 5, **on(2)),
        ]
    )
    assert refresh_current_balances(WALLET) == [(WALLET, 1)]
    site.deliver(balance_readings=[balance_reading(WALLET, 6, **on(7))])
    assert refresh_current_balances(WALLET) == [(WALLET, 7)]
    assert refresh_current_balances(WALLET, OTHER) == [(WALLET, 7), (OTHER, 2)]


def test_one_streamed_reading_writes_one_row(spark, site):
    site.deliver(
        balance_readings=[
            balance_reading(address(n), 5, **on(1 + n % 30)) for n in range(300)
        ]
    )
    initial_files = set(site.run(streaming.stream_latest_balances).inputFiles())
    site.deliver(balance_readings=[balance_reading(WALLET, 6, **on(TODAY))])
    balances_df = site.run(streaming.stream_latest_balances)
    assert (
        spark.read.parquet(*set(balances_df.inputFiles()) - initial_files).count() == 1
    )
    assert collect_sorted_tuples(balances_df, "count(*)", "sum(balance_raw)") == [
        (300, 1501)
    ]


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_token_transfers,
        streaming.stream_bridge_matches,
        streaming.stream_vault_balances,
    ],
)
def test_stream_reads_only_relevant_date_partitions(site, job):
    def append_events(day: int) -> None:
        params = {"transferId": day, "user": WALLET, "token": TOKEN, "amount": 5}
        events = [
            event(index, event_name, params, **on(day))
            for index, event_name in enumerate(["VaultDeposit", "TransferSent"])
        ]
        site.deliver(
            decoded_events=events,
            token_events=[token_event(0, TOKEN, WALLET, OTHER, **on(day))],
        )

    append_events(5)
    site.run(job)
    site.spoil("tables/**/block_date=2024-02-05/*.parquet")
    append_events(8)
    site.run(job)
    assert list(site.tables.glob("**/block_date=2024-02-08"))
