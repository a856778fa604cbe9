"""Example-based tests for the DEX jobs and how they persist their tables."""

from datetime import datetime, timedelta

import pytest

from ledgerloom.plans import dex
from ledgerloom.plans.dex.base_trades import BASE_TRADES
from ledgerloom.plans.dex.fee_rates import CLOSING_RATES
from ledgerloom.plans.dex.sector import SECTOR_TABLES, SWAPS_WITHOUT_TRADE
from ledgerloom.plans.dex.trades import (
    SCHEDULED_TRADES,
    TRADES,
    refresh_scheduled_trades,
)
from ledgerloom.run import Run
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    NOON,
    address,
    event,
    listing,
    pool,
    quote,
    swap,
    transaction,
)
from tests.support.stops import stopped_at

POOL = address(0xD0)
STABLE = address(0xB0)
THIN = address(0xB1)


@pytest.fixture
def market(sources):
    """Return a source factory with one pool pairing an illiquid token with a trusted token."""
    tables = {
        "pool_creations": [pool(POOL, THIN, STABLE, fee_ppm=500)],
        "token_listings": [listing(1, THIN), listing(2, STABLE, list_source="trusted")],
        "minute_prices": [quote(1000.0, THIN), quote(1.0, STABLE)],
        "chain_transactions": [transaction()],
        "swap_events": [swap(1, POOL)],
    }
    return lambda **overrides: sources(**tables | overrides)


def test_trade_usd_amount_uses_trusted_token_price(spark, market):
    trades_df = dex.dex_trades(spark, market())
    assert collect_sorted_tuples(
        trades_df, "token_pair", "token_bought_amount", "amount_usd"
    ) == [("T1-T2", 5, 7)]
    assert (
        "/block_month=2024-02-01/blockchain=alder/project=sample/"
        in trades_df.inputFiles()[0]
    )


def test_pool_registry_is_rewritten_only_on_change(spark, market, tmp_path):
    files = dex.dex_pools(spark, market(), output_dir=tmp_path).inputFiles()
    assert dex.dex_pools(spark, market(), output_dir=tmp_path).inputFiles() == files
    updated_source = market(pool_creations=[pool(address(0xD1), STABLE, THIN)])
    pools_df = dex.dex_pools(spark, updated_source, output_dir=tmp_path)
    assert collect_sorted_tuples(pools_df, "token_symbols") == [
        (["T1", "T2"],),
        (["T2", "T1"],),
    ]


def test_swaps_stay_quarantined_until_valid(spark, market, tmp_path):
    block_time = datetime(2024, 3, 3)
    swaps = [
        swap(1, POOL, block_time=block_time, amount0="1" * 39),
        swap(2, address(0xDF), block_time=block_time),
        swap(3, POOL, block_time=block_time, tx_hash="0xb2"),
    ]

    def run_and_read_quarantine(*transactions: dict) -> list[tuple]:
        source = market(swap_events=swaps * 2, chain_transactions=list(transactions))
        dex.dex_base_trades(spark, source, output_dir=tmp_path)
        quarantine_df = Run(spark, source, tmp_path).read(BASE_TRADES.quarantine)
        return collect_sorted_tuples(
            quarantine_df,
            "evt_index",
            "reason",
            "get_json_object(payload, '$.amount0')",
        )

    still_invalid = [(1, "unusable amount", "1" * 39), (2, "unknown pool", "-5")]
    assert run_and_read_quarantine(transaction()) == [
        *still_invalid,
        (3, "missing transaction", "-5"),
    ]
    assert (
        run_and_read_quarantine(
            transaction(), transaction(tx_hash="0xb2", block_time=block_time)
        )
        == still_invalid
    )


def test_interrupted_sector_build_resumes(spark, market, tmp_path):
    source = market()
    run = Run(spark, source, tmp_path)
    with stopped_at(TRADES):
        dex.dex_sector_build(spark, source, output_dir=tmp_path)
    assert run.is_current(BASE_TRADES) and run.stored(TRADES).version() is None

    report_df = dex.dex_sector_build(spark, source, output_dir=tmp_path)
    assert collect_sorted_tuples(report_df, "trades", "volume_usd") == [(1, 7)]
    assert [run.stored(table).version().number for table, _ in SECTOR_TABLES] == [
        1,
        1,
        1,
        1,
    ]


def test_incremental_loads_update_only_their_window(spark, market, tmp_path):
    march = datetime(2024, 3, 2)
    loaded_at = datetime(2024, 3, 3)
    source = market(
        swap_events=[
            swap(1, POOL),
            swap(2, POOL, loaded_at=loaded_at),
            swap(3, POOL, block_time=march),
            swap(4, POOL, block_time=march, loaded_at=loaded_at),
        ],
        minute_prices=[
            quote(1.0, STABLE, price_minute=t, loaded_at=loaded_at)
            for t in (NOON, march)
        ],
    )

    def load_trades(run_time: datetime):
        return dex.dex_trades_incremental(
            spark, source, 0, output_dir=tmp_path, run_time=run_time
        )

    february_files = {
        path for path in load_trades(march).inputFiles() if "2024-02-01" in path
    }
    with stopped_at(SCHEDULED_TRADES):
        load_trades(loaded_at)
    trades_df = load_trades(loaded_at)
    assert collect_sorted_tuples(
        trades_df, "evt_index", "amount_usd", "written_at"
    ) == [
        (1, None, march),
        (3, 7, loaded_at),
        (4, 7, loaded_at),
    ]
    assert february_files < set(trades_df.inputFiles())


def test_backfill_includes_missed_days(spark, market, tmp_path):
    run = Run(spark, market(), tmp_path)

    def get_pending_days() -> list[int]:
        return [
            daily_run.run_date.day
            for daily_run in run.backfill(SCHEDULED_TRADES, [1, 2, 3])
        ]

    assert get_pending_days() == [29, 1, 2, 3]
    refresh_scheduled_trades(run.at(datetime(2024, 3, 1, 12)))
    assert get_pending_days() == [2, 3]


def test_sandwich_detection_avoids_pairwise_join(spark, market):
    """A pairwise comparison of 30,000 trades in one block and pool would be prohibitively slow."""
    trade_count = 30_000
    senders = ("attacker", "victim", "attacker")
    source = market(
        chain_transactions=[
            transaction(tx_hash=f"0x{i}", from_address=senders[i % 3])
            for i in range(trade_count)
        ],
        swap_events=[
            swap(i, POOL, tx_hash=f"0x{i}", amount0=("-5", "-5", "5")[i % 3])
            for i in range(trade_count)
        ],
    )
    counts_df = (
        dex.dex_sandwiched(spark, source).groupBy("tx_from", "is_victim").count()
    )
    # Every attacker trade except the last opens a sandwich and is counted as part of it.
    assert collect_sorted_tuples(counts_df) == [
        ("attacker", False, 19_999),
        ("victim", True, 10_000),
    ]


def test_closing_rates_cover_trades_and_fee_changes(spark, market, tmp_path):
    later_block = {"block_number": 200, "block_time": NOON + timedelta(minutes=5)}
    source = market(
        decoded_events=[event(2, "FeeChanged", {"feePpm": 100}, **later_block)]
    )
    assert collect_sorted_tuples(
        dex.swap_fee_rates(spark, source, output_dir=tmp_path), "fee_ppm"
    ) == [(500,)]
    rates_df = Run(spark, source, tmp_path).read(CLOSING_RATES)
    assert collect_sorted_tuples(rates_df, "minute(block_minute)", "fee_ppm") == [
        (0, 500),
        (5, 100),
    ]


def test_reconciliation_persists_unmatched_swaps(spark, market, tmp_path):
    source = market(swap_events=[swap(1, POOL), swap(2, address(0xDF))] * 2)
    report_df = dex.trade_reconciliation(spark, source, output_dir=tmp_path)
    assert collect_sorted_tuples(
        report_df, "source_rows", "distinct_swaps", "trades"
    ) == [(4, 2, 1)]
    assert collect_sorted_tuples(
        Run(spark, source, tmp_path).read(SWAPS_WITHOUT_TRADE), "evt_index"
    ) == [(2,)]
