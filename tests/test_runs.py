"""Tests for lookback windows, incremental refreshes and table reuse across jobs."""

from datetime import datetime

import pytest
from ledgerloom.plans.addresses import address_summary
from ledgerloom.plans.network.gas import GAS_PRICES, gas_price_quantiles
from ledgerloom.plans.prices import price_latency_monitor
from ledgerloom.plans.registries import signature_registry, token_metadata
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from tests.support.compare import collect_sorted_tuples
from tests.support.records import address, listing, quote, trace, transaction


def february(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 2, day, hour)


@pytest.mark.parametrize(
    ("options", "late_days", "start"),
    [
        ({"run_time": february(21, 9)}, [], february(16)),
        ({"run_time": february(21, 9), "lookback_days": 1}, [], february(20)),
        ({"run_time": february(21, 9), "lookback_days": 0}, [], february(20)),
        ({"run_time": february(28, 9)}, [], february(16)),
        ({"run_time": february(21, 9)}, [2, 9], february(2)),
        ({"run_time": february(21, 9), "full_refresh": True}, [], None),
    ],
)
def test_lookback_window_start(spark, sources, tmp_path, options, late_days, start):
    def write_transactions(*days: int) -> str:
        return sources(
            chain_transactions=[
                transaction(block_time=february(day, 7)) for day in days
            ]
        )

    first_run = Run(spark, write_transactions(1, 9), tmp_path, february(20, 9))
    assert first_run.recent(GAS_PRICES)["chain_transactions"].count() == 2
    first_run.replace(GAS_PRICES, first_run.read(GAS_PRICES))
    assert (
        Run(spark, write_transactions(1, 9, *late_days), tmp_path, **options)
        .recent(GAS_PRICES)
        .since
        == start
    )


def test_only_full_refresh_rewrites_rows_before_lookback_window(
    spark, sources, tmp_path
):
    def refresh_gas_prices(gwei: int, **options) -> list[tuple]:
        transactions = [
            transaction(
                tx_hash=f"0x{day}", block_time=february(day), gas_price=gwei * 10**9
            )
            for day in (1, 28)
        ]
        quantiles_df = gas_price_quantiles(
            spark,
            sources(chain_transactions=transactions),
            output_dir=tmp_path,
            **options,
        )
        return collect_sorted_tuples(quantiles_df, "day(block_minute)", "gas_max")

    assert refresh_gas_prices(1) == [(1, 1), (28, 1)]
    assert refresh_gas_prices(2) == refresh_gas_prices(2) == [(1, 1), (28, 2)]
    assert refresh_gas_prices(3, full_refresh=True) == [(1, 3), (28, 3)]


def test_stored_table_is_reused_only_within_same_run(spark, sources, tmp_path):
    source = sources(token_listings=[listing(1, address(1))])
    token_metadata(spark, source, output_dir=tmp_path)

    def reads_stored_table(source_dir: str, **options) -> bool:
        inputs = Run(spark, source_dir, tmp_path, **options).history(GAS_PRICES)
        return any(str(tmp_path) in path for path in load_tokens(inputs).inputFiles())

    assert reads_stored_table(source)
    assert not reads_stored_table(source, run_time=datetime(2024, 3, 4))
    assert not reads_stored_table(sources())


def test_signature_registry_is_append_only(spark, sources, tmp_path):
    def make_call_trace(day: int, signature: str) -> dict:
        fields = {"call_data": signature.encode(), "method_signature": signature}
        return trace(
            day, [], address(1), address(2), block_time=february(day), **fields
        )

    calls = [
        make_call_trace(27, "swap()"),
        make_call_trace(28, "swap()"),
        make_call_trace(29, "mint()"),
    ]
    signature_registry(spark, sources(chain_traces=calls[:1]), output_dir=tmp_path)
    registry_df = signature_registry(
        spark, sources(chain_traces=calls), output_dir=tmp_path
    )
    assert collect_sorted_tuples(registry_df, "function_name", "day(last_seen)") == [
        ("mint", 29),
        ("swap", 27),
    ]


def test_address_summary_recomputes_only_recently_active_senders(
    spark, sources, tmp_path
):
    transactions = [
        transaction(tx_hash=f"0x{day}", from_address=sender, block_time=february(day))
        for sender, day in (("idle", 1), ("busy", 2), ("busy", 21))
    ]
    address_summary(
        spark,
        sources(chain_transactions=transactions[:2]),
        output_dir=tmp_path,
        run_time=february(20),
    )
    summary_df = address_summary(
        spark,
        sources(chain_transactions=transactions),
        output_dir=tmp_path,
        run_time=february(21),
    )
    assert collect_sorted_tuples(summary_df, "address", "tx_count", "recency_days") == [
        ("busy", 2, 0),
        ("idle", 1, 19),
    ]


def test_latency_log_is_append_only(spark, sources, tmp_path):
    def run_monitor(hour: int, last_quote_hour: int) -> list[tuple]:
        source = sources(
            minute_prices=[quote(1.0, price_minute=february(10, last_quote_hour))]
        )
        log_df = price_latency_monitor(
            spark, source, [1, 0], output_dir=tmp_path, run_time=february(10, hour)
        )
        return collect_sorted_tuples(log_df, "hour(recorded_at)", "latency_p50 / 3600")

    assert run_monitor(hour=5, last_quote_hour=1) == [(4, 3), (5, 4)]
    assert run_monitor(hour=6, last_quote_hour=5) == [(4, 3), (5, 4), (6, 1)]
