"""Tests that streaming output is independent of file arrival order and restarts."""

import pytest

from ledgerloom import streaming
from ledgerloom.run import Run
from ledgerloom.streaming.balances import CURRENT_BALANCES
from ledgerloom.streaming.bridges import BRIDGE_MATCHES
from ledgerloom.streaming.gas import HOURLY_GAS, LATE_TRANSACTIONS
from ledgerloom.streaming.transfers import STREAMED_TRANSFERS
from ledgerloom.streaming.vaults import VAULT_BALANCES
from tests.support.compare import collect_sorted_tuples
from tests.support.records import NOON, transaction

STREAMS = [
    (HOURLY_GAS, "chain_transactions"),
    (CURRENT_BALANCES, "balance_readings"),
    (STREAMED_TRANSFERS, "token_events"),
    (BRIDGE_MATCHES, "decoded_events"),
    (VAULT_BALANCES, "decoded_events"),
]


def test_late_rows_are_routed_to_late_transactions_table(spark, sources, tmp_path):
    on_time_tx = transaction(tx_hash="on time", loaded_at=NOON.replace(day=11))
    late_tx = transaction(tx_hash="late", loaded_at=NOON.replace(day=11, second=1))
    source = sources(chain_transactions=[on_time_tx, late_tx])
    for _ in range(2):
        totals_df = streaming.stream_gas_hourly(spark, source, output_dir=tmp_path)
        assert collect_sorted_tuples(totals_df, "tx_count") == [(1,)]
    assert collect_sorted_tuples(
        Run(spark, source, tmp_path).read(LATE_TRANSACTIONS), "tx_hash"
    ) == [("late",)]

    with pytest.raises(ValueError, match="add new rows as new files"):
        streaming.stream_gas_hourly(spark, sources(), output_dir=tmp_path)
