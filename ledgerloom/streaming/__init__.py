"""Structured Streaming jobs. Each processes all available input, writes the result and stops."""

from ledgerloom.streaming.balances import stream_latest_balances
from ledgerloom.streaming.bridges import stream_bridge_matches
from ledgerloom.streaming.gas import stream_gas_hourly
from ledgerloom.streaming.transfers import stream_token_transfers
from ledgerloom.streaming.vaults import stream_vault_balances

__all__ = [
    "stream_bridge_matches",
    "stream_gas_hourly",
    "stream_latest_balances",
    "stream_token_transfers",
    "stream_vault_balances",
]
