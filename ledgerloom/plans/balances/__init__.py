"""Wallet balances derived from transfer events, balance readings and UTXOs."""

from ledgerloom.plans.balances.ledger import (
    noncompliant_tokens,
    rolling_balances_hourly,
    wallet_balance_grid,
    wallet_balance_grid_hourly,
    wallet_balances_latest,
)
from ledgerloom.plans.balances.snapshots import (
    balance_snapshots_daily,
    balances_daily,
    subset_balances_incremental,
)

__all__ = [
    "balance_snapshots_daily",
    "balances_daily",
    "noncompliant_tokens",
    "rolling_balances_hourly",
    "subset_balances_incremental",
    "wallet_balance_grid",
    "wallet_balance_grid_hourly",
    "wallet_balances_latest",
]
