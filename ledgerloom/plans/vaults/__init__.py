"""Vaults that pool deposits and reinvest their rewards."""

from ledgerloom.plans.vaults.balances import vault_balance_intervals
from ledgerloom.plans.vaults.yields import vault_yields

__all__ = ["vault_balance_intervals", "vault_yields"]
