"""Lending markets and NFT-backed loans."""

from ledgerloom.plans.lending.markets import (
    lending_borrow_ledger,
    lending_flash_loans,
    lending_supply_ledger,
)
from ledgerloom.plans.lending.nft_loans import nft_loan_lifecycle

__all__ = [
    "lending_borrow_ledger",
    "lending_flash_loans",
    "lending_supply_ledger",
    "nft_loan_lifecycle",
]
