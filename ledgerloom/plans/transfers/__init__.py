"""Native coin and fungible token transfers."""

from ledgerloom.plans.transfers.flows import (
    address_group_flows,
    counterparty_activity_daily,
    exchange_flows,
    owner_transfer_summary,
)
from ledgerloom.plans.transfers.movements import base_transfers, token_transfers
from ledgerloom.plans.transfers.multisigs import (
    multisig_native_flows,
    multisig_transactions,
)
from ledgerloom.plans.transfers.restatement import late_row_restatement
from ledgerloom.plans.transfers.sector import token_sector_refresh

__all__ = [
    "address_group_flows",
    "base_transfers",
    "counterparty_activity_daily",
    "exchange_flows",
    "late_row_restatement",
    "multisig_native_flows",
    "multisig_transactions",
    "owner_transfer_summary",
    "token_sector_refresh",
    "token_transfers",
]
