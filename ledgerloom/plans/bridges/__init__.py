"""Cross-chain transfers, messages and settlements."""

from ledgerloom.plans.bridges.escrows import cross_chain_settlements
from ledgerloom.plans.bridges.messages import bridge_sends
from ledgerloom.plans.bridges.transfers import bridge_flows

__all__ = ["bridge_flows", "bridge_sends", "cross_chain_settlements"]
