"""Protocol finances: treasuries, fees, rewards and insurance cover."""

from ledgerloom.plans.accounting.cover import cover_owner_stats
from ledgerloom.plans.accounting.oracle_costs import operator_gas_daily
from ledgerloom.plans.accounting.protocol_fees import protocol_fee_revenue
from ledgerloom.plans.accounting.rewards import operator_rewards_daily, reward_payouts
from ledgerloom.plans.accounting.treasuries import treasury_ledger

__all__ = [
    "cover_owner_stats",
    "operator_gas_daily",
    "operator_rewards_daily",
    "protocol_fee_revenue",
    "reward_payouts",
    "treasury_ledger",
]
