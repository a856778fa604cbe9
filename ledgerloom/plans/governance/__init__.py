"""Governance votes and voting power."""

from ledgerloom.plans.governance.locks import vote_lock_balances
from ledgerloom.plans.governance.proposals import proposal_tally, proposal_votes

__all__ = ["proposal_tally", "proposal_votes", "vote_lock_balances"]
