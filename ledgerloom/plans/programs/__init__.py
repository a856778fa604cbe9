"""Plans for the instruction-based chain, where transactions are lists of program instructions."""

from ledgerloom.plans.programs.accounts import (
    program_account_balances,
    program_stake_delegations,
    program_token_accounts,
)
from ledgerloom.plans.programs.logs import program_log_hops
from ledgerloom.plans.programs.sandwiches import (
    program_sandwich_victims,
    program_sandwiches,
)
from ledgerloom.plans.programs.swaps import program_bot_trades, program_swaps

__all__ = [
    "program_account_balances",
    "program_bot_trades",
    "program_log_hops",
    "program_sandwich_victims",
    "program_sandwiches",
    "program_stake_delegations",
    "program_swaps",
    "program_token_accounts",
]
