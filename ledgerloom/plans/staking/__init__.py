"""Validator stakes and staking pools."""

from ledgerloom.plans.staking.tranches import stake_extension_chains
from ledgerloom.plans.staking.validators import staking_deposits, staking_flows

__all__ = ["stake_extension_chains", "staking_deposits", "staking_flows"]
