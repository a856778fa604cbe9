"""Smart contracts: creator lineage, lifecycle, name mapping and NFT router discovery."""

from ledgerloom.plans.contracts.lifecycle import self_destructed_contracts
from ledgerloom.plans.contracts.lineage import contract_creator_lineage
from ledgerloom.plans.contracts.names import contract_name_mapping
from ledgerloom.plans.contracts.routers import nft_router_discovery

__all__ = [
    "contract_creator_lineage",
    "contract_name_mapping",
    "nft_router_discovery",
    "self_destructed_contracts",
]
