"""Labels that describe how an address behaves."""

from ledgerloom.plans.labels.directory import address_labels_build
from ledgerloom.plans.labels.rankings import nft_volume_labels, smart_trader_labels
from ledgerloom.plans.labels.traders import trader_behaviour_labels, trader_classes

__all__ = [
    "address_labels_build",
    "nft_volume_labels",
    "smart_trader_labels",
    "trader_behaviour_labels",
    "trader_classes",
]
