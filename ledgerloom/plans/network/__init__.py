"""Network-level datasets: fees, activity, rollups and inscriptions."""

from ledgerloom.plans.network.activity import (
    address_pair_metrics,
    network_metrics_hourly,
)
from ledgerloom.plans.network.gas import gas_fees, gas_price_quantiles, user_operations
from ledgerloom.plans.network.inscriptions import inscriptions
from ledgerloom.plans.network.rollups import blob_usage, rollup_economics

__all__ = [
    "address_pair_metrics",
    "blob_usage",
    "gas_fees",
    "gas_price_quantiles",
    "inscriptions",
    "network_metrics_hourly",
    "rollup_economics",
    "user_operations",
]
