"""Liquidity metrics for pools, price ranges and indexes."""

from ledgerloom.plans.liquidity.indexes import index_components_minutely
from ledgerloom.plans.liquidity.ranges import range_liquidity_volume

__all__ = [
    "index_components_minutely",
    "range_liquidity_volume",
]
