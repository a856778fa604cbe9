"""Price feeds and USD valuation of token amounts."""

from ledgerloom.plans.prices.feeds import (
    price_latency_monitor,
    prices_daily_bars,
    prices_forward_fill,
    prices_latest,
    prices_with_native,
)
from ledgerloom.plans.prices.oracles import oracle_feed_prices

__all__ = [
    "oracle_feed_prices",
    "price_latency_monitor",
    "prices_daily_bars",
    "prices_forward_fill",
    "prices_latest",
    "prices_with_native",
]
