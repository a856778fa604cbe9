"""Trades that reach pools indirectly through routers, aggregators, auctions and order books."""

from ledgerloom.plans.routing.aggregators import aggregator_swaps
from ledgerloom.plans.routing.auctions import auction_batches, auction_trades
from ledgerloom.plans.routing.call_transfers import aggregator_call_transfers
from ledgerloom.plans.routing.hops import router_swap_hops
from ledgerloom.plans.routing.order_books import (
    limit_order_matching,
    order_book_offers,
    order_book_trades,
)
from ledgerloom.plans.routing.trades import aggregator_trades

__all__ = [
    "aggregator_call_transfers",
    "aggregator_swaps",
    "aggregator_trades",
    "auction_batches",
    "auction_trades",
    "limit_order_matching",
    "order_book_offers",
    "order_book_trades",
    "router_swap_hops",
]
