"""Decentralised exchanges: pools, trades, traded prices and trading patterns."""

from ledgerloom.plans.dex.arbitrage import dex_atomic_arbitrages
from ledgerloom.plans.dex.base_trades import dex_base_trades
from ledgerloom.plans.dex.fee_rates import swap_fee_rates
from ledgerloom.plans.dex.pools import dex_pools
from ledgerloom.plans.dex.sandwiches import dex_sandwiched, dex_sandwiches
from ledgerloom.plans.dex.sector import dex_sector_build, trade_reconciliation
from ledgerloom.plans.dex.trades import dex_trades, dex_trades_incremental

__all__ = [
    "dex_atomic_arbitrages",
    "dex_base_trades",
    "dex_pools",
    "dex_sandwiched",
    "dex_sandwiches",
    "dex_sector_build",
    "dex_trades",
    "dex_trades_incremental",
    "swap_fee_rates",
    "trade_reconciliation",
]
