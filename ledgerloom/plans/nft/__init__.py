"""NFT transfers, mints, sales and derived metrics."""

from ledgerloom.plans.nft.collections import (
    nft_collection_stats,
    nft_current_listings,
    nft_floor_price_daily,
)
from ledgerloom.plans.nft.curve_pools import nft_pool_curve_trades
from ledgerloom.plans.nft.holdings import nft_holdings
from ledgerloom.plans.nft.leaders import nft_top_minters, nft_top_sales
from ledgerloom.plans.nft.links import nft_linked_addresses
from ledgerloom.plans.nft.mints import nft_edition_mints, nft_mints
from ledgerloom.plans.nft.orders import nft_base_trades, nft_order_lines
from ledgerloom.plans.nft.sector import nft_sector_build
from ledgerloom.plans.nft.trades import nft_trades
from ledgerloom.plans.nft.transfers import nft_approvals, nft_transfers
from ledgerloom.plans.nft.wallets import nft_unrealized_profit, nft_wallet_profit
from ledgerloom.plans.nft.wash_trades import nft_wash_trades

__all__ = [
    "nft_approvals",
    "nft_base_trades",
    "nft_collection_stats",
    "nft_current_listings",
    "nft_edition_mints",
    "nft_floor_price_daily",
    "nft_holdings",
    "nft_linked_addresses",
    "nft_mints",
    "nft_order_lines",
    "nft_pool_curve_trades",
    "nft_sector_build",
    "nft_top_minters",
    "nft_top_sales",
    "nft_trades",
    "nft_transfers",
    "nft_unrealized_profit",
    "nft_wallet_profit",
    "nft_wash_trades",
]
