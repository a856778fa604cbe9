"""Registry of all jobs, keyed by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from ledgerloom import plans, quality, streaming

Job = Callable[..., DataFrame]

# Jobs whose tables are read by other jobs, in dependency order. Running them first with the same
# output directory lets downstream jobs reuse those tables instead of recomputing them.
UPSTREAM_JOBS = (
    "token_metadata",
    "address_registry",
    "signature_registry",
    "prices_with_native",
    "dex_pools",
    "dex_base_trades",
    "dex_trades",
    "dex_sandwiches",
    "dex_prices_smoothed",
    "pool_liquidity_daily",
    "base_transfers",
    "token_transfers",
    "rolling_balances_hourly",
    "balance_snapshots_daily",
    "first_funded_by",
    "nft_transfers",
    "nft_mints",
    "nft_order_lines",
    "nft_base_trades",
    "nft_trades",
    "contract_creator_lineage",
    "self_destructed_contracts",
    "staking_deposits",
    "aggregator_swaps",
    "auction_trades",
    "attestations",
    "attestation_schema_fields",
    "program_swaps",
)
# These jobs run last: they leave shared tables as of the run time, a state others don't rely on.
REPLAY_JOBS = ("token_sector_refresh",)


def get_jobs_by_sector() -> dict[str, dict[str, Job]]:
    sectors = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [*(import_module(sector.name) for sector in sectors), streaming, quality]
    return {
        package.__name__.rpartition(".")[2]: {
            name: vars(package)[name] for name in package.__all__
        }
        for package in packages
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in execution order, with upstream jobs first and replay jobs last."""
    jobs = {
        name: job
        for sector in get_jobs_by_sector().values()
        for name, job in sector.items()
    }
    run_order = [
        *UPSTREAM_JOBS,
        *(name for name in jobs if name not in REPLAY_JOBS),
        *REPLAY_JOBS,
    ]
    return {name: jobs[name] for name in run_order}
