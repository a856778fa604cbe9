"""End-to-end pipeline for the NFT sector tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.times import month_of
from ledgerloom.operators.lookups import lookup
from ledgerloom.plans.nft.mints import MINTS, load_mints
from ledgerloom.plans.nft.orders import (
    BASE_SALES,
    ORDER_LINES,
    SALE_KEY,
    load_base_sales,
    screened_order_lines,
)
from ledgerloom.plans.nft.trades import SALES, load_sales
from ledgerloom.plans.nft.transfers import NFT_TRANSFERS, load_nft_transfers
from ledgerloom.plans.nft.wash_trades import WASH_TRADES, load_flagged_sales
from ledgerloom.run import Run
from ledgerloom.storage.table import Table
from ledgerloom.storage.validation import row_count_matches_keys, unique_key

MONTHLY_ACTIVITY = Table(
    "nft_sector_build",
    """blockchain string, nft_contract_address string, block_month date, transfers bigint,
    mints bigint, trades bigint, wash_trades bigint, buyers bigint, mint_usd double,
    volume_usd double, clean_volume_usd double""",
    key=("blockchain", "nft_contract_address", "block_month"),
)

# The sector's tables in dependency order: each is derived from the sources and earlier tables.
SECTOR_TABLES = (
    (NFT_TRANSFERS, load_nft_transfers),
    (MINTS, load_mints),
    (ORDER_LINES, screened_order_lines),
    (BASE_SALES, load_base_sales),
    (SALES, load_sales),
    (WASH_TRADES, load_flagged_sales),
)


def aggregate_monthly_activity(
    transfers: DataFrame, mints: DataFrame, sales: DataFrame, wash_trades: DataFrame
) -> DataFrame:
    """Summarize transfers, mints and trades per collection and month in a single aggregation."""
    common_columns = (
        "blockchain",
        "contract_address AS nft_contract_address",
        "block_time",
    )
    flagged_sales = lookup(
        sales, wash_trades.filter("is_wash_trade"), SALE_KEY, is_washed="true"
    )
    activity = (
        flagged_sales.selectExpr("*", "'trade' AS kind")
        .unionByName(transfers.selectExpr(*common_columns, "'transfer' AS kind"), True)
        .unionByName(
            mints.selectExpr(
                *common_columns, "'mint' AS kind", "amount_usd AS mint_usd"
            ),
            True,
        )
    )
    month = aliased_columns(block_month=month_of("block_time"))
    return activity.groupBy("blockchain", "nft_contract_address", *month).agg(
        *aliased_columns(
            transfers="count_if(kind = 'transfer')",
            mints="count_if(kind = 'mint')",
            trades="count_if(kind = 'trade')",
            wash_trades="count(is_washed)",
            buyers="count(DISTINCT buyer)",
            mint_usd="sum(mint_usd)",
            volume_usd="sum(price_usd)",
            clean_volume_usd="sum(IF(is_washed, NULL, price_usd))",
        )
    )


def nft_sector_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the six NFT sector tables and aggregate monthly activity per collection.

    Each table must pass its data quality checks before downstream tables read it. Tables already
    built for this run time are skipped, so an interrupted build can resume.
    """
    run = Run(spark, source_dir, **options)
    for table, loader in SECTOR_TABLES:
        checks = [unique_key(table, nullable=("token_id", "amount"))]
        if table == WASH_TRADES:
            checks.append(row_count_matches_keys(table, run.read(SALES)))
        run.build(table, loader, checks)
    stored_tables = map(run.read, (NFT_TRANSFERS, MINTS, SALES, WASH_TRADES))
    return run.report(MONTHLY_ACTIVITY, aggregate_monthly_activity(*stored_tables))
