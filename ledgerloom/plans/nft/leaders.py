"""Top sales and top minters per NFT collection."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_ORDER
from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.plans.nft.mints import load_mints
from ledgerloom.plans.nft.trades import load_sales
from ledgerloom.plans.prices.valuation import NATIVE_SYMBOL, NATIVE_TOKEN
from ledgerloom.plans.registries.tokens import load_tokens, with_token
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

_COLLECTION_KEY = ("blockchain", "contract_address")
_MINTER_SCHEMA = """blockchain string, contract_address string, minter string, mints bigint,
    native_spent double, last_mint_time timestamp_ntz"""

TOP_SALES = Table(
    "nft_top_sales",
    """blockchain string, nft_contract_address string, sale_rank int, token_id string,
    seller string, price double, tx_hash string, evt_index int, line_index int""",
    key=("blockchain", "nft_contract_address", "sale_rank"),
)
MINTER_DAYS = Table(
    "nft_minter_days",
    f"{_MINTER_SCHEMA}, block_date date",
    key=(*_COLLECTION_KEY, "minter", "block_date"),
    partition_by=BY_MONTH,
    time_column="last_mint_time",
)
TOP_MINTERS = Table(
    "nft_top_minters",
    f"{_MINTER_SCHEMA}, minter_rank bigint",
    key=(*_COLLECTION_KEY, "minter"),
    time_column="last_mint_time",
)


def paid_in_coin(payments: DataFrame, tokens: DataFrame) -> DataFrame:
    """Filter to payments in the native coin or its wrapped token, so amounts are comparable."""
    wrapped_coins = tokens.filter(f"is_trusted AND symbol = 'W' || {NATIVE_SYMBOL}")
    flagged = with_token(
        payments, wrapped_coins, "currency_contract", is_wrapped="true"
    )
    return flagged.filter(f"is_wrapped OR currency_contract = {NATIVE_TOKEN}").drop(
        "is_wrapped"
    )


def select_top_sales(sales: DataFrame, tokens: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` highest-priced single-item sales per collection.

    Spark limits each task to its top ``count`` rows per collection before the shuffle.
    """
    price_window = over(TOP_SALES.key[:2], ["price DESC", *EVENT_ORDER, "line_index"])
    return (
        sales.filter(
            "nft_contract_address IS NOT NULL AND nft_amount = 1 AND price IS NOT NULL"
        )
        .transform(paid_in_coin, tokens)
        .withColumns(column_map(sale_rank=f"row_number() {price_window}"))
        .filter(f"sale_rank <= {count}")
    )


def aggregate_daily_paid_mints(mints: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate paid mint counts and native coin spend per collection, minter and day."""
    return (
        paid_in_coin(
            mints.filter("buyer IS NOT NULL AND amount_original IS NOT NULL"), tokens
        )
        .groupBy(
            *_COLLECTION_KEY,
            *aliased_columns(minter="buyer", block_date=day_of("block_time")),
        )
        .agg(
            *aliased_columns(
                mints="count(*)",
                native_spent="sum(amount_original)",
                last_mint_time="max(block_time)",
            )
        )
    )


def rank_minters(daily_totals: DataFrame) -> DataFrame:
    """Rank each collection's minters by mint count, with ties sharing a rank.

    The window runs over distinct mint counts to avoid sorting all of a collection's minters.
    """
    minters = daily_totals.groupBy(*TOP_MINTERS.key).agg(
        *aliased_columns(
            mints="sum(mints)",
            native_spent="sum(native_spent)",
            last_mint_time="max(last_mint_time)",
        )
    )
    ranks = (
        minters.groupBy(*_COLLECTION_KEY, "mints")
        .agg(*aliased_columns(tied="count(*)"))
        .withColumns(
            column_map(
                rank=f"1 + sum(tied) {over(_COLLECTION_KEY, ['mints DESC'])} - tied"
            )
        )
    )
    return lookup(minters, ranks, [*_COLLECTION_KEY, "mints"], minter_rank="rank")


def nft_top_sales(
    spark: SparkSession, source_dir: str, count: int = 50, **options
) -> DataFrame:
    """List each collection's highest-priced single-item sales, ordered by rank.

    Sales in currencies other than the native coin or its wrapped token are excluded because their
    prices are not comparable.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.history(TOP_SALES)
    top_sales = select_top_sales(load_sales(inputs), load_tokens(inputs), count)
    return run.replace(TOP_SALES, top_sales).orderBy(*TOP_SALES.key)


def nft_top_minters(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rank each collection's minters by paid mint count and report their total spend.

    Daily totals are persisted, and an incremental run uses them to re-rank only the collections
    with recent mints.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(TOP_MINTERS).unless_lists_changed()
    in_window = inputs.in_window("last_mint_time")
    new_daily_totals = aggregate_daily_paid_mints(
        load_mints(inputs), load_tokens(inputs)
    )
    daily_totals = run.merge(MINTER_DAYS, new_daily_totals, retire=in_window)
    minter_activity = daily_totals.select(*TOP_MINTERS.key, "last_mint_time").union(
        inputs.carried(TOP_MINTERS).select(*TOP_MINTERS.key, "last_mint_time")
    )
    if inputs.since:
        daily_totals = only_in(
            daily_totals, minter_activity.filter(in_window), _COLLECTION_KEY
        )
    return run.merge(TOP_MINTERS, rank_minters(daily_totals), retire=in_window)
