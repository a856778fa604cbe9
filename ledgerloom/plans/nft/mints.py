"""NFT mints and their prices."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TX_KEY, ZERO_ADDRESS
from ledgerloom.functions.amounts import to_token_units, wide_to_double, wide_sum
from ledgerloom.functions.expressions import column_map, literal, aliased_columns, over
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.operators.reshape import first_per_key
from ledgerloom.plans.nft.transfers import NFT_TRANSFERS, load_nft_transfers
from ledgerloom.plans.prices.valuation import (
    NATIVE_TOKEN,
    load_prices,
    with_coin_price,
    with_value,
)
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import extract_erc20_transfers, filter_native_transfers
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

MINTS = Table(
    "nft_mints",
    """blockchain string, tx_hash string, evt_index int, token_id string, amount decimal(38,0),
    block_number bigint, block_time timestamp_ntz, contract_address string, buyer string,
    trade_type string, currency_contract string, amount_original double, amount_usd double""",
    key=NFT_TRANSFERS.key,
    partition_by=BY_MONTH,
)
EDITION_MINTS = Table(
    "nft_edition_mints",
    """blockchain string, tx_hash string, evt_index int, mint_number int, block_time timestamp_ntz,
    contract_address string, token_id string, buyer string, price double, price_usd double""",
    key=(*EVENT_KEY, "mint_number"),
    partition_by=BY_MONTH,
)

# No transaction has enough gas to mint more tokens; a larger quantity is a decoding error.
MAX_EDITION_QUANTITY = 10_000

_PAYER_KEY = (*TX_KEY, "buyer")


def extract_payments(traces: DataFrame, token_events: DataFrame) -> DataFrame:
    """Union native and ERC-20 payments without deduplicating, with the sender as ``buyer``."""
    native_payments = filter_native_transfers(traces).selectExpr(
        *TX_KEY,
        "trace_index AS place",
        "from_address AS buyer",
        f"{NATIVE_TOKEN} AS token_address",
        "value_raw AS amount_raw",
        "false AS is_token",
    )
    erc20_payments = extract_erc20_transfers(token_events).filter(
        "amount_raw IS NOT NULL"
    )
    return native_payments.union(
        erc20_payments.selectExpr(
            *EVENT_KEY, "from_address", "contract_address", "amount_raw", "true"
        )
    )


def price_mints(
    transfers: DataFrame, payments: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Allocate each buyer's payment pro rata across all items transferred in the transaction.

    Use the buyer's native coin payment if there is one, otherwise the token payment with the
    highest USD value.
    """
    item_count = wide_to_double("items_in_tx")
    mints = materialize(
        transfers.withColumns(column_map(items_in_tx=wide_sum("amount", over(TX_KEY))))
        .filter(f"from_address = {literal(ZERO_ADDRESS)}")
        .withColumns(
            column_map(
                share=f"IF({item_count} > 0, double(amount) / {item_count}, NULL)"
            )
        )
        .withColumnRenamed("to_address", "buyer")
        .drop("items_in_tx", "from_address", "executed_by")
    )
    purchase_key = [*_PAYER_KEY, "block_time"]
    purchases = mints.select(*purchase_key).distinct()
    payment_totals = (
        only_in(payments, mints, _PAYER_KEY)
        .distinct()
        .groupBy(*_PAYER_KEY, "is_token", "token_address")
        .agg(*aliased_columns(total=wide_sum("amount_raw")))
        .transform(lookup, purchases, _PAYER_KEY, "inner", block_time="block_time")
        .transform(with_value, tokens, prices, amount_raw=wide_to_double("total"))
    )
    selected_payments = first_per_key(
        payment_totals,
        purchase_key,
        ["is_token", "amount_usd IS NULL", "-amount_usd", "token_address"],
    )
    return lookup(
        mints,
        selected_payments,
        purchase_key,
        currency_contract="token_address",
        paid="amount",
        usd="amount_usd",
    ).withColumns(
        column_map(
            amount_original="share * paid",
            amount_usd="share * usd",
            trade_type="IF(amount = 1, 'Single Item Mint', 'Bundle Mint')",
        )
    )


def expand_editions(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Explode each edition sale into one row per token.

    The event reports only the ID preceding its first token, so token IDs are offsets from that.
    """
    # Incrementing past the decimal(38,0) maximum gives 39-digit IDs that start with a 1.
    overflow_id = f"concat('1', lpad(string(prior_token_id - {10**38 - 1} + mint_number - 1), 38, '0'))"
    return (
        parse_valid_events(events, "EditionMinted")
        .filter(f"quantity BETWEEN 1 AND {MAX_EDITION_QUANTITY}")
        .transform(with_coin_price, prices)
        .withColumns(
            column_map(
                price=f"{to_token_units('total_price')} / quantity",
                price_usd="price * coin_price",
            )
        )
        .withColumns(column_map(mint_number="explode(sequence(1, int(quantity)))"))
        .withColumns(
            column_map(
                token_id=f"coalesce(string(try_add(prior_token_id, mint_number)), {overflow_id})"
            )
        )
    )


def load_mints(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        MINTS,
        lambda: price_mints(
            load_nft_transfers(inputs),
            extract_payments(inputs["chain_traces"], inputs["token_events"]),
            load_tokens(inputs),
            load_prices(inputs),
        ),
    )


def nft_mints(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute the price of each newly minted NFT.

    Mint events have no price, so it is inferred from the buyer's payment in the same transaction.
    The table is insert-only: transactions that are already stored are never updated.
    """
    run = Run(spark, source_dir, **options)
    return run.insert_new(MINTS, load_mints(run.recent_days(MINTS)), by=TX_KEY)


def nft_edition_mints(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List each token of an edition sale with its unit price.

    This makes editions comparable with individually minted NFTs.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent_days(EDITION_MINTS)
    rejection_reason = (
        f"IF(quantity > {MAX_EDITION_QUANTITY}, 'oversized quantity', NULL)"
    )
    events = inputs.screened_events("EditionMinted", or_else=rejection_reason)
    return run.merge(EDITION_MINTS, expand_editions(events, load_prices(inputs)))
