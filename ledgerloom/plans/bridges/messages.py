"""Cross-chain messages, whose events report the fee but not the bridged asset."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, TX_KEY
from ledgerloom.functions.amounts import narrow, wide_sum
from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.plans.prices.valuation import NATIVE_TOKEN, load_prices, with_value
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.sources.records import extract_erc20_transfers, with_transaction
from ledgerloom.storage.table import BY_MONTH, Table

BRIDGE_SENDS = Table(
    "bridge_sends",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, sender string,
    destination_chain string, fee_raw decimal(38,0), currency_contract string,
    amount_raw decimal(38,0), amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)


def infer_bridged_assets(
    events: DataFrame, transactions: DataFrame, token_events: DataFrame
) -> DataFrame:
    """Infer each transaction's bridged asset and attribute it to the first message.

    The asset is the native token value sent in excess of the fees or, if the value equals the fees,
    the transaction's last ERC-20 transfer.
    """
    bridge_events = only_in(
        token_events, events.filter("event_name = 'MessageSent'"), TX_KEY
    )
    last_transfers = (
        extract_erc20_transfers(bridge_events)
        .groupBy(*TX_KEY)
        .agg(
            *aliased_columns(
                cargo="max_by(struct(contract_address AS currency, amount_raw), evt_index)"
            )
        )
    )
    bridged_asset_expr = f"""CASE WHEN evt_index != first_message THEN NULL
        WHEN value_raw = fees THEN last_token
        WHEN value_raw > fees AND fees > 0
            THEN struct({NATIVE_TOKEN} AS currency, value_raw - fees AS amount_raw) END"""
    return (
        parse_valid_events(events, "MessageSent")
        .withColumns(
            column_map(
                fees=wide_sum("fee", over(TX_KEY)),
                first_message=f"min(evt_index) {over(TX_KEY)}",
            )
        )
        .withColumns(column_map(fees=narrow("fees")))
        .transform(
            with_transaction, transactions, sender="from_address", value_raw="value_raw"
        )
        .transform(lookup, last_transfers, TX_KEY, last_token="cargo")
        .withColumns(
            column_map(
                cargo=bridged_asset_expr,
                currency_contract="cargo.currency",
                amount_raw="cargo.amount_raw",
                destination_chain="to_chain",
                fee_raw="fee",
            )
        )
    )


def bridge_sends(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Infer the asset bridged by each cross-chain message and compute its USD value.

    The asset is attributed only to a transaction's first message to avoid double counting.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(BRIDGE_SENDS)
    sends = infer_bridged_assets(
        inputs["decoded_events"], inputs["chain_transactions"], inputs["token_events"]
    )
    priced_sends = with_value(
        sends, load_tokens(inputs), load_prices(inputs), "currency_contract"
    )
    return run.merge(BRIDGE_SENDS, priced_sends)
