"""USD-priced token transfers from a stream of token events."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import literal
from ledgerloom.functions.times import truncate_to_minute
from ledgerloom.plans.prices.valuation import minute_prices
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.plans.transfers.movements import price_transfers
from ledgerloom.run import Run
from ledgerloom.sources.records import extract_erc20_transfers
from ledgerloom.storage.table import BY_MONTH_DAY, Table
from ledgerloom.streaming.runner import await_streams, open_stream, start_stream

STREAMED_TRANSFERS = Table(
    "stream_token_transfers",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    contract_address string, from_address string, to_address string, symbol string, amount double,
    amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH_DAY,
)


def stream_token_transfers(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Price, deduplicate and store a stream of token transfers.

    Duplicates can arrive arbitrarily late, so each transfer is checked against its day partition
    in the target table. Streaming state would have to retain every key indefinitely.
    """
    run = Run(spark, source_dir, **options)
    transfers_table = run.stored(STREAMED_TRANSFERS)
    tokens = load_tokens(run.history(STREAMED_TRANSFERS))
    price_feed = run.source("minute_prices")

    def process_batch(events: DataFrame, _: int) -> None:
        start_time, end_time = events.selectExpr(
            truncate_to_minute("min(block_time)"), "max(block_time)"
        ).first()
        quotes = price_feed.filter(
            f"price_minute BETWEEN {literal(start_time)} AND {literal(end_time)}"
        )
        transfers = extract_erc20_transfers(events).distinct()
        transfers_table.insert_new(
            price_transfers(transfers, tokens, minute_prices(quotes))
        )

    stream = open_stream(run, "token_events", files_per_batch)
    await_streams(start_stream(run, STREAMED_TRANSFERS, stream, process_batch))
    return transfers_table.read()
