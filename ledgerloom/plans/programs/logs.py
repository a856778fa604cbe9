"""Swap hops decoded from Base64 router messages in transaction logs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map
from ledgerloom.functions.payloads import decode_u64_le, to_hex
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

LOG_HOPS = Table(
    "program_log_hops",
    """tx_id string, hop_number int, block_time timestamp_ntz, signer string, pool_key string,
    input_mint string, input_amount decimal(38,0), output_mint string,
    output_amount decimal(38,0)""",
    key=("tx_id", "hop_number"),
    partition_by=BY_MONTH,
)

KEY_BYTES, AMOUNT_BYTES = 32, 8

# Binary layout of a hop record: this tag followed by these fields (sizes in bytes).
HOP_TAG = b"swaphop1"
HOP_FIELDS = {
    "pool_key": KEY_BYTES,
    "input_mint": KEY_BYTES,
    "input_amount": AMOUNT_BYTES,
    "output_mint": KEY_BYTES,
    "output_amount": AMOUNT_BYTES,
}

_BASE64_LINE = r"^Program (?:data|log): ([A-Za-z0-9+/]+={0,2})\z"


def decode_hops(transactions: DataFrame) -> DataFrame:
    """Decode each log line containing a hop record into a row, skipping all other lines."""
    fields, offset = {}, len(HOP_TAG) + 1
    for name, size in HOP_FIELDS.items():
        key_hex = to_hex(f"substring(record, {offset}, {size})")
        fields[name] = key_hex if size == KEY_BYTES else decode_u64_le("record", offset)
        offset += size

    base64_payloads = (
        f"transform(log_messages, line -> regexp_extract(line, r'{_BASE64_LINE}', 1))"
    )
    records = f"transform(filter({base64_payloads}, text -> length(text) % 4 = 0), text -> unbase64(text))"
    hops = f"""filter({records}, record ->
        length(record) >= {offset - 1} AND startswith(record, X'{HOP_TAG.hex()}'))"""
    return (
        transactions.filter("success")
        .selectExpr(
            "tx_id", "block_time", "signer", f"posexplode({hops}) AS (position, record)"
        )
        .withColumns(column_map(hop_number="position + 1", **fields))
    )


def program_log_hops(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Decode the swap route from each router transaction's logs.

    The logs include every hop, even through pools with unsupported instruction formats.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        LOG_HOPS, decode_hops(run.recent(LOG_HOPS)["program_transactions"])
    )
