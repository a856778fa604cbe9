"""NFT transfers and approvals."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY
from ledgerloom.functions.amounts import raw, parse_raw_amount
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.records import with_transaction
from ledgerloom.storage.table import BY_CHAIN_MONTH, Table

NFT_TRANSFERS = Table(
    "nft_transfers",
    """blockchain string, tx_hash string, evt_index int, token_id string, amount decimal(38,0),
    block_number bigint, block_time timestamp_ntz, contract_address string, token_standard string,
    transfer_type string, from_address string, to_address string, executed_by string""",
    key=(*EVENT_KEY, "token_id", "amount"),
    partition_by=BY_CHAIN_MONTH,
)
NFT_APPROVALS = Table(
    "nft_approvals",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    contract_address string, token_standard string, owner_address string, operator_address string,
    approval_for_all boolean, token_id string, approved boolean""",
    key=EVENT_KEY,
    partition_by=BY_CHAIN_MONTH,
)

# Batch amounts at or above this limit indicate a fungible ERC-1155 token rather than an NFT.
BATCH_AMOUNT_LIMIT = 2**31

_ITEMS = f"""IF(event_name = 'TransferBatch',
    filter(
        zip_with(token_ids, amounts_raw,
            (id, text) -> named_struct('token_id', id, 'amount', {parse_raw_amount("text")})),
        item -> item.token_id IS NOT NULL
            AND item.amount > 0 AND item.amount < {BATCH_AMOUNT_LIMIT}),
    array(named_struct(
        'token_id', token_id,
        'amount', IF(token_standard = 'erc721', {raw("1")}, {parse_raw_amount("amount_raw")}))))"""


def explode_nft_transfers(
    token_events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Explode single and batch transfer events into one row per transferred item."""
    return (
        token_events.filter(
            """token_standard = 'erc721' AND event_name = 'Transfer'
            OR token_standard = 'erc1155' AND event_name IN ('TransferSingle', 'TransferBatch')"""
        )
        .selectExpr(
            *EVENT_HEADER,
            "contract_address",
            "token_standard",
            "IF(event_name = 'TransferBatch', 'batch', 'single') AS transfer_type",
            "from_address",
            "to_address",
            f"inline({_ITEMS})",
        )
        .transform(with_transaction, transactions, executed_by="from_address")
        .distinct()
    )


def extract_approvals(token_events: DataFrame) -> DataFrame:
    """Extract ``Approval`` and ``ApprovalForAll`` events into a common schema."""
    is_approval_for_all = "event_name = 'ApprovalForAll'"
    return (
        token_events.filter(f"""token_standard = 'erc721' AND event_name = 'Approval'
            OR token_standard IN ('erc721', 'erc1155') AND {is_approval_for_all}""")
        .select(
            *EVENT_KEY,
            "block_time",
            "contract_address",
            "token_standard",
            *aliased_columns(
                owner_address="from_address",
                operator_address="to_address",
                approval_for_all=is_approval_for_all,
                token_id=f"IF({is_approval_for_all}, NULL, token_id)",
                approved=f"IF({is_approval_for_all}, approved, true)",
            ),
        )
        .distinct()
    )


def load_nft_transfers(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        NFT_TRANSFERS,
        lambda: explode_nft_transfers(
            inputs["token_events"], inputs["chain_transactions"]
        ),
    )


def nft_transfers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the NFT transfers table, with batch transfers exploded into one row per item.

    Mints, floor prices and router discovery are derived from this table.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(NFT_TRANSFERS, load_nft_transfers(run.recent_days(NFT_TRANSFERS)))


def nft_approvals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the table of transfer approvals granted or revoked by NFT owners.

    Approvals are required by marketplaces, but can also be abused to steal tokens.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        NFT_APPROVALS, extract_approvals(run.recent(NFT_APPROVALS)["token_events"])
    )
