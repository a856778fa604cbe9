"""Data quality tests for the raw tables, keyed by table name and test name."""

from ledgerloom.chains import BLOCK_KEY, EVENT_KEY, TX_KEY, ZERO_ADDRESS
from ledgerloom.functions.amounts import parse_raw_amount
from ledgerloom.quality.checks import (
    RowConditionTest,
    ForeignKeyTest,
    UniqueKeyTest,
    accepted_values,
    forbidden_value,
    in_range,
    not_null,
)

SOURCE_TESTS = {
    "swap_events": {
        "swap_key_unique": UniqueKeyTest(EVENT_KEY),
        "swap_recipient_filled": not_null("recipient"),
        "swap_pool_known": ForeignKeyTest(
            "pool_creations",
            {"blockchain": "blockchain", "contract_address": "pool_address"},
        ),
    },
    "token_events": {
        "token_standard_accepted": accepted_values(
            "token_standard", ["erc20", "erc721", "erc1155"]
        ),
        "token_amount_usable": RowConditionTest(
            f"amount_raw IS NOT NULL AND ({parse_raw_amount('amount_raw')} >= 0) IS NOT TRUE"
        ),
        "token_recipient_not_zero": forbidden_value("to_address", ZERO_ADDRESS),
        "token_transaction_known": ForeignKeyTest(
            "chain_transactions", {name: name for name in TX_KEY}
        ),
    },
    "chain_transactions": {
        "transaction_block_known": ForeignKeyTest(
            "chain_blocks", {name: name for name in BLOCK_KEY}
        ),
        "transaction_gas_in_range": in_range("gas_used", 0, "gas_limit"),
    },
}
