"""Chain constants shared by the jobs: native coins, special addresses, keys and sort orders."""

from typing import NamedTuple


class NativeCoin(NamedTuple):
    symbol: str
    decimals: int


NATIVE_COINS = {
    "alder": NativeCoin("ALD", 18),
    "birch": NativeCoin("ALD", 18),
    "cedar": NativeCoin("CED", 18),
    "larch": NativeCoin("LAR", 9),
}

# The chain whose transactions are lists of program instructions instead of call trees.
PROGRAM_CHAIN = "larch"

# Sender of mints and recipient of burns. As a token address, it denotes the chain's native coin.
ZERO_ADDRESS = "0x" + "0" * 40
# Alternative address that some protocols use for the native coin.
NATIVE_PLACEHOLDER = "0x" + "e" * 40

BLOCK_KEY = ("blockchain", "block_number")
TX_KEY = ("blockchain", "tx_hash")
EVENT_KEY = (*TX_KEY, "evt_index")
TRACE_KEY = (*TX_KEY, "trace_index")

TX_ORDER = ("block_number", "tx_index", "tx_hash")
EVENT_ORDER = ("block_number", "evt_index", "tx_hash")
TRACE_ORDER = (*TX_ORDER, "trace_index")

# Key, block and timestamp columns common to every event table.
EVENT_HEADER = (*EVENT_KEY, "block_number", "block_time")
