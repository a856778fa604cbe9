"""Randomized source tables with frequent key collisions, for fuzz testing.

Addresses, blocks and timestamps are sampled from small sets to produce hot keys and ties in every
sort order. Amounts reach and exceed 38 digits, timestamps are inconsistent with block numbers, and
some strings are deliberately malformed.
"""

import base64
import hashlib
import json
from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from ledgerloom.chains import (
    EVENT_KEY,
    NATIVE_PLACEHOLDER,
    TRACE_KEY,
    TX_KEY,
    ZERO_ADDRESS,
)
from ledgerloom.plans.routing.aggregators import SWAP_METHODS
from ledgerloom.plans.routing.order_books import FILL_SELECTOR
from ledgerloom.sources.events import EVENT_FIELDS
from tests.support.records import UNITS_PER_COIN, MAX_DECIMAL_38, address, call_data

CHAINS = ["alder"] * 9 + ["birch", "birch", "cedar", "rowan"]
BLOCKS = [5, 6, 1023, 1024, 70_000, 2**32 + 7]
BLOCK_TIMES = [
    datetime.fromisoformat(f"2024-{text}")
    for text in """01-31T23:59 02-02T12:00 02-20T00:00 02-20T05:30 02-29T11:00 03-01T00:00
    03-02T00:00 03-03T11:50""".split()
]
WALLETS = [address(0xA0 + i) for i in range(16)]
TOKENS = [address(0xB0 + i) for i in range(5)]
POOLS = [*TOKENS[:2], address(0xD0), address(0xD1)]
COLLECTIONS = POOLS[1:]
CATEGORIES = (
    """exchange treasury bridge dex_router nft_aggregator fee_wallet project_deployer
    deterministic_deployer staking_entity rollup_inbox rollup_verifier nft_aggregator treasury
    staking_entity""".split()
)
NAMES = [
    None,
    "",
    "birch",
    "fen_SWAP labs",
    'Öl, "Ltd."\r\n\\ ',
    "  padded  ",
    "ßig__x",
]
ACCOUNTS = ["Fee1", "fee1", "Acc2", "Acc3", None]
EVENT_NAMES = [
    *EVENT_FIELDS,
    *["OrderFulfilled"] * 9,
    *["TrancheExtended", "StakeDeposit", "AuctionTrade", "Settlement"] * 2,
]
SELECTORS = [*(method.selector for method in SWAP_METHODS), FILL_SELECTOR]
COMMITMENTS = [b"", b"one", b"two"]
INSCRIPTIONS = [
    b'{"p":"x-20","op":"mint","tick":"\xe6\x9c\xa8","amt":"0012"}',
    b'{"p":20,"op":"mint","tick":null,"amt":99999999999999999999999999999999999999}',
    b'{"op":"mint","amt":1e3}',
    b'{"op":"mint","amt":5.0}',
    b'{"op":"deploy","max": -0,"lim":0}',
    b'{"op":"deploy","max":"-1","lim":7,"amt":"3"} ',
    b'{"op":"mint","tick":"\xed\xa0\x80\xf0\x9f","amt":"1"}',
    b'{"op":"mint","amt":"1"}}',
    b'{"op":"mint","amt":"1",}',
    b'{"op":"mint","amt":"1"}\xff',
    b'{"op":"mint","amt":"1',
]
ABI_WORDS = [
    0,
    1,
    2,
    64,
    10**18 - 1,
    10**18,
    0xA1 << 152,
    2**255,
    0x4869 << 240,
    0x20 << 248,
    0x7F << 248,
]


class RandomSourceGenerator:
    """Generates seeded random rows for one set of source tables."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.block_times = {block: self.moment() for block in BLOCKS}
        self.places = self.rows(90, self.new_place, TX_KEY)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def usually(self, value, *alternatives):
        return self.pick(alternatives or [None]) if self.chance(0.08) else value

    def some(self, make_item: Callable, max_size: int) -> list:
        return [make_item() for _ in range(self.random.randint(0, max_size))]

    def rows(
        self, count: int, make_row: Callable, key: tuple, repeats: bool = False
    ) -> list[dict]:
        candidates = (make_row() for _ in range(count))
        distinct = list(
            {tuple(row[column] for column in key): row for row in candidates}.values()
        )
        rows = distinct + [row for row in distinct if repeats and self.chance(0.1)]
        self.random.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        minute = self.usually(
            self.pick(BLOCK_TIMES), datetime(2024, 3, 4), datetime(2024, 2, 7, 9)
        )
        return minute + timedelta(seconds=self.pick([0, 0, 13, 59]))

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(hours=self.pick([0, 0, 0, 1, 24, 25, 96]))

    def wallet(self) -> str:
        return self.usually(self.pick(WALLETS), ZERO_ADDRESS)

    def token(self) -> str:
        return self.usually(self.pick(TOKENS), ZERO_ADDRESS, NATIVE_PLACEHOLDER)

    def amount(self) -> str | None:
        typical = self.pick(
            [1, 1, 5, 15, UNITS_PER_COIN, 32 * 10**9, self.random.randrange(10**20)]
        )
        value = self.usually(typical, 0, -5, MAX_DECIMAL_38, 10**24, 10**37 + 1)
        return self.usually(
            str(value), "0", "007", "-0", None, "1" * 39, "1e3", "5\n", " 5", ""
        )

    def new_place(self) -> dict:
        block = self.pick(BLOCKS)
        return {
            "blockchain": self.pick(CHAINS),
            "tx_hash": f"0x{self.random.randrange(200):02x}",
            "block_number": block,
            "block_time": self.pick([self.block_times[block], self.moment()]),
            "tx_index": self.random.randrange(3),
        }

    def place(self) -> dict:
        """Return key and time columns for an event or trace, usually in an existing transaction."""
        tx_context = self.usually(
            self.pick(self.pick([self.places, self.places[:12]])), self.new_place()
        )
        block_time = self.usually(tx_context["block_time"], self.moment())
        evt_index = self.random.randrange(40)
        return tx_context | {
            "block_time": block_time,
            "loaded_at": self.arrival(block_time),
            "evt_index": evt_index,
        }

    def block(self) -> dict:
        def make_withdrawal() -> dict | None:
            amount = self.pick(
                [None, 5, 20 * 10**9 - 1, 20 * 10**9, 32 * 10**9, 33 * 10**9]
            )
            return self.usually(
                {
                    "validator_index": self.pick([0, 1, 2, 99, None]),
                    "amount_gwei": amount,
                }
            )

        def make_blob() -> dict | None:
            body = self.pick([None, b"", b"\0\0", b"\0\x01\0\x10\0", b"\x10\x01"])
            commitment = self.usually(self.pick(COMMITMENTS))
            return self.usually(
                {
                    "blob_index": self.pick(range(6)),
                    "commitment": commitment,
                    "body": body,
                }
            )

        return self.new_place() | {
            "block_hash": f"0x{self.random.getrandbits(64):x}",
            "miner": self.wallet(),
            "gas_used": 0,
            "base_fee_per_gas": self.usually(self.pick([7, 10**15])),
            "blob_base_fee": self.usually(self.pick([1, 10**15])),
            "withdrawals": self.usually(self.some(make_withdrawal, 6)),
            "blobs": self.usually(self.some(make_blob, 16)),
        }

    def payload(self) -> bytes:
        amount = self.usually(
            self.pick([0, 5, UNITS_PER_COIN]),
            MAX_DECIMAL_38,
            MAX_DECIMAL_38 + 1,
            2**128,
            2**256 - 1,
        )
        data = self.pick(
            [
                b"",
                b"\0\x01",
                call_data("0xa9059cbb", self.wallet(), amount),
                call_data("0x23b872dd", self.wallet(), self.wallet(), amount),
                call_data(
                    self.pick(SELECTORS), self.pick(TOKENS), self.wallet(), amount
                ),
                b"data:," + self.pick(INSCRIPTIONS),
            ]
        )
        return self.usually(data, data + b"\xab\xcd", data + b"\x1b\xcd", data[:-1])

    def transaction(self, place: dict) -> dict:
        def make_blob_hash() -> str | None:
            return self.usually(
                "0x01" + hashlib.sha256(self.pick(COMMITMENTS)).hexdigest()[2:]
            )

        return place | {
            "from_address": self.pick([*WALLETS[:3], self.wallet()]),
            "to_address": self.usually(self.pick([POOLS[1], self.wallet()])),
            "value_raw": self.pick([0, 1, 5, 15, UNITS_PER_COIN, MAX_DECIMAL_38]),
            "gas_limit": self.pick([0, 21_000, 10**7]),
            "gas_used": self.pick([21_000, 21_000, 10**6]),
            "gas_price": self.pick([0, 10**9, 10**15, self.random.randrange(10**11)]),
            "priority_fee_per_gas": self.pick([None, -1, 0, 10**14]),
            "l1_fee": self.pick([None, 10**13]),
            "success": self.chance(0.9),
            "call_data": self.payload(),
            "blob_hashes": self.pick([None, self.some(make_blob_hash, 2)]),
            "loaded_at": self.arrival(place["block_time"]),
        }

    def trace(self) -> dict:
        trace_type = self.pick(["call"] * 10 + ["create", "suicide"])
        call_type = self.usually("call", None, "delegatecall", "callcode", "staticcall")
        return self.place() | {
            "trace_index": self.random.randrange(400),
            "trace_address": self.some(lambda: self.pick([0, 1]), 3),
            "trace_type": trace_type,
            "call_type": call_type if trace_type == "call" else None,
            "from_address": self.wallet(),
            "to_address": self.usually(self.pick([self.wallet(), self.pick(POOLS)])),
            "contract_address": (
                None
                if trace_type == "call"
                else self.pick([*WALLETS[3:], *POOLS, None])
            ),
            "value_raw": self.usually(
                self.pick([0, 0, 10**9, 5 * 10**9, 32 * UNITS_PER_COIN]),
                MAX_DECIMAL_38,
                -1,
            ),
            "success": self.chance(0.9),
            "call_data": self.usually(self.payload()),
            "byte_code": self.pick([None, b"", b"\x60", b"\x60\x80"]),
            "method_signature": self.pick(
                [None, "sw_AP(a)", "addSwap()", "transfer", "(x)"]
            ),
        }

    def token_event(self) -> dict:
        standard, event_name = self.pick(
            [("erc20", "Transfer")] * 6
            + [("erc20", name) for name in ("Deposit", "Withdrawal", "Approval")]
            + [
                ("erc721", name)
                for name in ("Transfer", "Transfer", "Approval", "ApprovalForAll")
            ]
            + [
                ("erc1155", name)
                for name in ("TransferSingle", "TransferBatch", "ApprovalForAll")
            ]
        )
        return self.place() | {
            "contract_address": self.pick(
                TOKENS if standard == "erc20" else COLLECTIONS
            ),
            "token_standard": self.usually(standard, standard, "erc1155", "erc777"),
            "event_name": event_name,
            "from_address": self.usually(
                self.pick([self.wallet(), self.wallet(), ZERO_ADDRESS])
            ),
            "to_address": self.usually(self.wallet()),
            "amount_raw": self.amount(),
            "token_id": self.usually(self.identifier()),
            "token_ids": self.usually(
                self.some(lambda: self.usually(self.identifier()), 4)
            ),
            "amounts_raw": self.usually(self.some(self.amount, 4)),
            "approved": self.pick([True, False, None]),
        }

    def pool_creation(self) -> dict:
        token0, token1 = self.usually(self.random.sample(TOKENS[:4], 2), TOKENS[:1] * 2)
        return self.place() | {
            "pool_address": self.pick(POOLS),
            "project": self.pick(["fen", "fen", "a/b=c %1", "", "007"]),
            "pool_version": self.usually(self.pick("23"), "4"),
            "factory_address": self.wallet(),
            "token0": token0,
            "token1": token1,
            "fee_ppm": self.pick([None, 500]),
            "amount_decimals": self.pick([None, None, 6]),
        }

    def swap(self) -> dict:
        amounts = [self.usually(self.pick("0111"), self.amount()) for _ in range(4)]
        return self.place() | {
            "contract_address": self.usually(self.pick(POOLS), address(0xDF)),
            "sender": self.wallet(),
            "recipient": self.usually(address(0x1000 + self.random.randrange(60))),
            **dict(
                zip(["amount0_in", "amount1_in", "amount0_out", "amount1_out"], amounts)
            ),
            "amount0": self.usually(
                self.pick(["-1", "1", "0"]), self.amount(), str(-MAX_DECIMAL_38)
            ),
            "amount1": self.usually(self.pick(["-1", "0", "0"]), self.amount()),
            "tick": self.usually(self.tick(), None, 887_273),
        }

    def tick(self) -> int:
        return self.pick([-887_272, -4096, -513, -1, 0, 511, 512, 600, 40_000])

    def identifier(self) -> str:
        return self.pick(
            ["1", "1", "2", "01", "9" * 78, str(self.random.randrange(40))]
        )

    def order_item(self) -> dict | None:
        item_type = self.usually(self.pick("00122223"), "7")
        is_nft = item_type in "23"
        item = {
            "itemType": item_type,
            "token": self.pick(
                COLLECTIONS if is_nft else [ZERO_ADDRESS, self.pick(TOKENS)]
            ),
            "identifier": self.identifier(),
            "amount": self.usually(
                "1" if is_nft else str(self.random.randrange(10**19)), "x", "-9"
            ),
            "recipient": self.wallet(),
        }
        return self.usually(
            {name: value for name, value in item.items() if self.chance(0.97)}
        )

    def request(self) -> str:
        hex_data = "".join(self.some(lambda: f"{self.pick(ABI_WORDS):064x}", 9))
        fields = {
            "revocable": self.pick([True, False, "true", None]),
            "expirationTime": self.pick([0, 1, 2**32 - 1, 2**32, "12", -4]),
            "data": self.usually(
                "0x" + self.pick([hex_data, hex_data.upper(), hex_data + "ab"]),
                "0xa",
                5,
            ),
        }
        request_json = json.dumps({"data": self.pick([fields, json.dumps(fields)])})
        return self.usually(request_json, request_json[:-1], "{}")

    def field(self, name: str, field_type: str):
        choices = {
            "tranche": "12",
            "newTranche": "12",
            "rateMode": "123",
            "support": "01123",
            "isLong": ["true", "false", "no"],
            "success": ["true", "True"],
            "side": ["src", "dst", "mid"],
            "series": ["pool", "reserved", "short", "long"],
            "selector": ["0x2e1a7d4d", "0x095ea7b3", "0x01"],
            "feed": ["A / B", "A / B / C", "A/B", ""],
            "onlyTo": [ZERO_ADDRESS] * 4 + WALLETS[:1],
            "credentials": ["0x01" + "ab" * 31, "0x01", WALLETS[8]],
            "schema": [
                "uint8 a, string b,bool c,int d",
                "address a,,x  y,bytes32 b, string, string c",
            ],
            "decimals": ["0", "8", "38", "39", "-1"],
            "quantity": ["0", "1", "3", "10001"],
            "feePpm": ["0", "500", "1000000", "1000001", "-1"],
            "endTime": ["1709467200", "1709467201", "5"],
            "unlockTime": ["0", "1709251200", "1730000000", str(MAX_DECIMAL_38)],
            "liquidity": ["5", "7", "-5", str(MAX_DECIMAL_38), str(-MAX_DECIMAL_38)],
        }
        if name in choices:
            return self.pick(choices[name])
        if name == "orders":
            order_fields = ("sellAmount", "buyAmount", "validTo", "flags")
            return self.some(
                lambda: self.usually({field: self.amount() for field in order_fields}),
                4,
            )
        if field_type == "list":
            return self.some(self.order_item, 4)
        if name.startswith("tick"):
            return str(self.usually(self.tick(), MAX_DECIMAL_38, -MAX_DECIMAL_38))
        if field_type == "raw":
            return self.amount()
        if name == "request":
            return self.request()
        if name.lower().endswith(("token", "reserve")):
            return self.token()
        if name.lower().endswith(("id", "hashlock")):
            return self.identifier()
        return self.pick([WALLETS[0], self.wallet()])

    def decoded_event(self) -> dict:
        event_name = self.pick(EVENT_NAMES)
        field_specs = (spec.partition(":") for spec in EVENT_FIELDS[event_name].split())
        extra_params = self.usually(
            {}, {"repayer": "x", "amount": "3", "lender": "y", "note": {"a": [1]}}
        )
        params = extra_params | {
            field: self.field(field, field_type) for field, _, field_type in field_specs
        }
        params_json = json.dumps(params, ensure_ascii=False)
        wrong_type_json = json.dumps(params | {self.pick(list(params)): 12})
        event_context = self.place()
        if event_name == "IndexState":
            event_context["block_time"] = max(
                event_context["block_time"], BLOCK_TIMES[-2] - timedelta(minutes=2)
            )
        return event_context | {
            "contract_address": self.pick(POOLS[1:]),
            "project": self.pick(["fen", "a/b=c %1", ""]),
            "event_name": event_name,
            "params": self.usually(
                params_json,
                None,
                params_json[:-1],
                f"{params_json}}}",
                f"[{params_json}]",
                wrong_type_json,
            ),
        }

    def balance_reading(self) -> dict:
        standard = self.pick(["native", "erc20", "erc20", "erc721", "erc1155", "other"])
        return self.place() | {
            "wallet_address": self.pick(WALLETS[:3]),
            "token_standard": standard,
            "token_address": (
                None if standard == "native" else self.usually(self.pick(TOKENS))
            ),
            "token_id": (
                self.identifier() if standard in ("erc721", "erc1155") else None
            ),
            "balance_raw": self.pick(["0", self.amount(), self.amount()]),
        }

    def program_transaction(self) -> dict:
        def make_instruction() -> dict | None:
            fields = {
                "outer_index": self.usually(0, 1, None),
                "inner_index": self.pick([None, 1, 2, 3, 4]),
                "program_id": self.pick(ACCOUNTS),
                "action_name": self.pick(
                    ["swap", "swap", "delegate", "split", *["transfer"] * 5]
                ),
                "from_account": self.pick(ACCOUNTS),
                "to_account": self.pick(ACCOUNTS),
                "mint": self.pick(ACCOUNTS),
                "amount": self.random.randrange(99),
            }
            return self.usually(fields)

        def make_account_activity() -> dict | None:
            pre_balance, post_balance = (
                self.pick([None, 0, 5, 2**63 - 1, -3]) for _ in range(2)
            )
            entry = {"address": self.pick(ACCOUNTS), "mint": self.pick([None, "M"])}
            return self.usually(
                entry | {"pre_balance": pre_balance, "post_balance": post_balance}
            )

        def make_log_message() -> str | None:
            record = self.usually(b"swaphop1", b"swaphop2") + self.random.randbytes(114)
            encoded = base64.b64encode(
                record[: self.pick([119, 120, 121, 122])]
            ).decode()
            encoded = self.usually(
                encoded, encoded.rstrip("="), f"{encoded}\n", f" {encoded}", "====", ""
            )
            return self.usually(
                f"Program {self.pick(['data', 'log', 'return'])}: {encoded}"
            )

        tx_context = self.new_place()
        return tx_context | {
            "tx_id": tx_context["tx_hash"],
            "block_slot": tx_context["block_number"],
            "signer": self.usually("fee1", "Fee1"),
            "success": self.chance(0.9),
            "account_keys": [],
            "instructions": self.some(make_instruction, 20),
            "log_messages": self.usually(self.some(make_log_message, 4)),
            "account_activity": self.some(make_account_activity, 12),
        }

    def quote(self) -> dict:
        is_native = self.chance(0.2)
        recent_minute = datetime(2024, 3, 3, 10, 58) + timedelta(
            minutes=self.random.randrange(66)
        )
        minute = self.usually(self.pick(BLOCK_TIMES), recent_minute)
        price = round(self.random.uniform(0.5, 900), 3)
        return {
            "price_minute": minute,
            "blockchain": None if is_native else self.usually(self.pick(CHAINS)),
            "contract_address": (
                None if is_native else self.usually(self.pick(TOKENS[1:]))
            ),
            "symbol": self.pick(["ALD", "ALD", "CED", "LAR"]),
            "decimals": self.pick([None, 6]),
            "price": self.usually(price, 0.0, -1.0, float("inf"), float("nan")),
            "loaded_at": self.arrival(minute),
        }

    def untidy(self, hex_address: str) -> str:
        return self.pick([hex_address, hex_address.upper(), f" {hex_address}  "])

    def listing(self, listing_id: int) -> dict:
        return {
            "listing_id": listing_id,
            "blockchain": self.pick(CHAINS[6:]),
            "contract_address": self.untidy(self.pick([*TOKENS[:4], POOLS[2]])),
            "token_standard": "erc20",
            "symbol": self.usually(self.pick(["aB", "Ab", "ÉZ", "z", "ALD"]), None, ""),
            "decimals": self.usually(self.pick([0, 6, 18])),
            "token_name": self.pick(NAMES),
            "list_source": self.pick(
                ["automated", "automated", "static", "static", "trusted"]
            ),
            "created_at": self.pick(BLOCK_TIMES[:2]),
        }

    def known_addresses(self) -> list[dict]:
        entries = [
            (chain, self.untidy(wallet), category)
            for chain in ("alder", "birch", "birch")
            for wallet, category in zip(WALLETS, CATEGORIES)
        ]
        entries += [
            ("larch", " Fee1", "bot_fee_wallet"),
            ("larch", "Acc3", "bot_fee_wallet"),
        ]
        return [
            {
                "entry_id": entry_id,
                **dict(zip(["blockchain", "address", "category"], entry)),
                "owner_name": self.pick(NAMES),
                "label_name": self.pick(NAMES),
                "data_marker": self.pick([None, None, "abcd", "bcd", "01"]),
                "added_on": self.pick(BLOCK_TIMES[:2]).date(),
            }
            for entry_id, entry in enumerate(entries)
        ]


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    gen = RandomSourceGenerator(seed)
    balance_key = (
        "blockchain",
        "wallet_address",
        "token_standard",
        "token_address",
        "token_id",
    )
    price_key = ("blockchain", "contract_address", "symbol")
    return {
        "chain_blocks": gen.rows(30, gen.block, ("blockchain", "block_number")),
        "chain_transactions": [
            gen.transaction(tx_context) for tx_context in gen.places
        ],
        "chain_traces": gen.rows(1200, gen.trace, TRACE_KEY),
        "token_events": gen.rows(900, gen.token_event, EVENT_KEY, repeats=True),
        "pool_creations": gen.rows(30, gen.pool_creation, EVENT_KEY, repeats=True),
        "swap_events": gen.rows(700, gen.swap, EVENT_KEY, repeats=True),
        "decoded_events": gen.rows(5000, gen.decoded_event, EVENT_KEY, repeats=True),
        "balance_readings": gen.rows(
            300, gen.balance_reading, (*balance_key, "block_number"), True
        ),
        "program_transactions": gen.rows(80, gen.program_transaction, ("tx_id",)),
        "minute_prices": gen.rows(
            300, gen.quote, (*price_key, "price_minute"), repeats=True
        ),
        "token_listings": [gen.listing(listing_id) for listing_id in range(36)],
        "known_addresses": gen.known_addresses(),
    }
