"""Factories for synthetic source records, with defaults for the columns a test omits."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.schemas import SOURCE_SCHEMAS

NOON = datetime(2024, 2, 10, 12)
UNITS_PER_COIN = 10**18
MAX_DECIMAL_38 = 10**38 - 1


def address(number: int) -> str:
    return f"0x{number:040x}"


def call_data(selector: str, *arguments: int | str) -> bytes:
    words = (
        int(argument, 16) if isinstance(argument, str) else argument
        for argument in arguments
    )
    return bytes.fromhex(selector[2:]) + b"".join(word.to_bytes(32) for word in words)


def _make_block_row(defaults: dict, changes: dict) -> dict:
    row = {
        "blockchain": "alder",
        "tx_hash": "0xa1",
        "block_number": 100,
        "block_time": NOON,
    }
    row |= defaults | changes
    return {"loaded_at": row["block_time"]} | row


def transaction(**changes) -> dict:
    defaults = {
        "tx_index": 0,
        "from_address": address(1),
        "to_address": address(2),
        "value_raw": 0,
    }
    defaults |= {"gas_limit": 90_000, "gas_used": 50_000, "gas_price": 10**9}
    return _make_block_row(defaults | {"success": True, "call_data": b""}, changes)


def trace(
    index: int, path: list[int], caller: str, callee: str | None, **changes
) -> dict:
    defaults = {
        "tx_index": 0,
        "trace_index": index,
        "trace_address": path,
        "trace_type": "call",
    }
    defaults |= {"call_type": "call", "from_address": caller, "to_address": callee}
    return _make_block_row(
        defaults | {"value_raw": 0, "success": True, "call_data": b""}, changes
    )


def token_event(
    index: int, token: str, sender: str | None, receiver: str | None, **changes
) -> dict:
    defaults = {
        "evt_index": index,
        "contract_address": token,
        "token_standard": "erc20",
    }
    defaults |= {
        "event_name": "Transfer",
        "from_address": sender,
        "to_address": receiver,
    }
    return _make_block_row(defaults, changes)


def event(index: int, name: str, params: dict | str | None, **changes) -> dict:
    """Build a decoded event row. Top-level integers in ``params`` are serialized as strings."""
    if isinstance(params, dict):
        params = json.dumps(
            {k: str(v) if type(v) is int else v for k, v in params.items()}
        )
    defaults = {
        "evt_index": index,
        "contract_address": address(0xC0),
        "project": "sample",
    }
    return _make_block_row(defaults | {"event_name": name, "params": params}, changes)


def pool(pool_address: str, token0: str, token1: str, **changes) -> dict:
    defaults = {"evt_index": 0, "pool_address": pool_address, "project": "sample"}
    defaults |= {"pool_version": "3", "factory_address": address(0xFA)}
    return _make_block_row(defaults | {"token0": token0, "token1": token1}, changes)


def swap(index: int, pool_address: str, **changes) -> dict:
    defaults = {
        "evt_index": index,
        "contract_address": pool_address,
        "sender": address(1),
    }
    return _make_block_row(defaults | {"amount0": "-5", "amount1": "7"}, changes)


def balance_reading(wallet: str, balance: int | str | None, **changes) -> dict:
    defaults = {"wallet_address": wallet, "token_standard": "native"}
    return _make_block_row(
        defaults | {"balance_raw": None if balance is None else str(balance)}, changes
    )


def quote(price: float, token: str | None = None, **changes) -> dict:
    """Build a price quote row for ``token``, or for the native coin if ``token`` is None."""
    row = {
        "price_minute": NOON,
        "blockchain": token and "alder",
        "contract_address": token,
    }
    row |= {"symbol": "TKN" if token else "ALD", "price": price} | changes
    return {"loaded_at": row["price_minute"]} | row


def listing(listing_id: int, token: str, **changes) -> dict:
    row = {"listing_id": listing_id, "blockchain": "alder", "contract_address": token}
    row |= {"token_standard": "erc20", "symbol": f"T{listing_id}", "decimals": 0}
    return row | {"list_source": "automated", "created_at": NOON} | changes


def known_address_row(
    entry_id: int, known_address: str, category: str, **changes
) -> dict:
    row = {"entry_id": entry_id, "blockchain": "alder", "address": known_address}
    row |= {
        "category": category,
        "owner_name": f"Owner {entry_id}",
        "added_on": NOON.date(),
    }
    return row | changes


def arrow_table(ddl: str, rows: list[dict] | list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SOURCE_SCHEMAS[name], rows), path)


def write_sources(folder: Path, **tables: list[dict]) -> Path:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SOURCE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def copy_sources_as_of(source_dir: Path, folder: Path, as_of: datetime) -> Path:
    """Copy the source tables to ``folder``, keeping only rows ingested at or before ``as_of``."""
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        time_columns = [
            column
            for column in ("loaded_at", "block_time")
            if column in table.column_names
        ]
        snapshot = (
            table.filter(pc.field(time_columns[0]) <= as_of) if time_columns else table
        )
        pq.write_table(snapshot, folder / f"{name}.parquet")
    return folder
