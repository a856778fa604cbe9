"""Expected job results, computed with cross-check SQL or, where SQL is insufficient, Python."""

import json
import math
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from pathlib import Path

from ledgerloom.crosscheck import build_crosscheck_sql
from tests.support.compare import Rows, run_sql
from tests.support.records import copy_sources_as_of

# The sample tables contain no matching sandwich attacks, so these jobs use handwritten test data.
JOBS_NOT_IN_SAMPLES = ("program_sandwiches", "program_sandwich_victims")


def _find_cycle_end(route: Rows, start: int) -> int | None:
    """Return the exclusive end index of the cycle beginning at ``start``, or None.

    Tries every split into chained trades followed by closing trades, longest chain first.
    """
    sold = [trade["token_sold_address"] for trade in route]
    bought = [trade["token_bought_address"] for trade in route]
    for closing_start in reversed(range(start + 2, len(route))):
        if all(sold[i] == bought[i - 1] for i in range(start + 1, closing_start)):
            for end in range(len(route), closing_start, -1):
                if all(token == sold[start] for token in bought[closing_start:end]):
                    return end
    return None


def _find_trade_cycles(trades: Rows) -> Iterator[Rows]:
    net_flow = Counter()
    for trade in trades:
        net_flow[trade["token_bought_address"]] += int(trade["token_bought_amount_raw"])
        net_flow[trade["token_sold_address"]] -= int(trade["token_sold_amount_raw"])
    route = [
        t
        for t in trades
        if min(net_flow[t["token_bought_address"]], net_flow[t["token_sold_address"]])
        >= 0
    ]
    start = 0
    while start < len(route):
        if end := _find_cycle_end(route, start):
            yield route[start:end]
        start = end or start + 1


def arbitrages(source_dir: Path) -> Rows:
    sql = f"{build_crosscheck_sql('dex_base_trades')} ORDER BY blockchain, tx_hash, evt_index"
    detail_columns = (
        """pool_address token_sold_address token_bought_address token_sold_amount_raw
        token_bought_amount_raw tx_from""".split()
    )
    return [
        {name: trade[name] for name in ("blockchain", "tx_hash", "evt_index")}
        | {"loop_number": loop_number, "step_number": step_number}
        | {name: trade[name] for name in detail_columns}
        for _, trades in groupby(
            run_sql(sql, source_dir), lambda t: (t["blockchain"], t["tx_hash"])
        )
        for loop_number, cycle in enumerate(_find_trade_cycles(list(trades)), 1)
        for step_number, trade in enumerate(cycle, 1)
    ]


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _parse_inscription(text: str) -> dict:
    try:
        body = json.loads(
            text,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        body = {}

    def get_string(field: str) -> str | None:
        return body[field] if type(body.get(field)) is str else None

    def get_quantity(field: str, operation: str) -> Decimal | None:
        is_valid = get_string("op") == operation and re.fullmatch(
            "[0-9]{1,38}", str(body.get(field))
        )
        return Decimal(body[field]) if is_valid else None

    return {
        "full_inscription": text,
        "inscription_standard": get_string("p"),
        "operation": get_string("op"),
        "symbol": get_string("tick"),
        "amount": get_quantity("amt", "mint"),
        "max_supply": get_quantity("max", "deploy"),
        "mint_limit": get_quantity("lim", "deploy"),
    }


def inscriptions(source_dir: Path) -> Rows:
    sql = """SELECT blockchain, tx_hash, block_time, from_address, call_data
        FROM chain_transactions WHERE success"""
    payloads = [(row.pop("call_data"), row) for row in run_sql(sql, source_dir)]
    return [
        row
        | _parse_inscription(payload.removeprefix(b"data:,").decode(errors="replace"))
        for payload, row in payloads
        if payload.startswith(b'data:,{"')
    ]


def auction_trades(source_dir: Path) -> Rows:
    trades = run_sql(build_crosscheck_sql("auction_fills"), source_dir)
    for trade in trades:
        sold, bought, sell_limit, buy_limit = map(int, trade.pop("amounts"))
        trade["surplus_usd"] = None
        if trade["usd_value"] is not None and bought * sell_limit:
            surplus_ratio = Fraction(
                bought * sell_limit - sold * buy_limit, bought * sell_limit
            )
            trade["surplus_usd"] = trade["usd_value"] * surplus_ratio
    return trades


def event_param_members(source_dir: Path) -> Rows:
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    members = []
    for event in run_sql("SELECT DISTINCT * FROM decoded_events", source_dir):
        try:
            params = dict(json.loads(event["params"]).items())
        except (AttributeError, TypeError, ValueError):
            continue
        members += (
            {
                **{
                    column: event[column]
                    for column in ("blockchain", "tx_hash", "evt_index")
                },
                "member_name": name,
                **{
                    column: event[column]
                    for column in ("block_time", "project", "event_name")
                },
                "value_type": json_types.get(type(value), "number"),
                "text_value": value if isinstance(value, str) else None,
                "list_length": len(value) if isinstance(value, list) else None,
            }
            for name, value in params.items()
        )
    return members


def token_sector_refresh(source_dir: Path) -> Rows:
    """Return the totals from a full rebuild over the source rows available at each run time."""
    run_totals = []
    for month, day in ((2, 22), (3, 2), (3, 3)):
        run_time = datetime(2024, month, day, 12)
        with tempfile.TemporaryDirectory() as tmp_dir:
            snapshot_dir = copy_sources_as_of(Path(source_dir), Path(tmp_dir), run_time)
            totals = run_sql(build_crosscheck_sql("token_sector_totals"), snapshot_dir)
        run_totals += ({"run_time": run_time} | row for row in totals)
    return run_totals


BRUTE_FORCE_JOBS = {
    "event_param_members": event_param_members,
    "token_sector_refresh": token_sector_refresh,
    "dex_atomic_arbitrages": arbitrages,
    "inscriptions": inscriptions,
    "auction_trades": auction_trades,
}
