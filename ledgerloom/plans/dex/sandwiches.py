"""Detect sandwich attacks: a front-run and a back-run around a victim in the same block and pool.

Detection uses window functions to avoid a self-join. A *lane* is one trade direction within a pool
and block. Each trade is exploded into two rows: one in its own lane, where it can be a front-run or
a victim, and one in the opposite lane, where it can be a back-run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import BLOCK_KEY, EVENT_KEY
from ledgerloom.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    column_map,
    aliased_columns,
    over,
)
from ledgerloom.operators.reshape import unfold
from ledgerloom.plans.dex.trades import load_trades
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

_TRADE_SCHEMA = """blockchain string, tx_hash string, evt_index int, block_number bigint,
    pool_address string, tx_from string, token_bought_address string, token_sold_address string,
    amount_usd double"""

SANDWICHES = Table(
    "dex_sandwiches",
    f"{_TRADE_SCHEMA}, is_front boolean, is_back boolean",
    extra="block_time timestamp_ntz",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
SANDWICHED = Table(
    "dex_sandwiched",
    f"{_TRADE_SCHEMA}, is_victim boolean",
    extra="block_time timestamp_ntz",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

_BLOCK_POOL_KEY = (*BLOCK_KEY, "pool_address")
_LANE_KEY = (*_BLOCK_POOL_KEY, "lane")
_SENDER_LANE_KEY = (*_LANE_KEY, "tx_from")
_TRADE_COLUMNS = (
    *_BLOCK_POOL_KEY,
    "tx_hash",
    "evt_index",
    "block_time",
    "tx_from",
    "token_bought_address",
    "token_sold_address",
    "amount_usd",
)


def _explode_into_lanes(trades: DataFrame) -> DataFrame:
    return unfold(
        trades,
        {"opens": "true", "lane": "array(token_bought_address, token_sold_address)"},
        {"opens": "false", "lane": "array(token_sold_address, token_bought_address)"},
    )


def _with_extreme_over_other_transactions(
    entries: DataFrame, name: str, extreme: str, value: str
) -> DataFrame:
    """Add the ``min`` or ``max`` of a value over the sender's other transactions in the lane.

    Rows get the sender's overall min or max, unless it comes from their own transaction, in which
    case it is recomputed without that transaction.
    """
    sender_window = over(_SENDER_LANE_KEY)
    candidate = f"IF({value} IS NULL, NULL, struct({value} AS value, tx_hash))"
    second_best = (
        f"{extreme}(IF(tx_hash != _best.tx_hash, {value}, NULL)) {sender_window}"
    )
    return (
        entries.withColumns(column_map(_best=f"{extreme}({candidate}) {sender_window}"))
        .withColumns(
            column_map(
                **{name: f"IF(tx_hash != _best.tx_hash, _best.value, {second_best})"}
            )
        )
        .drop("_best")
    )


def flag_attacks(trades: DataFrame) -> DataFrame:
    """Flag front-runs and back-runs, keeping only pools and blocks with at least three trades.

    All columns of ``trades`` are passed through, so select only the required ones first.
    """
    candidate_trades = (
        trades.selectExpr("*", f"count(*) {over(_BLOCK_POOL_KEY)} AS neighbours")
        .filter("neighbours >= 3")
        .drop("neighbours")
    )
    # In descending event order, the row before a sender change is the nearest later trade by a
    # different sender.
    descending_window = over([*_LANE_KEY, "opens"], ["evt_index DESC"])
    other_sender_index = f"IF(lag(tx_from) {descending_window} != tx_from, lag(evt_index) {descending_window}, NULL)"
    min_closing_index = (
        "IF(opens AND victim IS NOT NULL, greatest(victim, evt_index + 2L), NULL)"
    )
    return (
        _explode_into_lanes(candidate_trades)
        .withColumns(column_map(stranger=other_sender_index))
        .withColumns(column_map(victim=f"min(stranger) {descending_window}"))
        .withColumns(column_map(first_close=min_closing_index))
        .transform(
            _with_extreme_over_other_transactions,
            "last_back",
            "max",
            "IF(opens, NULL, evt_index)",
        )
        .transform(
            _with_extreme_over_other_transactions, "closable_from", "min", "first_close"
        )
        .groupBy(*trades.columns)
        .agg(
            *aliased_columns(
                is_front="count_if(first_close <= last_back) > 0",
                is_back="count_if(NOT opens AND closable_from <= evt_index) > 0",
            )
        )
    )


def find_sandwiches(trades: DataFrame) -> DataFrame:
    """Return the trades that are the front-run or back-run of at least one attack."""
    return flag_attacks(trades.select(*_TRADE_COLUMNS)).filter("is_front OR is_back")


def find_sandwiched(trades: DataFrame) -> DataFrame:
    """Return the trades that fall within an attack, with an ``is_victim`` flag."""
    return find_trades_within_attacks(flag_attacks(trades.select(*_TRADE_COLUMNS)))


def find_trades_within_attacks(flagged_trades: DataFrame) -> DataFrame:
    """Return the trades between an attack trade and its sender's later, opposite attack trade.

    Only the widest interval (``bracket``) per opening trade matters. Within a lane, ``widest`` is
    the interval with the highest end index so far, and ``overlap`` is the highest index covered by
    the intervals of two different senders.
    """
    closing_index = "IF(NOT opens AND (is_front OR is_back), evt_index, NULL)"
    attack_interval = """IF((is_front OR is_back) AND last_back > evt_index + 1L,
        struct(last_back AS reach, tx_from AS sender), NULL)"""
    running_window = over(_LANE_KEY, ["evt_index"])
    preceding_window = over(_LANE_KEY, ["evt_index"], PRECEDING_ROWS_FRAME)
    overlap_end = (
        "IF(bracket.sender != rival.sender, least(bracket.reach, rival.reach), NULL)"
    )
    return (
        _explode_into_lanes(flagged_trades)
        .transform(
            _with_extreme_over_other_transactions, "last_back", "max", closing_index
        )
        .filter("opens")
        .withColumns(column_map(bracket=attack_interval))
        .withColumns(
            column_map(
                widest=f"max(bracket) {running_window}",
                rival=f"max(bracket) {preceding_window}",
            )
        )
        .withColumns(column_map(overlap=f"max({overlap_end}) {running_window}"))
        .filter("widest.reach >= evt_index")
        .withColumns(
            column_map(
                is_victim="widest.sender != tx_from OR (overlap >= evt_index) IS TRUE"
            )
        )
    )


def dex_sandwiches(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the table of attacker trades in sandwich attacks.

    Each trade appears once, flagged as a front-run, a back-run or both.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        SANDWICHES, find_sandwiches(load_trades(run.recent_days(SANDWICHES)))
    )


def dex_sandwiched(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the table of trades that fall within a sandwich attack, flagging the victims.

    Their value measures the volume executed at a worse price. The attacker's opening trade is
    included.
    """
    run = Run(spark, source_dir, **options)
    return run.merge(
        SANDWICHED, find_sandwiched(load_trades(run.recent_days(SANDWICHED)))
    )
