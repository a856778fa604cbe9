"""Compare the bucketed and grid-based operators with plain window, join and Python equivalents."""

import statistics
from datetime import date
from random import Random

import pytest

from ledgerloom.functions.expressions import over
from ledgerloom.operators import call_trees, scans
from ledgerloom.operators.lookups import null_aware_anti_join
from ledgerloom.operators.overlaps import overlap_join
from ledgerloom.operators.pairing import join_by_row_number
from ledgerloom.operators.ranking import with_rank
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def history(frame):
    rng = Random(1)
    rows = [
        (rng.choice("aaaab"), i, rng.choice([None, None, i % 7])) for i in range(200)
    ]
    return frame("key string, place int, value int", rows)


@pytest.mark.parametrize("slice_by", ["place", "place div 16", "0"])
def test_running_aggregates_match_window_for_any_bucketing(history, slice_by):
    result_df = scans.with_running_aggregates(
        history,
        ["key"],
        ["place"],
        slice_by,
        number=scans.running_count(),
        total=scans.running_sum("value"),
        known=scans.last_non_null("value"),
        before=scans.previous_non_null("value"),
        after=scans.next_non_null("value"),
    )
    window = over(["key"], ["place"])
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        history,
        "*",
        f"row_number() {window}",
        f"coalesce(sum(value) {window}, 0)",
        *(
            f"{function}(value) IGNORE NULLS {window}"
            for function in ("last", "lag", "lead")
        ),
    )


def test_tied_rows_share_running_sum(frame):
    df = frame(
        "key int, time int, value int",
        [(1, 1, 1), (1, 2, 10), (1, 2, 100), (1, 9, 1000)],
    )
    result_df = scans.with_running_aggregates(
        df, ["key"], ["time"], "time div 2", total=scans.running_sum("value")
    )
    assert collect_sorted_tuples(result_df, "total") == [(1,), (111,), (111,), (1111,)]


def test_trailing_values_span_chunk_boundaries(history):
    df = history.selectExpr("*", "place * 100 AS block_number")
    result_df = scans.with_trailing_values(
        df, ["key"], ["block_number"], 5, chunk_rows=8, recent="value"
    )
    window = over(["key"], ["place"], "ROWS 4 PRECEDING")
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        df, "*", f"collect_list(value) {window}"
    )


def test_as_of_join_matches_latest_strictly_earlier_change(frame):
    df = frame(
        "key string, block_number int", [("a", 1), ("a", 5), ("a", 9000), ("b", 9000)]
    )
    changes_df = frame(
        "key string, block_number int, rate int", [("a", 2, 20), ("a", 5, None)]
    )
    joined_df = scans.as_of_join(
        df, changes_df, ["key"], ["block_number"], rate="rate", at="block_number"
    )
    assert collect_sorted_tuples(joined_df) == [
        ("a", 1, None, None),
        ("a", 5, 20, 2),
        ("a", 9000, None, 5),
        ("b", 9000, None, None),
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_matches_window_across_range_partitions(history, settings, keys):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_rank(history, keys, ["place % 23"])
    expected_exprs = (f"rank() {over(keys, ['place % 23'])}", f"count(*) {over(keys)}")
    ranks = collect_sorted_tuples(ranked_df, "place", "rank", "population")
    assert ranks == collect_sorted_tuples(history, "place", *expected_exprs)


def test_overlap_join_returns_each_pair_once(frame):
    rng = Random(3)

    def make_interval(origin: int) -> tuple[int, int]:
        start = origin + rng.randrange(8 ** rng.randint(1, 6))
        return start, start + rng.randrange(8 ** rng.randint(0, 6))

    probes = [(1, i, make_interval(0)[0], *make_interval(-4000)) for i in range(150)]
    boxes = [(1, i, *make_interval(0), *make_interval(-4000)) for i in range(150)]
    joined_df = overlap_join(
        frame("key int, probe int, step bigint, low int, high int", probes),
        frame(
            "key int, box int, first_step bigint, last_step bigint, box_low int, box_high int",
            boxes,
        ),
        ["key"],
    )
    expected = [
        (probe, box, max(low, box_low), min(high, box_high))
        for _, probe, step, low, high in probes
        for _, box, first_step, last_step, box_low, box_high in boxes
        if first_step <= step <= last_step and max(low, box_low) < min(high, box_high)
    ]
    assert len(expected) > 300
    assert collect_sorted_tuples(joined_df, "probe", "box", "low", "high") == expected


def test_call_tree_joins(frame):
    rng = Random(4)
    traces = [
        (
            "alder",
            f"tx{i % 9}",
            i,
            rng.choices([0, 1, 10], k=rng.randint(0, 4)),
            i % 4 == 0,
        )
        for i in range(200)
    ]
    traces_df = frame(
        """blockchain string, tx_hash string, trace_index int, trace_address array<bigint>,
        hit boolean""",
        traces,
    )
    enclosing_calls = {
        index: [
            (len(call_path), i)
            for _, call_tx, i, call_path, is_match in traces
            if is_match and (call_tx, call_path) == (tx, path[: len(call_path)])
        ]
        for _, tx, index, path, _ in traces
    }
    deepest = [
        (i, min(calls, key=lambda c: (-c[0], c[1]))[1])
        for i, calls in enclosing_calls.items()
        if calls
    ]
    outermost = [(i, min(calls)[1]) for i, calls in enclosing_calls.items() if calls]

    def collect_matches(join_fn) -> list[tuple]:
        return collect_sorted_tuples(
            join_fn(traces_df, traces_df.filter("hit"), owner="trace_index"),
            "trace_index",
            "owner",
        )

    assert collect_matches(call_trees.under_deepest_call) == deepest
    assert collect_matches(call_trees.under_outermost_call) == outermost
    root_calls = collect_sorted_tuples(
        call_trees.outermost_calls(traces_df.filter("hit")), "trace_index"
    )
    assert root_calls == [
        (index,) for index, root_index in outermost if index == root_index
    ]


def test_join_by_row_number_matches_one_to_one(frame):
    left_df = frame("key int, a int", [(1, 30), (1, 10), (1, 20)])
    right_df = frame("key int, b int", [(1, 2), (1, 1), (2, 9)])
    assert collect_sorted_tuples(
        join_by_row_number(left_df, right_df, ["key"], "a", "b")
    ) == [(1, 10, 1), (1, 20, 2)]


@pytest.mark.parametrize(
    ("listed", "staying"),
    [([], [None, 1, 2, 2]), ([1, 1], [2, 2]), ([1, None], []), ([None], [])],
)
def test_null_aware_anti_join_follows_not_in_semantics(
    frame, settings, listed, staying
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = frame("key int", [(None,), (1,), (2,), (2,)])
    result_df = null_aware_anti_join(
        df, frame("other int", [(value,) for value in listed]), ("key", "other")
    )
    assert [key for (key,) in collect_sorted_tuples(result_df)] == staying
