"""Tests for the join that enriches rows with minute-level prices."""

from datetime import datetime

from ledgerloom.plans.prices.valuation import ASSET_PRICES, with_price


def test_minute_join_key_is_computed_before_sorting(frame, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    minute = datetime(2024, 2, 1, 9, 30)
    transfers = [
        ("base", "a", minute.replace(second=59)),
        ("base", "a", minute.replace(minute=31)),
    ]
    priced_df = with_price(
        frame("blockchain string, token string, block_time timestamp_ntz", transfers),
        frame(ASSET_PRICES.schema, [("base", "a", minute, 2.0)]),
        "token",
    )
    priced_df.explain()
    sort_lines = [
        line for line in capsys.readouterr().out.splitlines() if "Sort" in line
    ]
    assert sort_lines
    assert not [line for line in sort_lines if "block_time" in line]
    assert sorted(map(tuple, priced_df.collect())) == [
        (*transfers[0], 2.0),
        (*transfers[1], None),
    ]
