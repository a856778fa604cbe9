"""Tests for source schema validation, CSV seeds and event decoding."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from ledgerloom.sources.events import get_malformed_events, parse_valid_events
from ledgerloom.sources.schemas import (
    SOURCE_SCHEMAS,
    SchemaError,
    find_schema_mismatches,
)
from ledgerloom.sources.seeds import read_seed, write_seed
from ledgerloom.sources.tables import read_source
from tests.support.compare import collect_sorted_tuples
from tests.support.records import arrow_table, event


def test_missing_or_mistyped_source_column_raises_schema_error(spark, tmp_path):
    ddl = SOURCE_SCHEMAS["swap_events"]
    ddl = ddl.replace("tick int", "tick string").replace("sender string,", "")
    pq.write_table(
        arrow_table(f"{ddl}, extra int", []), tmp_path / "swap_events.parquet"
    )
    with pytest.raises(
        SchemaError, match="swap_events: sender is missing; tick is string, not int$"
    ):
        read_source(spark, str(tmp_path), "swap_events")


def test_schema_allows_multiple_types_per_column(frame):
    expected_ddl = "id int, id bigint, amount double, amount decimal(38,0), day date"
    assert find_schema_mismatches(
        frame("id bigint, amount string", []).schema, expected_ddl
    ) == {
        "amount": "is string, not double or decimal(38,0)",
        "day": "is missing",
    }
    assert not find_schema_mismatches(
        frame("id int, amount double, day date", []).schema, expected_ddl
    )


def test_seed_values_round_trip_through_csv(spark, frame, tmp_path):
    texts = [
        None,
        "",
        " ",
        "  padded ",
        'a,"b"',
        '""',
        '"',
        "x\ny",
        "x\r\ny\r",
        "\\",
        '\\"',
        "#1",
    ]
    texts += ["木 é 🌳", "null", "\t", "\ufeffmark", "\0", "\uffff"]
    rows = [
        (i, text, date(2024, 2, 29) if i % 2 else None, text)
        for i, text in enumerate(texts)
    ]
    ddl = "id bigint, text string, day date, last string"
    path = str(tmp_path / "list")
    write_seed(frame(ddl, rows), path)
    assert collect_sorted_tuples(read_seed(spark, path, ddl)) == rows


@pytest.mark.parametrize(
    "text", ["id,day\n1,yesterday\n", "id,day\n1.5,2024-01-01\n", "day,id\n1,\n"]
)
def test_read_seed_fails_on_schema_mismatch(spark, tmp_path: Path, text):
    (tmp_path / "list.csv").write_text(text)
    with pytest.raises(Py4JJavaError):
        read_seed(spark, str(tmp_path), "id bigint, day date").collect()


def test_events_are_deduplicated_and_either_decoded_or_quarantined(frame):
    # The malformed parameters are synthetic test data.
    records = [
        event(
            1,
            "LockWithdraw",
            {"user": "u", "amount": 5, "unlockTime": 9, "memo": {"a": []}},
        ),
        event(2, "LockDeposit", {"user": "u", "amount": 5}),
        event(3, "LockWithdraw", '{"user": "u", "amount": 5}'),
        event(4, "LockWithdraw", {"user": "u", "amount": 10**38}),
        event(5, "LockWithdraw", '{"user": "u", "amo'),
        event(6, "LockWithdraw", None),
        event(7, "Revoked", None),
    ]
    events_df = frame(SOURCE_SCHEMAS["decoded_events"], records * 2)
    event_names = ("LockDeposit", "LockWithdraw")
    decoded_rows = collect_sorted_tuples(
        parse_valid_events(events_df, *event_names),
        "evt_index",
        "amount_raw",
        "unlock_time",
    )
    assert decoded_rows == [(1, 5, None)]
    assert collect_sorted_tuples(
        get_malformed_events(events_df, *event_names), "evt_index", "reason"
    ) == [
        (2, "missing or invalid unlockTime"),
        (3, "missing or invalid amount"),
        (4, "missing or invalid amount"),
        (5, "not a JSON object"),
        (6, "not a JSON object"),
    ]
