"""Tests for data quality checks, expected-row comparison and schema drift policies."""

import pyarrow.parquet as pq

from ledgerloom.quality import source_quality_report
from ledgerloom.quality.checks import UniqueKeyTest, not_null
from ledgerloom.quality.drift import evaluate_drift_policies
from ledgerloom.quality.expected_rows import compare_with_expected
from ledgerloom.quality.report import FAILING_ROWS, SCHEMA_PROBLEMS
from ledgerloom.run import Run
from ledgerloom.storage.table import Table
from tests.support.compare import collect_sorted_tuples
from tests.support.records import address, swap


def test_empty_tables_pass_all_nine_checks(spark, sources):
    report_df = source_quality_report(spark, sources())
    assert (
        collect_sorted_tuples(report_df, "checked_rows", "failing_rows", "passed")
        == [(0, 0, True)] * 9
    )


def test_check_on_missing_column_does_not_block_other_checks(spark, sources, tmp_path):
    source = sources(
        swap_events=[swap(1, address(1)), swap(1, address(1)), swap(2, address(1))]
    )
    path = f"{source}/swap_events.parquet"
    pq.write_table(pq.read_table(path).drop_columns("recipient"), path)
    checks = {
        "swap_events": {
            "filled": not_null("recipient"),
            "once": UniqueKeyTest(("evt_index", "tick")),
        }
    }

    report_df = source_quality_report(spark, source, checks, output_dir=tmp_path)

    assert collect_sorted_tuples(report_df) == [
        ("filled", 3, None, False),
        ("once", 3, 2, False),
    ]
    run = Run(spark, source, tmp_path)
    assert collect_sorted_tuples(run.read(SCHEMA_PROBLEMS)) == [
        ("swap_events", "recipient", "is missing")
    ]
    failing_rows = collect_sorted_tuples(
        run.read(FAILING_ROWS), "check_name", "get_json_object(row_json, '$.evt_index')"
    )
    assert failing_rows == [("once", "1")] * 2


def test_compare_with_expected_supports_custom_key_and_value_columns(frame):
    ddl = "id int, name string, size int"
    actual_df = frame(ddl, [(None, "a", 1), (1, "B", None), (2, "c", 3), (2, "c", 3)])
    expected_df = frame(ddl, [(None, "a", 1), (1, "b", 2), (2, "c", 3), (3, "d", 4)])
    diff_df = compare_with_expected(actual_df, expected_df, ["id"], ["name", "size"])
    assert collect_sorted_tuples(diff_df.drop("name", "size")) == [
        (1, "name", "b", "B", True),
        (1, "size", "2", None, False),
        (2, "matched_count", "1", "2", False),
        (3, "matched_count", "1", "0", False),
    ]


def test_schema_drift_evaluation_profiles_each_policy(spark, frame, sources):
    table = Table("things", "id int, old int", key=("id",))
    existing_df = frame(table.schema, [(1, 1)])
    batch_df = frame("id int, new int", [(2, 2), (3, None)])
    profile_df = evaluate_drift_policies(
        Run(spark, sources()), table, existing_df, batch_df
    )
    assert collect_sorted_tuples(profile_df.filter("column_name != 'id'")) == [
        ("fail", "old", False, 1, 1),
        ("ignore", "old", True, 3, 1),
        ("sync_all_columns", "new", True, 3, 1),
    ]
