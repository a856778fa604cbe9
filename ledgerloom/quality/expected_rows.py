"""Compare a table against manually verified rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    struct_of,
)
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.reshape import unfold
from ledgerloom.run import Run
from ledgerloom.storage.table import Table

LISTING_DIFFERENCES = Table(
    "expected_row_check",
    """listing_id bigint, test_name string, expected_value string, actual_value string,
    case_only boolean""",
    key=("listing_id", "test_name"),
)


def compare_with_expected(
    actual_df: DataFrame,
    expected_df: DataFrame,
    match_on: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return each expected row once per failed test.

    Exactly one actual row must match on the ``match_on`` expressions, and that row must have the
    expected value in all ``compare_columns``. Both comparisons are null-safe.
    """
    join_key = struct_of(*(f"{expr} AS key{i}" for i, expr in enumerate(match_on)))
    actual_by_key_df = actual_df.groupBy(*aliased_columns(_match=join_key)).agg(
        *aliased_columns(
            matches="count(*)", row=f"first({struct_of(*compare_columns)})"
        )
    )
    count_test = {
        "test_name": "'matched_count'",
        "expected_value": "'1'",
        "actual_value": "string(coalesce(_matches, 0))",
        "_fails": "NOT _matches <=> 1",
    }
    column_tests = (
        {
            "test_name": literal(column),
            "expected_value": f"string({column})",
            "actual_value": f"string(_actual.{column})",
            "_fails": f"_matches = 1 AND NOT {column} <=> _actual.{column}",
        }
        for column in compare_columns
    )
    return (
        lookup(
            expected_df,
            actual_by_key_df,
            [(join_key, "_match")],
            _matches="matches",
            _actual="row",
        )
        .transform(unfold, count_test, *column_tests)
        .filter("_fails")
        .withColumns(
            column_map(
                case_only="(lower(expected_value) = lower(actual_value)) IS TRUE"
            )
        )
        .drop("_matches", "_actual", "_fails")
    )


def expected_row_check(
    spark: SparkSession,
    source_dir: str,
    match_on: Sequence[str] = ("blockchain", "lower(trim(contract_address))"),
    checked: Sequence[str] = ("symbol", "decimals"),
    **options,
) -> DataFrame:
    """Validate the automated token listings against the manually verified ones.

    Each mismatch is stored as a row, so an empty table means the check passed.
    """
    run = Run(spark, source_dir, **options)
    listings_df = run.source("token_listings")
    automated_df, verified_df = (
        listings_df.filter(f"list_source = '{list_source}'")
        for list_source in ("automated", "static")
    )
    return run.replace(
        LISTING_DIFFERENCES,
        compare_with_expected(automated_df, verified_df, match_on, checked),
    )
