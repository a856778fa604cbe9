"""Data quality checks that a newly written table must pass before it is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.lookups import lookup
from ledgerloom.storage.stored import Check
from ledgerloom.storage.table import Table


class ValidationError(RuntimeError):
    """Raised when a table fails a check. Its previous version remains current."""


def unique_key(
    table: Table, row_filter: str = "true", nullable: Sequence[str] = ()
) -> Check:
    """Build a check that keys are unique and only ``nullable`` key columns contain nulls.

    A refresh passes its window as ``row_filter`` to avoid revalidating the full history. Only key
    hashes are shuffled; the actual keys are compared only for duplicate hashes.
    """
    null_conditions = [
        f"{column} IS NULL" for column in table.key if column not in nullable
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    key_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in table.key)})"
    )

    def check(df: DataFrame) -> None:
        filtered_df = df.filter(row_filter)
        violation_conditions = ["copies > 1", *null_conditions]
        candidate_hashes = (
            filtered_df.groupBy(*aliased_columns(digest=key_hash))
            .agg(
                *aliased_columns(
                    copies="count(*)",
                    has_null=f"bool_or({' OR '.join(null_conditions) or 'false'})",
                )
            )
            .filter("copies > 1 OR has_null")
        )
        if candidate_hashes.isEmpty():
            return
        candidate_rows = lookup(
            filtered_df, candidate_hashes, [(key_hash, "digest")], "left_semi"
        )
        key_counts = candidate_rows.groupBy(*table.key).agg(
            *aliased_columns(copies="count(*)")
        )
        if invalid_row := key_counts.filter(" OR ".join(violation_conditions)).first():
            raise ValidationError(
                f"{table.name}: repeated or null key {invalid_row.asDict()}"
            )

    return check


def row_count_matches_keys(
    table: Table, source_df: DataFrame, row_filter: str = "true"
) -> Check:
    """Build a check that the row count equals the source key count, to catch join loss or fan-out."""
    return row_count_matches_source(
        table, source_df.select(*table.key).distinct(), row_filter
    )


def row_count_matches_source(
    table: Table, source_df: DataFrame, row_filter: str = "true"
) -> Check:
    """Build a check that the table and source row counts match, without shuffling either."""

    def check(df: DataFrame) -> None:
        signs = (
            df.filter(row_filter)
            .selectExpr("1 AS sign")
            .union(source_df.selectExpr("-1"))
        )
        if row_count_diff := signs.selectExpr("sum(sign)").first()[0]:
            raise ValidationError(
                f"{table.name}: {row_count_diff:+d} rows compared with its origin"
            )

    return check


def no_rows_where(table: Table, condition: str) -> Check:
    """Build a check that no row matches ``condition``."""

    def check(df: DataFrame) -> None:
        if invalid_row := df.filter(condition).select(*table.key).first():
            raise ValidationError(
                f"{table.name}: {condition} holds for {invalid_row.asDict()}"
            )

    return check
