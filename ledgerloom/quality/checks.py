"""Data quality test types. Each test flags the rows of a table that fail it."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    LiteralValue,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from ledgerloom.operators.lookups import lookup, not_in
from ledgerloom.storage.scratch import materialize

# Reads a table by name.
TableReader = Callable[[str], DataFrame]


class DataTest(Protocol):
    def mark(self, df: DataFrame, flag_column: str, reader: TableReader) -> DataFrame:
        """Add ``flag_column``, which is true for failing rows. ``reader`` loads other tables."""


@dataclass(frozen=True)
class RowConditionTest:
    """Flags rows for which ``condition`` is true."""

    condition: str

    def mark(self, df: DataFrame, flag_column: str, reader: TableReader) -> DataFrame:
        return df.selectExpr("*", f"{self.condition} AS {flag_column}")


@dataclass(frozen=True)
class UniqueKeyTest:
    """Flags every row with a duplicate key, using null-safe equality."""

    key: tuple[str, ...]

    def mark(self, df: DataFrame, flag_column: str, reader: TableReader) -> DataFrame:
        duplicate_keys_df = (
            df.groupBy(*self.key)
            .agg(*aliased_columns(_copies="count(*)"))
            .filter("_copies > 1")
        )
        return _flag_rows_by_key(df, duplicate_keys_df.drop("_copies"), flag_column)


@dataclass(frozen=True)
class ForeignKeyTest:
    """Flags rows with no match in ``parent``. ``columns`` maps child columns to parent columns."""

    parent: str
    columns: Mapping[str, str]

    def mark(self, df: DataFrame, flag_column: str, reader: TableReader) -> DataFrame:
        keys_df = df.select(*self.columns).distinct()
        return _flag_rows_by_key(
            df,
            not_in(keys_df, reader(self.parent), list(self.columns.items())),
            flag_column,
        )


def _flag_rows_by_key(
    df: DataFrame, failing_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the rows whose key is in ``failing_keys``.

    There are usually few failing keys. Materializing them lets Spark see their size and broadcast
    them instead of shuffling the wide rows.
    """
    return lookup(
        df,
        materialize(failing_keys),
        [struct_of(*failing_keys.columns)],
        **{flag_column: "true"},
    )


def not_null(column: str) -> RowConditionTest:
    return RowConditionTest(f"{column} IS NULL")


def accepted_values(column: str, values: Iterable[LiteralValue]) -> RowConditionTest:
    return RowConditionTest(f"NOT {is_in(column, values)}")


def forbidden_value(column: str, value: LiteralValue) -> RowConditionTest:
    return RowConditionTest(f"{column} = {literal(value)}")


def in_range(
    column: str, min_value: str | int, max_value: str | int
) -> RowConditionTest:
    """Build a range test. The bounds are inclusive and may reference other columns."""
    return RowConditionTest(f"{column} NOT BETWEEN {min_value} AND {max_value}")
