"""Helpers for comparing query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.sources.schemas import SOURCE_SCHEMAS

Rows = list[dict]

# Signed running sums can cancel to near zero and are only guaranteed accurate to the cent.
_TOLERANCES = {"book_usd": 0.01, "revaluation_usd": 0.01}


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions as sorted tuples, with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(
    sql: str, source_dir: Path | str, tables: Iterable[str] = SOURCE_SCHEMAS
) -> Rows:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in tables:
            path = Path(source_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=1e-7, abs_tol=_TOLERANCES.get(column, 0)
        )
    return actual == expected


def assert_same_rows(actual: Rows, expected: Rows, ignore: Sequence[str] = ()) -> None:
    """Assert columns and rows match in any row order. Non-float columns must form a unique key."""
    assert actual or expected, "both sides are empty, which proves nothing"
    assert actual and expected, f"found {actual[:2]}, but expected {expected[:2]}"
    columns = [name for name in actual[0] if name not in ignore]
    assert columns == [name for name in expected[0] if name not in ignore]
    float_columns = {
        name
        for row in actual + expected
        for name in columns
        if isinstance(row[name], float)
    }
    key_columns = [name for name in columns if name not in float_columns]

    def index_by_key(rows: Rows) -> dict[str, dict]:
        return {str([str(row[name]) for name in key_columns]): row for row in rows}

    actual_by_key = index_by_key(actual)
    expected_by_key = index_by_key(expected)
    unexpected = sorted(actual_by_key.keys() - expected_by_key)
    missing = sorted(expected_by_key.keys() - actual_by_key)
    assert not (
        unexpected or missing
    ), f"{key_columns}\nsurplus: {unexpected[:2]}\nmissing: {missing[:2]}"
    assert len(actual) == len(expected) == len(actual_by_key)
    for key, row in actual_by_key.items():
        pairs = {name: (row[name], expected_by_key[key][name]) for name in columns}
        mismatches = {
            name: pair for name, pair in pairs.items() if not _values_match(name, *pair)
        }
        assert not mismatches, f"{key}: {mismatches}"
