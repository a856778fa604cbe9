"""Run declarative data quality tests against the raw tables."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    struct_of,
)
from ledgerloom.operators.reshape import unfold
from ledgerloom.quality.checks import DataTest
from ledgerloom.quality.source_tests import SOURCE_TESTS
from ledgerloom.run import Run
from ledgerloom.sources.schemas import SOURCE_SCHEMAS, find_schema_mismatches
from ledgerloom.sources.tables import create_literal_df, source_path, stored_schema
from ledgerloom.storage.table import Table

QUALITY_REPORT = Table(
    "source_quality_report",
    "check_name string, checked_rows bigint, failing_rows bigint, passed boolean",
    key=("check_name",),
)
FAILING_ROWS = Table(
    "source_failing_rows",
    "check_name string, table_name string, row_json string",
    key=("check_name", "row_json"),
    partition_by=("check_name",),
)
SCHEMA_PROBLEMS = Table(
    "source_schema_problems",
    "table_name string, column_name string, problem string",
    key=("table_name", "column_name"),
)

# Tests keyed by table name, then by test name.
DataTestSuite = Mapping[str, Mapping[str, DataTest]]

log = logging.getLogger(__name__)


class TolerantReader:
    """Reads raw tables, dropping and recording columns that don't match the declared schema."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark, self._source_dir = spark, source_dir
        self.problems: set[tuple[str, str, str]] = set()

    def __call__(self, name: str) -> DataFrame:
        path = source_path(self._source_dir, name)
        declared_schema = SOURCE_SCHEMAS[name]
        mismatches = find_schema_mismatches(
            stored_schema(self._spark, path), declared_schema
        )
        self.problems.update((name, *mismatch) for mismatch in mismatches.items())
        valid_fields = [
            field
            for field in StructType.fromDDL(declared_schema)
            if field.name not in mismatches
        ]
        return self._spark.read.schema(StructType(valid_fields)).parquet(path)


def run_tests(
    table_name: str, tests: Mapping[str, DataTest], reader: TolerantReader
) -> tuple[DataFrame, DataFrame]:
    """Return a table's failing rows, found in a single pass, and the checked row count per test.

    A test that is missing a required column is skipped and reported with ``ran`` set to false.
    """
    source_df = flagged_df = reader(table_name)
    flag_columns = {}
    for i, (name, test) in enumerate(tests.items()):
        try:
            flagged_df = test.mark(flagged_df, f"_fails{i}", reader)
        except AnalysisException as error:
            log.error("%s can't run: %s", name, error.getMessage())
        else:
            flag_columns[name] = f"_fails{i}"

    projections = [
        {"check_name": literal(name), "_fails": flag_columns.get(name, "false")}
        for name in tests
    ]
    row_json_expr = f"to_json({struct_of(*source_df.columns)})"
    failures_df = (
        flagged_df.filter(
            " OR ".join(projection["_fails"] for projection in projections)
        )
        .transform(unfold, *projections)
        .filter("_fails")
        .select(
            "check_name",
            *aliased_columns(table_name=literal(table_name), row_json=row_json_expr),
        )
    )
    summaries = (
        {"check_name": literal(name), "ran": literal(name in flag_columns)}
        for name in tests
    )
    return failures_df, unfold(
        source_df.selectExpr("count(*) AS checked_rows"), *summaries
    )


def source_quality_report(
    spark: SparkSession, source_dir: str, tests: DataTestSuite = SOURCE_TESTS, **options
) -> DataFrame:
    """Run data quality tests on the raw tables, storing failing rows and schema mismatches.

    Tests run independently. A test that can't run has a null failing row count and does not pass.
    """
    run = Run(spark, source_dir, **options)
    reader = TolerantReader(spark, run.source_dir)
    results = [
        run_tests(name, table_tests, reader) for name, table_tests in tests.items()
    ]
    failures_df, summary_df = (reduce(DataFrame.union, dfs) for dfs in zip(*results))

    run.replace(
        SCHEMA_PROBLEMS,
        create_literal_df(spark, SCHEMA_PROBLEMS.schema, sorted(reader.problems)),
    )
    failure_counts_df = (
        run.replace(FAILING_ROWS, failures_df)
        .groupBy("check_name")
        .agg(*aliased_columns(n="count(*)"))
    )
    result_columns = column_map(
        failing_rows="IF(ran, coalesce(n, 0), NULL)", passed="failing_rows <=> 0"
    )
    report_df = summary_df.join(failure_counts_df, "check_name", "left").withColumns(
        result_columns
    )
    return run.report(QUALITY_REPORT, report_df)
