"""Read raw tables with schema validation."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import LiteralValue, literal, struct_of
from ledgerloom.sources.schemas import SOURCE_SCHEMAS, validate_schema
from ledgerloom.storage.files import HadoopFileSystem


def source_path(source_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a Parquet file or a directory of them."""
    return f"{source_dir}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, failing on a missing or mistyped column."""
    path = source_path(source_dir, name)
    validate_schema(stored_schema(spark, path), SOURCE_SCHEMAS[name], name)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the actual schema of the Parquet files at ``path``."""
    return _read_footer_schema(
        spark, path, HadoopFileSystem(spark, path).modified_at(path)
    )


@lru_cache(maxsize=256)
def _read_footer_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Read the footer schema. This runs a Spark job, so it is cached by path and ``modified_at``."""
    return spark.read.parquet(path).schema


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence[LiteralValue]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows.

    Unlike ``createDataFrame``, this doesn't start a Python worker.
    """
    structs = ", ".join(struct_of(*map(literal, row)) for row in rows)
    df = spark.sql(f"SELECT inline(CAST(array({structs}) AS array<struct<{ddl}>>))")
    return df if rows else df.limit(0)
