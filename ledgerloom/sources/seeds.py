"""Read and write manually maintained seed tables as CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting. Whitespace is preserved. An unquoted empty field is null, and a quoted one is an
# empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_seed(df: DataFrame, path: str) -> None:
    """Write a seed table to a new directory, as CSV that round-trips through ``read_seed``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_seed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a seed table with the given schema. A wrong header or mistyped value fails the job."""
    # Spark reads any field equal to ``nullValue`` as null, which by default includes quoted empty
    # strings.
    reader = spark.read.schema(ddl).options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
