"""Helpers for reading corpus tables and preserving their columns across operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import enable_adaptive_execution
from ledgerloom.sources.tables import source_path, stored_schema

# Identifies documents even if ids are null or duplicated. Joins on a struct are null-safe per field.
DOCUMENT_KEY = "named_struct('doc_id', bigint(doc_id), 'digest', xxhash64(text))"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    enable_adaptive_execution(spark)
    path = source_path(str(source_dir).rstrip("/"), name)
    return spark.read.schema(stored_schema(spark, path)).parquet(path)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(
        f"{DOCUMENT_KEY} AS document", "coalesce(text, '') AS text"
    )


def nest_rows(documents: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS row")


def unnest_rows(rows: DataFrame, **columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any with the same name."""
    original_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    added_columns = {name: F.expr(sql).alias(name) for name, sql in columns.items()}
    return rows.select(*(original_columns | added_columns).values())


def split_words(text_expr: str) -> str:
    """Return a SQL expression that splits text on whitespace into an array of non-empty words."""
    return f"array_remove(split({text_expr}, r'[{WHITESPACE_CHARS}]+'), '')"


def bind(name: str, value_expr: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value_expr`` in ``body``, evaluating the value once."""
    return f"transform(array({value_expr}), {name} -> {body})[0]"
