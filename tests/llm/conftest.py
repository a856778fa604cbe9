from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(autouse=True)
def few_tasks(settings) -> None:
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory for documents from (id, text) pairs, with any extra columns set to "mine"."""

    def create_documents(rows: list[tuple], *extra_columns: str) -> DataFrame:
        extra_exprs = (f"'mine' AS `{name}`" for name in extra_columns)
        return (
            frame("doc_id bigint, text string", rows)
            .coalesce(3)
            .selectExpr("*", *extra_exprs)
        )

    return create_documents


@pytest.fixture
def sample_rows(data_dir) -> list[tuple]:
    """Return (id, text) pairs for the documents in the smallest sample dataset."""
    table = pq.read_table(
        data_dir / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
