"""Cross-check queries against their reference SQL, where it exists, on a full sample corpus."""

import pytest

from ledgerloom.crosscheck import build_crosscheck_sql
from ledgerloom.llm import queries
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.compare import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize(
    ("query", "decision"),
    [
        (queries.benchmark_overlaps, "contaminated"),
        (queries.deduplicated_lines, "n_removed"),
        (queries.quality_verdicts, "kept"),
    ],
)
def test_query_matches_reference_sql_on_sample_corpus(spark, data_dir, query, decision):
    source_dir = data_dir / "sf0.01"
    expected = run_sql(
        build_crosscheck_sql(query.__name__), source_dir, ["documents", "benchmark"]
    )
    assert {bool(row[decision]) for row in expected} == {True, False}
    assert_same_rows(collect_rows(query(spark, str(source_dir))), expected)


def test_quality_verdicts_match_reference_sql_on_edge_cases(spark, documents, tmp_path):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(EDGE_CASE_ROWS)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_sql(
        build_crosscheck_sql("quality_verdicts"), tmp_path, ["documents"]
    )
    assert_same_rows(
        collect_rows(queries.quality_verdicts(spark, str(tmp_path))), expected
    )
