"""Tests for the audit queries on a corpus of edge-case rows."""

import zlib
from collections import Counter

import pytest

from ledgerloom.llm import queries
from tests.llm.texts import EDGE_CASE_ROWS

# The email address is synthetic.
TEXT = "Write to é jo@example.org"
# Per query: the expected schema prefix after doc_id, and a subset of the expected values for TEXT.
RESULTS = {
    queries.shard_assignments: (
        "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
        {"size": 34, "text_crc32": zlib.crc32(TEXT.encode()), "law": "rows"},
    ),
    queries.simhash_components: (
        "fingerprint string, component_id bigint",
        {"component_id": 1},
    ),
    queries.personal_data_spans: (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string",
        {"n_email": 1, "spans": "email:11:25"},
    ),
    queries.deduplicated_lines: ("text string", {"text": TEXT, "n_removed": 0}),
    queries.language_model_scores: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double",
        {"held_out": zlib.crc32(b"1") % 10 == 0, "n_tokens": 5, "n_known": 5},
    ),
    queries.quality_verdicts: (
        "n_words bigint",
        {"word_chars": 22, "base_failed": True},
    ),
}


@pytest.mark.parametrize("query", RESULTS)
def test_returns_one_row_per_input_row(spark, documents, tmp_path, query):
    rows, (schema_prefix, expected) = [(1, TEXT), *EDGE_CASE_ROWS], RESULTS[query]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        f"doc_id bigint, {schema_prefix}"
    )
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        expected.items()
        <= next(row for row in actual if row.doc_id == 1).asDict().items()
    )
