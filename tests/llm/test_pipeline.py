from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from ledgerloom.storage.scratch import materialize
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text


def write_corpus(output_dir, docs_df, benchmark_df):
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, documents, frame, tmp_path):
    footer = "all rights of the author are reserved"
    question = generate_text(15, seed=30)
    rows = [
        (1, f"{generate_text(400, seed=21)}\n{footer}"),
        (2, f"{generate_text(60, seed=22)}\n{footer}"),
        (3, "spam " * 50),
        (4, f"{generate_text(400, seed=21, per_line=55)} {footer}"),
        (5, f"{generate_text(60, seed=23)} {question}"),
        *EDGE_CASE_ROWS[:-1],
    ]
    source_df = documents(rows, "kept", "removed_lines", *CONFLICTING_COLUMN_NAMES)
    write_corpus(
        tmp_path, source_df, frame("item_id bigint, text string", [(1, question)])
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in STAGES:
        assert docs_df.dtypes == expected_dtypes
        texts = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 2, 4, 5, 9006, 9006, 9006],
        [0, 1, 2, 4, 5, 9006, 9006, 9006],
        [0, 1, 2, 5, 9006, 9006],
        [0, 1, 2, 9006, 9006],
        [0, 1, 2, 9006, 9006],
    ]
    assert texts[2] == (generate_text(60, seed=22), len(generate_text(60, seed=22)))


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [9006, 9006, 9006, None]),
        ("line_dedup", [9001, 9002, 9003, 9004, 9005, 9006, 9006, 9006, None, None]),
        ("simhash_near_dedup", [9001, 9004, 9005, 9006, 9006, None]),
        ("benchmark_decontamination", [9001, 9002, 9003, 9004, 9005, 9006, None, None]),
        ("packing", [9001, 9002, 9003, 9004, 9005, 9006, 9006, 9006, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(
    spark, documents, frame, tmp_path, name, staying
):
    items = [(1, generate_text(40, seed=1)), (2, None), (None, "")]
    benchmark_df = frame("item_id bigint, text string", items)
    write_corpus(
        tmp_path,
        documents(EDGE_CASE_ROWS[:-2], *CONFLICTING_COLUMN_NAMES),
        benchmark_df,
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = dict(STAGES)[name](spark, docs_df, str(tmp_path))
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(staying)


def test_empty_corpus(spark, documents, frame, tmp_path):
    write_corpus(tmp_path, documents([]), frame("item_id bigint, text string", []))
    assert run(spark, str(tmp_path)).collect() == []
