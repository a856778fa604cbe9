"""Toxicity scoring tests. "grumpf" and its variants are made-up placeholder insults."""

from collections import Counter

import pytest

from ledgerloom.llm.queries import toxicity_scores
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_f1_score_exceeds_threshold(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.01/labels.parquet"))
    scored_df = (
        toxicity_scores(spark, data_dir / "sf0.01")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in scored_df.collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_learns_sentence_toxicity_from_document_labels(documents, frame):
    insults = ["", "", "", "You grumpf!", "What a GRUMPFER."]
    rows = [
        (n, f"{generate_text(40, n)}. {insults[n % 5]} {generate_text(30, n + 500)}")
        for n in range(150)
    ]
    labels = [(n, int(n % 5 > 2)) for n in range(150)]
    labels += [(3, 0), (4, 1), (5, None), (None, 1), (9002, 1)]
    model = fit_toxicity(
        documents(rows + EDGE_CASE_ROWS[:-1], "toxic"), frame(LABEL_SCHEMA, labels)
    )

    text = f"É😀 {generate_text(30_000, seed=900)}. Such a grumpfish bén, GRUMPF! The end.\nGrumpf"
    docs_df = documents(
        [(1, text), *EDGE_CASE_ROWS], "score", *CONFLICTING_COLUMN_NAMES
    )
    toxic_row, *other_rows = score_toxicity(docs_df, model).collect()
    assert toxic_row.score > 0.9
    assert [
        text[sentence.start : sentence.end] for sentence in toxic_row.offending
    ] == ["Such a grumpfish bén, GRUMPF", "Grumpf"]
    assert [row.doc_id for row in other_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(row.score < 0.3 and not row.offending for row in other_rows)
    assert other_rows[0].score == other_rows[1].score == 0

    (unfiltered_row,) = score_toxicity(
        documents([(1, "Grumpf bén. Of the. And")]), model, 0
    ).collect()
    nontoxic_probs = [1 - sentence.score for sentence in unfiltered_row.offending]
    assert unfiltered_row.score == pytest.approx(
        1 - nontoxic_probs[0] * nontoxic_probs[1] * nontoxic_probs[2]
    )


def test_empty_training_set_yields_near_zero_scores(documents, frame):
    docs_df = documents([(1, "Grumpf")])
    for model in (
        fit_toxicity(documents([]), frame(LABEL_SCHEMA, [])),
        fit_toxicity(docs_df, frame(LABEL_SCHEMA, [(1, 1)]), max_bytes=3),
    ):
        assert score_toxicity(docs_df, model).first().score < 0.01
    assert score_toxicity(documents([]), model).collect() == []
