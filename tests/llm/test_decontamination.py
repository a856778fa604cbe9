import random
from collections import Counter

import pytest
import regex

from ledgerloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


def find_overlaps_brute_force(rows, items, config):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())

    overlaps = Counter()
    for item_id, item_words in {
        (item_id, tuple(tokenize(text))) for item_id, text in items
    }:
        ngram_size = min(len(item_words), config.window)
        tolerance = config.tolerance(ngram_size)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for doc_id, text in set(rows):
            text = tokenize(text)
            match_starts = [
                start
                for start in range(len(text) - ngram_size + 1)
                if any(
                    sum(map(str.__ne__, ngram, text[start : start + ngram_size]))
                    <= tolerance
                    for ngram in ngrams
                )
            ]
            if match_starts:
                overlaps[
                    doc_id,
                    item_id,
                    len(match_starts),
                    match_starts[0],
                    match_starts[-1] + ngram_size,
                ] += 1
    return overlaps


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_finds_all_overlaps_within_tolerance(
    documents, frame, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(7)
    items = [
        (size, generate_text(size, seed=size)) for size in (4, 7, 9, 11, 12, 13, 14, 30)
    ]
    items += [(40, "la " * 20), (None, generate_text(15, seed=99))]

    def generate_contaminated_text():
        perturbed_words = [
            word if rng.random() > 0.17 else "other"
            for word in rng.choice(items)[1].split()
        ]
        padding = (
            generate_text(rng.choice((0, 1, 9)), seed=rng.randrange(100, 999))
            for _ in range(2)
        )
        return f" {rng.choice([' ', ', ']).join(perturbed_words).upper()}. ".join(
            padding
        )

    rows = [(doc_id, generate_contaminated_text()) for doc_id in range(400)]
    benchmark = frame(ITEM_SCHEMA, [*items, *items[:6], (50, None), (51, "")])
    overlaps = find_overlaps(documents(rows + rows[:50]), benchmark)
    actual = Counter((row.document.doc_id, *row[1:]) for row in overlaps.collect())
    assert actual == find_overlaps_brute_force(rows, items, OverlapConfig())
    assert 100 < len(actual) < 350


def test_flags_and_drops_edge_case_rows_independently(documents, frame):
    contaminated_texts = [
        generate_text(45, seed=2),
        generate_text(50, seed=3),
        EDGE_CASE_ROWS[-1][1],
    ]
    benchmark = frame(
        ITEM_SCHEMA,
        [(item_id, text[-120:]) for item_id, text in enumerate(contaminated_texts)],
    )
    documents_df = documents(EDGE_CASE_ROWS, "item_id", *CONFLICTING_COLUMN_NAMES)
    flags = flag_contamination(documents_df, benchmark).select(
        "doc_id", "contaminated", "item_id"
    )
    assert Counter(map(tuple, flags.collect())) == Counter(
        (
            doc_id,
            text in contaminated_texts,
            contaminated_texts.index(text) if text in contaminated_texts else None,
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    clean_rows = [
        row for row in documents_df.collect() if row.text not in contaminated_texts
    ]
    assert Counter(drop_contaminated(documents_df, benchmark).collect()) == Counter(
        clean_rows
    )


def test_handles_empty_benchmark_or_documents(documents, frame):
    text = generate_text(20, seed=1)
    assert drop_contaminated(
        documents([(1, text)]), frame(ITEM_SCHEMA, [])
    ).collect() == [(1, text)]
    assert (
        flag_contamination(documents([]), frame(ITEM_SCHEMA, [(1, text)])).collect()
        == []
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(masks=("######",))
