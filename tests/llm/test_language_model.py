import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.language_model import katz_model
from ledgerloom.llm.language_model.blocks import (
    Vocabulary,
    to_list_array,
    choose_block_bytes,
    build_hashed_blocks,
    sort_into_runs,
    lookup_word_values,
)
from ledgerloom.llm.language_model.discounts import DISCOUNT_SCALE, Discounts
from ledgerloom.llm.language_model.tables import NgramShard, pack_columns
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    split_lowercase_words,
)


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for skip in range(order):
                    self.after[history[skip:]][word] += 1
        count_of_counts = defaultdict(lambda: [0] * 8)
        for history, counts in self.after.items():
            for count in counts.values():
                count_of_counts[len(history)][min(count, 7)] += 1
        self.freed = {
            size: Discounts.good_turing(freqs).by_count
            for size, freqs in count_of_counts.items()
        }
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def events(self, text):
        tokens = (
            ["\nstart"] * (self.order - 1) + split_lowercase_words(text) + ["\nend"]
        )
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*(tokens[n:] for n in range(self.order)))
        ]

    def _seen(self, history):
        counts = self.after[history]
        discounts = self.freed[len(history)]
        total = counts.total()
        return {
            word: (n - discounts[min(n, 7)] / DISCOUNT_SCALE) / total
            for word, n in counts.items()
        }

    def _weight(self, history):
        lower_order_mass = sum(
            self.probability(history[1:], word)
            for word in self.seen(history)
            if history
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, text):
        counts, events = self.after[()], self.events(text)
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(events),
            sum(word in counts for _, word in events),
            sum(
                math.log10((counts[word] + 0.1) / smoothed_total) for _, word in events
            ),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def generate_zipf_rows(num_rows, vocabulary):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(vocabulary)]
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    return [
        (n, " ".join(rng.choices(words, weights, k=rng.randrange(40))))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(documents, order):
    rows = generate_zipf_rows(300, vocabulary=2000) + EDGE_CASE_ROWS
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    with katz_model(
        documents(rows, *CONFLICTING_COLUMN_NAMES), "doc_id % 5 != 0", order, 2**14
    ) as model:
        scores_df = model.score_corpus()
    reference = ReferenceKatzModel(training_texts, order)
    expected = sorted(
        (doc_id is None, doc_id or 0, *reference.scores(text)) for doc_id, text in rows
    )
    actual = sorted(
        (row[0] is None, row[0] or 0, *row[1:]) for row in scores_df.collect()
    )
    assert actual == [pytest.approx(row, rel=1e-6) for row in expected]


def test_ngrams_are_stored_as_queryable_rows(documents):
    with katz_model(documents([(1, "a b a b a"), (2, "a b")]), order=2) as model:
        assert "binary" not in model.corpus.schema.simpleString()
        bigrams = (
            model.tables[2].filter("w0 != 0").select("w1", "w0", "count").collect()
        )
    start, a, b, end = 0, 2, 3, 4
    assert sorted(bigrams) == [
        (start, a, 2),
        (a, b, 3),
        (a, end, 1),
        (b, a, 2),
        (b, end, 1),
    ]


def test_frequent_word_is_spread_across_single_row_shards(spark, documents):
    rows = [
        (n, text.replace(" ", " the "))
        for n, text in generate_zipf_rows(300, vocabulary=2000)
    ]
    new_rows = [
        (n, f"{text} {text}") for n, text in generate_zipf_rows(1500, vocabulary=3000)
    ]
    with katz_model(documents(rows), "doc_id % 5 = 0", block_bytes=2**11) as model:
        shard_sizes = [
            size for (size,) in model.ngrams.selectExpr("size(count)").collect()
        ]
        assert len(shard_sizes) == model.shards.count > 5
        assert sum(shard_sizes) == model.tables[3].count() > 4 * max(shard_sizes)
        assert not [
            table
            for table in spark.catalog.listTables()
            if table.name.startswith("ledgerloom")
        ]
        cases = [
            (rows, model.score_corpus()),
            (new_rows, model.score(documents(new_rows))),
        ]
    reference = ReferenceKatzModel([text for _, text in rows[::5]], order=3)
    for input_rows, scores_df in cases:
        expected = [
            pytest.approx((n, *reference.scores(text)), rel=1e-6)
            for n, text in input_rows
        ]
        assert sorted(map(tuple, scores_df.collect())) == expected


def test_training_texts_are_scored_without_reading_ngrams(documents):
    rows = generate_zipf_rows(300, vocabulary=200)
    with katz_model(documents(rows), block_bytes=2**9) as model:
        unreadable_df = model.ngrams.filter(
            "assert_true(shard < 0, 'n-grams were read') IS NULL"
        )
        scores_df = replace(model, ngrams=unreadable_df).score_corpus()
    reference = ReferenceKatzModel([text for _, text in rows], order=3)
    expected = [
        pytest.approx((n, *reference.scores(text)), rel=1e-9) for n, text in rows
    ]
    assert sorted(map(tuple, scores_df.collect())) == expected


def test_scores_match_reference_with_64_bit_ids_and_counts(documents, monkeypatch):
    monkeypatch.setattr(Vocabulary, "id_type", "bigint")
    monkeypatch.setattr(Vocabulary, "count_type", "bigint")
    rows = generate_zipf_rows(100, vocabulary=200)
    with katz_model(documents(rows), "doc_id % 2 = 0", block_bytes=2**12) as model:
        scores_df = model.score_corpus()
    reference = ReferenceKatzModel([text for _, text in rows[::2]], order=3)
    expected = [
        pytest.approx((n, *reference.scores(text)), rel=1e-6) for n, text in rows
    ]
    assert sorted(map(tuple, scores_df.collect())) == expected


def test_looks_up_word_values_without_exploding_blocks(frame):
    blocks_df = frame(
        "block bigint, words array<bigint>", [(1, [7, -(2**63), 4, -3]), (2, [-3, 9])]
    )
    lookup_df = frame(
        "word bigint, value int", [(-(2**63), 20), (-3, 30), (7, 40), (8, 50)]
    )
    values_df = lookup_word_values(blocks_df, lookup_df, default=1, shards=5)
    assert sorted(values_df.collect()) == [(1, [40, 20, 1, 30]), (2, [30, 1])]
    assert "Generate" not in values_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("id_type", [np.int32, np.int64])
def test_shard_finds_ngrams_with_large_ids(id_type):
    max_id = min(np.iinfo(id_type).max, 2**40)
    stored = np.array([(2, max_id, 1), (max_id, 2, 1), (max_id, max_id, 1)], id_type).T
    columns = pack_columns(["w0", "w1"], stored[:2]) | {"count": stored[2]}
    shard = NgramShard(
        pa.table({name: to_list_array(values) for name, values in columns.items()}),
        order=2,
    )
    (indices,) = shard.find(
        np.array([(max_id, max_id), (3, 2), (2, max_id), (2, 2)], id_type).T
    )
    assert indices.tolist() == [2, 3, 0, 3]


def test_discounting_32_bit_count_does_not_overflow():
    discounts = Discounts.good_turing([0, 10_000, 2_500, 1_100, 620, 400, 280, 1])
    count = 2**31 - 1
    discounted = discounts.kept(np.array([count], np.int32))
    assert discounted.tolist() == [count * DISCOUNT_SCALE - discounts.by_count[-1]]
    assert discounts.log_share(*np.full((2, 1), count, np.int32)) == pytest.approx(
        [0], abs=1e-9
    )


def test_ngrams_are_sorted_when_packed_key_would_overflow():
    rows = [
        (2**31 - 1, 5, 2**30),
        (7, 2**31 - 1, 1),
        (2**31 - 1, 5, 2**30),
        (7, 0, 2**31 - 1),
    ]
    indices, offsets = sort_into_runs(np.array(rows, np.int32).T)
    assert [rows[index] for index in indices] == sorted(rows)
    assert offsets.tolist() == [0, 1, 2, 4]


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [text for _, text in generate_zipf_rows(200, vocabulary=60)], order=3
    )
    words = [*reference.after[()], "unseen"]
    for history in [
        ("w0", "w1"),
        ("w58", "w59"),
        ("\nstart", "\nstart"),
        ("unseen", "w0"),
    ]:
        assert sum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1)


def test_scores_new_documents_and_cleans_up_tables(spark, documents):
    training_texts = ["the cat sat on the mat", "the dog sat on the rug", "a cat ran"]
    new_texts = ["The cat sat on the rug", "rug the on sat cat the", "wholly new words"]
    with katz_model(documents(list(enumerate(training_texts))), order=2) as model:
        scores_df = model.score(documents(list(enumerate(new_texts))))
    actual = [row.score for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [ReferenceKatzModel(training_texts, 2).scores(text)[-1] for text in new_texts]
    )
    assert actual[0] > actual[1]
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("ngrams")
    ]


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a b")], [(1, 3, 0, 0.0, 0.0)])]
)
def test_empty_training_set(documents, rows, expected):
    with katz_model(documents(rows), training="false", order=2) as model:
        assert model.score_corpus().collect() == expected


def test_blocks_are_filled_across_small_arrow_batches(documents, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs_df = documents([(n, "ten bytes.") for n in range(300)]).coalesce(1)
    blocks = build_hashed_blocks(docs_df, "doc_id % 4 != 0", block_bytes=500).collect()
    for is_training, expected_sizes in (
        (True, [50, 50, 50, 50, 25]),
        (False, [50, 25]),
    ):
        ids = [block.doc_ids for block in blocks if block.training == is_training]
        assert list(map(len, ids)) == expected_sizes
        assert sorted(sum(ids, [])) == [
            n for n in range(300) if (n % 4 != 0) == is_training
        ]


def test_block_size_scales_with_sqrt_of_corpus_size_within_bounds():
    corpus_sizes = [0, 2**38, 2**40, 2**44, 2**46, 2**50]
    assert [choose_block_bytes(size) >> 20 for size in corpus_sizes] == [
        8,
        8,
        16,
        64,
        128,
        128,
    ]


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = [0, 10_000, 2_500, 1_100, 620, 400, 280, 0]
    discounts = Discounts.good_turing(count_of_counts)
    assert math.sumprod(
        discounts.by_count[:6], count_of_counts[:6]
    ) / DISCOUNT_SCALE == pytest.approx(10_000, rel=1e-3)
    assert discounts.by_count[1] / DISCOUNT_SCALE == pytest.approx(
        (1 - 0.5) / (1 - 0.168), abs=1e-3
    )
