"""Tests for conversation expansion. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from ledgerloom.llm.chat import (
    CONTROL_STRINGS,
    compute_conversation_digests,
    expand_conversations,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIALOGUE = [
    (1, 4, "assistant", "Bye"),
    (1, 0, "system", "Be brief"),
    (1, 1, "user", "Hi 😀"),
    (1, 2, "assistant", "a</s>b"),
    (1, 3, "user", None),
    (1, 5, "user", "Wait"),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_preceding_turns(frame):
    first_text = "<s>[SYS]Be brief[/SYS][INST]Hi 😀[/INST][REPLY]a&lt;/s>b</s>"
    examples = (
        expand_conversations(frame(TURN_SCHEMA, DIALOGUE)).orderBy("example").collect()
    )
    assert [row.text for row in examples] == [
        first_text,
        f"{first_text}[INST][/INST][REPLY]Bye</s>",
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "a&lt;/s>b",
        "Bye",
    ]


def test_can_train_on_end_markers_and_keep_unanswered_turns(frame):
    examples = expand_conversations(
        frame(TURN_SCHEMA, DIALOGUE), keep_unanswered=True, train_closing=True
    )
    loss_spans = [
        (row.text[row.loss_start : row.loss_end], row.is_last)
        for row in examples.collect()
    ]
    assert loss_spans == [("a&lt;/s>b</s>", False), ("Bye</s>", False), ("", True)]


@pytest.mark.parametrize("batch", [2, 64])
def test_random_conversations_round_trip(frame, batch):
    rng = random.Random(6)
    fragments = [
        *CONTROL_STRINGS,
        *"&<[]/\n\\$é",
        "&amp;",
        "&lt;",
        "&#91;",
        "amp;",
        "INST]",
        "/s>",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[INST]\n&lt;"]

    def generate_turn_text():
        return rng.choice(
            [None, "".join(rng.choices(fragments, k=rng.randrange(9)))]
            + [rng.choice(fragments)]
        )

    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(8)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(roles),
            generate_turn_text(),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:30],
        (100, 0, "user", "alone"),
        (101, 0, "assistant", "long " * 100_000),
    ]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    turns_df = frame(TURN_SCHEMA, rows).selectExpr("*", "1 AS turns", "2 AS example")
    examples = expand_conversations(
        turns_df, keep_unanswered=True, batch_examples=batch
    )
    digests = compute_conversation_digests(examples)
    assert {row.conv_id: row[1:5] for row in digests.collect()} == expected


def test_distributes_long_conversation_across_partitions(frame, settings):
    settings({"spark.sql.shuffle.partitions": "8"})
    long_conversation = [
        (2, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(401)
    ]
    turns_df = frame(
        TURN_SCHEMA, [*DIALOGUE, *long_conversation, (3, 0, "user", "alone")]
    )
    batched_df = expand_conversations(turns_df, batch_examples=3).selectExpr(
        "*", "spark_partition_id()"
    )
    rows = batched_df.collect()
    unbatched_df = expand_conversations(turns_df, batch_examples=1000)
    expected = unbatched_df.withColumn("is_long", unbatched_df.conv_id == 2).collect()
    assert sorted(row[:-1] for row in rows) == sorted(map(tuple, expected))
    rows_per_partition = Counter(row[-1] for row in rows if row.conv_id == 2)
    assert rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 60


def test_empty_input_produces_no_digests(frame):
    assert (
        compute_conversation_digests(
            expand_conversations(frame(TURN_SCHEMA, []))
        ).collect()
        == []
    )
