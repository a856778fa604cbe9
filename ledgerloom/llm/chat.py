"""Build chat training examples by prefix-target expansion, one example per assistant turn."""

import re

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    over,
    translate,
)
from ledgerloom.llm.corpus import bind
from ledgerloom.session import shuffle_tasks

# Chat template: the beginning-of-sequence token and each role's opening and closing markers.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Turns with any other role are formatted as [ROLE]role[/ROLE]text[/TURN].
ROLE_OPENING = "[ROLE]"
ROLE_CLOSING = "[/ROLE]"
OTHER_CLOSING = "[/TURN]"
TRAINED_ROLE = "assistant"
# Default batch size for generating the examples of a single conversation.
EXAMPLES_PER_BATCH = 64

_OPENING_MARKERS = {role: opening for role, (opening, _) in ROLE_MARKERS.items()}
_CLOSING_MARKERS = {role: closing for role, (_, closing) in ROLE_MARKERS.items()}
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_OPENING_MARKERS.values(),
    *_CLOSING_MARKERS.values(),
    ROLE_OPENING,
    ROLE_CLOSING,
    OTHER_CLOSING,
)
# Control strings and entities in a text are escaped by encoding their first character as an entity.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def expand_conversations(
    conversations: DataFrame,
    keep_unanswered: bool = False,
    train_closing: bool = False,
    batch_examples: int = EXAMPLES_PER_BATCH,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    An example's ``text`` is the formatted conversation up to and including one assistant turn. The
    loss mask covers only that reply: the code points in ``[loss_start, loss_end)``, including the
    closing marker if ``train_closing`` is set. ``example`` is a 0-based index, and ``is_last``
    flags the example containing the full conversation. With ``keep_unanswered``, a conversation
    that doesn't end in a reply also gets such an example, with an empty mask.

    Null text and roles are treated as empty. Every row is a turn, including duplicates; turns are
    ordered by ``turn`` (nulls last), then role, then text. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input yields no examples. Nothing is
    truncated: a task holds one conversation at a time, which is no larger than its last example.

    Output size is quadratic in conversation length, so a conversation with more than
    ``batch_examples`` examples is repartitioned in batches of that size and flagged ``is_long``.
    """
    if batch_examples < 1:
        raise ValueError("batch_examples must be positive")
    opening, closing = ROLE_MARKERS[TRAINED_ROLE]
    excluded_chars = 0 if train_closing else len(closing)
    transcripts = _build_transcripts(_format_turns(conversations), keep_unanswered)
    return (
        _batch_targets(transcripts, batch_examples)
        .selectExpr("*", "posexplode(targets) AS (place, target)")
        .selectExpr(
            "conv_id",
            "first + place AS example",
            "left(whole, target.end) AS text",
            f"if(target.is_reply, target.start + {len(opening)}, target.end) AS loss_start",
            f"if(target.is_reply, target.end - {excluded_chars}, target.end) AS loss_end",
            "target.is_last",
            "is_long",
        )
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests from all examples to verify that formatting is lossless.

    Returns the count and digest of the turns in the last example, the length and digest of all text
    covered by the loss masks, and the total length and count of the examples.
    """
    # Aggregate short conversations separately: they are still co-located and need no extra shuffle.
    return _aggregate_digests(examples.filter("NOT is_long")).union(
        _aggregate_digests(examples.filter("is_long"))
    )


def _aggregate_digests(examples: DataFrame) -> DataFrame:
    reply = unescape_control_strings(
        "substring(text, loss_start + 1, loss_end - loss_start)"
    )
    transcript = (
        r"concat_ws('', transform(turns, it -> concat(it.role, '\n', it.text, '\n')))"
    )
    return (
        examples.groupBy("conv_id")
        .agg(
            *aliased_columns(
                whole="max(if(is_last, text, NULL))",
                replies=f"sort_array(collect_list(struct(example, {reply} AS reply))).reply",
                formatted_chars="sum(length(text))",
                n_examples="count(*)",
            )
        )
        .selectExpr(
            "*", f"{parse_turns('whole')} AS turns", "concat_ws('', replies) AS trained"
        )
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({transcript}, 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )


def escape_control_strings(text: str) -> str:
    """Escape all control strings in ``text``; ``unescape_control_strings`` is the inverse."""
    for character, entity in _ENTITIES.items():
        reserved = [
            s for s in (*CONTROL_STRINGS, *_ENTITIES.values()) if s[0] == character
        ]
        pattern = (
            f"{re.escape(character)}(?={_regex_alternation([s[1:] for s in reserved])})"
        )
        text = f"regexp_replace({text}, {literal(pattern)}, '{entity}')"
    return text


def unescape_control_strings(text: str) -> str:
    for character, entity in reversed(_ENTITIES.items()):
        text = f"replace({text}, '{entity}', '{character}')"
    return text


def parse_turns(example: str) -> str:
    """Parse a formatted example into an array of turns with ``role`` and unescaped ``text``."""
    closing_pattern = literal(
        _regex_alternation([*_CLOSING_MARKERS.values(), OTHER_CLOSING])
    )
    header_pattern = literal(
        f"(?s)^.*?(?:{_regex_alternation([*_OPENING_MARKERS.values(), ROLE_CLOSING])})"
    )
    custom_role = unescape_control_strings(
        f"replace(replace(header, '{ROLE_OPENING}'), '{ROLE_CLOSING}')"
    )
    role_by_marker = {opening: role for role, opening in _OPENING_MARKERS.items()}
    turn = f"""named_struct(
        'role', coalesce({translate("header", role_by_marker)}, {custom_role}),
        'text', {unescape_control_strings("substring(part, length(header) + 1)")})"""
    parts = f"array_remove(split(substring({example}, {len(BOS_TOKEN) + 1}), {closing_pattern}), '')"
    return f"transform({parts}, part -> {bind('header', f'regexp_substr(part, {header_pattern})', turn)})"


def _format_turns(conversations: DataFrame) -> DataFrame:
    """Format each turn as ``part``, with its ``end`` offset in the transcript and ``is_last``."""
    custom_opening = (
        f"concat('{ROLE_OPENING}', {escape_control_strings('role')}, '{ROLE_CLOSING}')"
    )
    formatted_turn = f"""concat(
        coalesce({translate("role", _OPENING_MARKERS)}, {custom_opening}),
        {escape_control_strings("text")},
        {translate("role", _CLOSING_MARKERS, OTHER_CLOSING)})"""
    order_by = ["turn NULLS LAST", "role", "text"]
    running_window = over(["conv_id"], order_by, "ROWS UNBOUNDED PRECEDING")
    return conversations.select(
        "conv_id",
        "turn",
        *aliased_columns(role="coalesce(role, '')", text="coalesce(text, '')"),
    ).selectExpr(
        "conv_id",
        f"{formatted_turn} AS part",
        f"role = '{TRAINED_ROLE}' AS is_reply",
        f"int({len(BOS_TOKEN)} + sum(length({formatted_turn})) {running_window}) AS end",
        f"lead(false, 1, true) {over(['conv_id'], order_by)} AS is_last",
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each conversation's transcript (``whole``) and the ``targets`` where examples end."""
    is_target = f"is_reply OR {literal(keep_unanswered)} AND is_last"
    target = "struct(end - length(part) AS start, end, is_reply, is_last)"
    return turns.groupBy("conv_id").agg(
        *aliased_columns(
            whole=f"'{BOS_TOKEN}' || concat_ws('', sort_array(collect_list(struct(end, part))).part)",
            targets=f"sort_array(collect_list({target}) FILTER (WHERE {is_target}))",
        )
    )


def _batch_targets(transcripts: DataFrame, batch_size: int) -> DataFrame:
    """Split ``targets`` into rows of at most ``batch_size``, each starting at index ``first``.

    Only long conversations are shuffled.
    """
    is_long = f"size(targets) > {batch_size}"
    long_df = (
        transcripts.filter(is_long)
        .selectExpr(
            "*", f"explode_outer(sequence(0, size(targets) - 1, {batch_size})) AS first"
        )
        .selectExpr(
            "conv_id",
            "whole",
            f"slice(targets, first + 1, {batch_size}) AS targets",
            "first",
        )
        .withColumns(
            column_map(whole="left(whole, element_at(targets, -1).end)", is_long="true")
        )
        .repartition(shuffle_tasks(transcripts.sparkSession), "conv_id", "first")
    )
    short_df = transcripts.filter(f"NOT {is_long}").selectExpr(
        "*", "0 AS first", "false AS is_long"
    )
    return short_df.unionByName(long_df)


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
