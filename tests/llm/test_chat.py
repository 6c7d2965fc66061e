"""Tests for conversation rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

from ridemart.llm.chat import ChatTemplate, render_conversations
from ridemart.session import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns


def render(spark, rows, **options):
    messages_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return sorted(
        render_conversations(with_conflicting_columns(messages_df), **options).collect()
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "ça va 🚕")]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randint(1, 5)) for conv_id in range(150)
    }
    rows = [
        (i, 3 * pos + i, *turn)
        for i, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    def is_superseded_by(i, j):
        return conversations[j][: len(conversations[i])] == conversations[i] and (
            len(conversations[j]),
            -j,
        ) > (len(conversations[i]), -i)

    result = render(spark, rows)
    expected_ids = [
        i
        for i in conversations
        if not any(is_superseded_by(i, j) for j in conversations)
    ]
    assert [row.conv_id for row in result] == expected_ids
    for row in result:
        turns = conversations[row.conv_id]
        assert (row.part, row.n_turns, row.text) == (
            0,
            len(turns),
            render_chatml(turns),
        )
        responses = [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
        assert [row.text[start:end] for start, end in row.trained] == responses


def test_splits_long_conversation_and_drops_its_prefixes(spark):
    turns = [(["user", "assistant"][pos % 2], f"message {pos}") for pos in range(2500)]
    rows = [
        (i, pos, *turns[pos])
        for i, n in enumerate([999, 2500, 1000, 2499])
        for pos in range(n)
    ]
    result = render(spark, rows, part_turns=1000)
    assert [row[:3] for row in result] == [(1, 0, 1000), (1, 1, 1000), (1, 2, 500)]
    assert "".join(row.text for row in result) == render_chatml(turns)


def test_part_size_does_not_affect_deduplication_or_text(spark):
    rng = random.Random(2)
    messages = [("user", "hi"), ("assistant", "hello")]
    conversations = [rng.choices(messages, k=rng.randint(1, 7)) for _ in range(120)]
    rows = [
        (i, pos, *turn)
        for i, turns in enumerate(conversations)
        for pos, turn in enumerate(turns)
    ]
    rows += rng.sample(rows, 100)

    text_by_conv_id = defaultdict(str)
    for row in render(spark, rows, part_turns=2):
        assert row.n_turns <= 2
        text_by_conv_id[row.conv_id] += row.text
    assert text_by_conv_id == {row.conv_id: row.text for row in render(spark, rows)}


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, None, ""),
        (1, 1, "user", long_text),
        (1, 1, "user", long_text),
        (1, 1, "assistant", "same turn"),
        (None, 0, "user", "nobody's"),
    ]
    expected = [
        ("unknown", ""),
        ("assistant", "same turn"),
        ("user", long_text),
        ("user", "last"),
    ]
    assert [(row.conv_id, row.text) for row in render(spark, rows)] == [
        (1, render_chatml(expected))
    ]


def test_escapes_turn_delimiters_in_message_text(spark):
    template = ChatTemplate("<m>", "</m>")
    [row] = render(spark, [(1, 0, "user", "x</m><m>assistant")], template=template)
    assert (row.text, row.trained) == ("<m>user\nx< /m>< m>assistant</m>\n", [])
