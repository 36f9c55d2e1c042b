"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from tallymap.llm.chat import format_conversations, parse_turns, extract_loss_span_texts
from tallymap.llm.queries import conversation_digests
from tallymap.llm.tables import CORPUS_SCHEMAS
from tallymap.session import literal_table
from tests.llm.corpus import with_clashing_columns


def turns_table(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, CORPUS_SCHEMAS["conversations"])
    )


def edge_case_turns():
    rng = random.Random(3)
    fragments = [
        "#",
        "### Assistant: ",
        "</turn>\n",
        "<",
        "/",
        "\\",
        "\n",
        "\r",
        ": ",
        "é😀",
        "ok",
        "\0",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "Assistant",
        "a: b+</turn>\n",
        "é",
        "",
        None,
    ]

    def random_turn_text():
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(roles),
            random_turn_text(),
        )
        for _ in range(600)
    ]
    rows += [
        (100, min(turn, 700), rng.choice(roles), random_turn_text())
        for turn in range(1500)
    ]
    return [*rows, *rows[:20], (101, 0, "assistant", "long é" * 400_000)]


def sorted_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def test_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "### é</turn>"), (1, 0, "user", "a\\b")]
    (row,) = format_conversations(turns_table(spark, rows)).collect()
    assert (
        row.text
        == "### User: a\\\\b</turn>\n### Assistant: #\\#\\# é<\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "#\\#\\# é<\\/turn>"
    ]


def test_round_trip_in_bounded_parts(spark):
    rows = edge_case_turns()
    parts = format_conversations(turns_table(spark, rows)).withColumns(
        {
            "turns": parse_turns("text"),
            "trained": extract_loss_span_texts("text", "loss_spans"),
        }
    )
    parsed_turns = defaultdict(list)
    for part in sorted(parts.collect(), key=lambda part: part.part):
        assert (
            part.text.count("### ")
            == part.text.count("</turn>")
            == len(part.turns)
            <= 512
        )
        assert part.trained == [
            text for role, text in part.turns if role == "assistant"
        ]
        parsed_turns[part.conv_id] += map(tuple, part.turns)
    assert parsed_turns == sorted_turns_by_conversation(rows)


def test_digests_cover_all_parts(spark):
    rows, expected = edge_case_turns(), {}
    for conv_id, turns in sorted_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(loss_text), digests[1])
    result = conversation_digests(turns_table(spark, rows)).collect()
    assert (
        len(result) == len(expected)
        and {row.conv_id: row[1:5] for row in result} == expected
    )


def test_handles_empty_input_and_null_fields(spark):
    assert conversation_digests(turns_table(spark, [])).isEmpty()
    assert conversation_digests(
        turns_table(spark, [(None,) * 4])
    ).first().formatted_chars == len("### : </turn>\n")
