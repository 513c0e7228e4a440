"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from evenkeel.llm import chat
from evenkeel.llm.chat import ChatFormat, format_conversations, with_text_parts
from evenkeel.llm.chat_parts import PART_FIELDS
from tests.support import to_multiset, frame, get_plan_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
ADVERSARIAL_FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "$1",
    "\U0001f600",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<|image|>",
]


def make_adversarial_turns():
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", None, "assistant<|im_sep|>\n"]
    turns = [
        (rng.choice([None, 1, 1, n % 9]), n, rng.choice(roles), random_text())
        for n in range(300)
    ]
    turns += [
        *turns[:20],
        (2, None, "user", None),
        (3, -1, "assistant", "long " * 100_000),
    ]
    return turns + [(4, 500, "user", "b"), (4, 500, "user", "a")]


def in_order(turns):
    conversations = {}
    normalized = [
        (c, turn is None, turn or 0, role or "", text or "")
        for c, turn, role, text in turns
    ]
    for conv_id, *_, role, text in sorted(normalized, key=lambda row: row[1:]):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def test_adversarial_turns_round_trip_through_bounded_segments(either_spark):
    turns_df = frame(either_spark, make_adversarial_turns(), TURN_SCHEMA)
    conflicting_df = turns_df.withColumns(
        dict.fromkeys(("start", "content", "pieces", "parts"), lit(7))
    )
    segments_df = format_conversations(
        with_text_parts(conflicting_df), ChatFormat(segment_chars=500)
    )
    parsed_segments = segments_df.withColumn(
        "turns", chat.parse_turns(col("text"))
    ).collect()
    conversations = {}
    for segment in sorted(parsed_segments, key=lambda segment: segment.start):
        assert segment.text.rindex(chat.TURN_START) < 500
        assert segment.text.count("<|") == 3 * len(segment.turns)
        conversations.setdefault(segment.conv_id, []).extend(map(tuple, segment.turns))
    assert conversations == in_order(make_adversarial_turns())

    def compute_digests(turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        return len(turns), hashes[0], len(loss_text), hashes[1]

    digests_df = chat.conversation_digests(segments_df).drop("formatted_chars")
    assert to_multiset(digests_df) == to_multiset(
        (conv_id, *compute_digests(turns)) for conv_id, turns in conversations.items()
    )


def test_attachments_become_ordered_placeholders_excluded_from_loss_spans(spark):
    user_parts = [
        {"type": "text", "text": "Is <|image|> this?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"text": "No: <"},
        {"text": "|"},
        {"type": "image", "width": -1},
        None,
    ]
    assistant_parts += [
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
    ]
    turns = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    schema = (
        f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
    )
    (segment,) = format_conversations(frame(spark, turns, schema)).collect()

    assert segment.text == (
        "<|im_start|>user<|im_sep|>Is <\\|image|> this?\n<|image|>\n<|audio|>\n<|document|>"
        "<|im_end|>\n<|im_start|>assistant<|im_sep|>No: <\n|\n<|image|>\n\n<|audio|>\n<|document|>"
        "<|im_end|>\n<|im_start|>user<|im_sep|><|im_end|>\n"
    )
    assert [tuple(attachment[1:]) for attachment in segment.attachments] == [
        *[("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 768)],
        *[("image", None, 1280), ("audio", None, 750), ("document", "d.mp4", 256)],
    ]
    placeholders = re.finditer(r"<\|(image|audio|document)\|>", segment.text)
    assert [attachment.start for attachment in segment.attachments] == [
        match.start() for match in placeholders
    ]
    assert segment.attachment_tokens == 3095
    assert [
        segment.text[start : start + length] for start, length in segment.loss_spans
    ] == ["No: <", "|"]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    segments_df = format_conversations(
        with_text_parts(frame(spark, make_adversarial_turns()[:9], TURN_SCHEMA))
    )
    plan = get_plan_text(chat.conversation_digests(segments_df))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    assert (
        format_conversations(with_text_parts(frame(spark, [], TURN_SCHEMA))).collect()
        == []
    )
