"""Format conversations for training, with built-in functions only.

A turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line break. Its content
is its parts in order, one per line: texts as they are, attachments as placeholders. Roles and texts
are escaped reversibly, so no input can forge a turn or a placeholder.

The output comes in segments of whole turns. An ordinary conversation is one segment. A very long
one is many, which different tasks make.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    zip_with,
)

from evenkeel.llm.chat_parts import (
    Flattener,
    PartVisitor,
    escape_control_tokens,
    part,
    unescape_control_tokens,
)
from evenkeel.operators.timeline import Timeline, running_sum

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
PART_SEPARATOR = "\n"

_TURN_ORDER = ("unnumbered", "turn", "role", "content", "places")


@dataclass(frozen=True)
class ChatFormat:
    """How conversations are written.

    Attributes:
        flattener: Gives each part the fields that ``Flattener`` gives it.
        loss_roles: The roles whose texts a model is to learn.
        segment_chars: A segment holds the turns that start within one stretch of this length.
    """

    flattener: PartVisitor = Flattener()
    loss_roles: Sequence[str] = ("assistant",)
    segment_chars: int = 2**18


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns that have a plain ``text`` the ``parts`` that ``format_conversations`` takes."""
    return turns.withColumn("parts", array(part(type=lit("text"), text=col("text"))))


def format_conversations(
    turns: DataFrame, style: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``), ignoring other columns.

    Every row is a turn, repeated rows too. They are ordered by ``turn`` with null last, and then by
    role and content. A null role, text or list of parts is empty, and rows with a null ``conv_id``
    are one conversation.

    Returns:
        ``conv_id``, ``start`` (the code points in earlier segments), ``text``, ``loss_spans``
        (``start``, ``length``), ``attachments`` (``start``, ``kind``, ``uri``, ``tokens``) and
        their sum ``attachment_tokens``. Starts in the lists count code points of ``text`` from 0.
    """
    written = concat(lit(TURN_START), "role", lit(ROLE_END), "content", lit(TURN_END))
    ordered = Timeline.of(
        _flatten_turns(turns, style), ["conv_id"], _TURN_ORDER, sample_from=turns
    )
    placed = ordered.before(start=running_sum(F.length(written))).rows.fillna(
        {"start": 0}
    )
    turn = struct("start", written.alias("text"), "places")
    segments = placed.groupBy("conv_id", floor(col("start") / style.segment_chars)).agg(
        F.min("start").alias("start"), sort_array(collect_list(turn)).alias("turns")
    )

    def moved(turn: Column) -> Column:
        shift = turn["start"] - col("start")
        return transform(
            turn["places"], lambda at: at.withField("start", at["start"] + shift)
        )

    segments = segments.withColumn("places", flatten(transform("turns", moved)))
    learned = F.filter("places", lambda at: at["learned"])
    attached = F.filter("places", lambda at: at["kind"] != "text")
    no_tokens = lit(0).cast("bigint")
    return segments.select(
        "conv_id",
        "start",
        array_join("turns.text", "").alias("text"),
        _select_struct_fields(learned, "start", "length").alias("loss_spans"),
        _select_struct_fields(attached, "start", "kind", "uri", "tokens").alias(
            "attachments"
        ),
        aggregate("places.tokens", no_tokens, lambda a, b: a + b).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Read a formatted text back into its turns' unescaped ``role`` and ``text``."""

    def parsed(written: Column) -> Column:
        inner = substr(written, lit(len(TURN_START) + 1))
        role, content = (substring_index(inner, ROLE_END, side) for side in (1, -1))
        return struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(content).alias("text"),
        )

    pieces = split(text, re.escape(TURN_END))
    return transform(F.filter(pieces, lambda piece: piece != ""), parsed)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Everything under the loss mask, unescaped, with nothing between."""
    pieces = transform(
        spans,
        lambda at: unescape_control_tokens(substr(text, at["start"] + 1, at["length"])),
    )
    return array_join(pieces, "")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted ``segments`` back into figures that can be held against their input.

    SHA-256 cannot be computed in parts, so this audit, unlike the formatting, needs each
    conversation to fit in one row.

    Returns:
        ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, a line each),
        ``loss_chars`` and ``loss_sha256`` (of its ``loss_text``) and ``formatted_chars``.
    """
    parsed = segments.withColumn("turns", parse_turns(col("text")))
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    piece = struct(
        "start",
        array_join(lines, "").alias("lines"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    whole = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    loss = array_join("pieces.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pieces.lines", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _flatten_turns(turns: DataFrame, style: ChatFormat) -> DataFrame:
    """Each turn's escaped ``role`` and ``content``, and the ``places`` of its parts in the turn."""
    pieces = transform(
        coalesce("parts", array()), lambda one: style.flattener.visit(one)
    )
    visited = turns.select(
        "conv_id",
        "turn",
        escape_control_tokens(col("role")).alias("role"),
        coalesce(col("role").isin(*style.loss_roles), lit(False)).alias("learned"),
        pieces.alias("pieces"),
    )

    def next_start(starts: Column, text: Column) -> Column:
        end = element_at(starts, -1) + F.length(text)
        return array_append(starts, end + len(PART_SEPARATOR))

    def place(piece: Column, start: Column) -> Column:
        length = F.length(piece["text"])
        is_learned = col("learned") & (piece["kind"] == "text") & (length > 0)
        described = (piece[name].alias(name) for name in ("kind", "uri", "tokens"))
        return struct(
            start.alias("start"),
            length.alias("length"),
            is_learned.alias("learned"),
            *described
        )

    first = array(F.length("role") + len(TURN_START + ROLE_END))
    starts = F.slice(aggregate("pieces.text", first, next_start), 1, size("pieces"))
    return visited.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        "role",
        array_join("pieces.text", PART_SEPARATOR).alias("content"),
        zip_with("pieces", starts, place).alias("places"),
    )


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda one: struct(*(one[name].alias(name) for name in names))
    )
