"""Typed parts of a chat message, and visitors that turn them into column expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    least,
    lit,
    regexp_replace,
    struct,
    when,
)

# Schema of a message part. The part's type determines which fields apply.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def part(**fields: Column) -> Column:
    """Build a part struct from the given ``PART_FIELDS``, setting omitted fields to null."""
    values = (
        fields.get(name, lit(None)).cast(data_type)
        for name, data_type in PART_FIELDS.items()
    )
    return struct(*(value.alias(name) for name, value in zip(PART_FIELDS, values)))


def escape_control_tokens(text: Column) -> Column:
    """Escape every ``<|``, the prefix of all control tokens, in ``text``.

    One backslash is added between the two characters, on top of any already there, so the escaping
    is reversible.
    """
    return regexp_replace(coalesce(text, lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class PartVisitor(ABC):
    """Builds a single column expression that dispatches on the part type.

    A part with an unknown or null type is treated as a document if it has a ``uri``, and as text
    otherwise.
    """

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "text", self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(
                (part["type"] == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Maps each part to a struct of ``kind``, rendered ``text``, ``uri`` and ``tokens``.

    An attachment is rendered as a placeholder such as ``<|image|>``, and ``tokens`` is the number
    of tokens a model will expand it to. Missing or non-positive sizes default to the maximum image
    size, ``default_seconds`` of audio, or one page.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 1280
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return _flattened_part(
            "text", escape_control_tokens(part["text"]), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_positive_int(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _attachment_part(
            "image", part, least(patches_x * patches_y, lit(self.max_image_tokens))
        )

    def visit_audio(self, part: Column) -> Column:
        default_tokens = lit(self.default_seconds * self.tokens_per_second)
        tokens = coalesce(
            _ceil_positive_int(part["seconds"] * self.tokens_per_second), default_tokens
        )
        return _attachment_part("audio", part, tokens)

    def visit_document(self, part: Column) -> Column:
        pages = coalesce(_ceil_positive_int(part["pages"]), lit(1))
        return _attachment_part("document", part, pages * self.tokens_per_page)


def _ceil_positive_int(value: Column) -> Column:
    """Round ``value`` up, or return null unless it is positive and within 32-bit integer range."""
    return when((value > 0) & (value < 2**31), ceil(value))


def _attachment_part(kind: str, part: Column, tokens: Column) -> Column:
    return _flattened_part(kind, lit(f"<|{kind}|>"), part["uri"], tokens)


def _flattened_part(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        uri.cast("string").alias("uri"),
        tokens.cast("bigint").alias("tokens"),
    )
