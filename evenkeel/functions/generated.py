"""Detect database-generated columns.

Their values differ between the source and the destination, so they are excluded from row
comparisons.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate

from evenkeel.functions.columns import any_of

# A generated column is identified by its exact name, a substring of its default expression or a
# substring of its type name. Matching ignores ASCII case.
GENERATED_NAMES = (
    "id",
    "created_at",
    "updated_at",
    "created_on",
    "updated_on",
    "timestamp",
)
GENERATED_DEFAULTS = ("nextval", "uuid_generate", "now()", "current_timestamp")
GENERATED_TYPE = "serial"

_UNIQUE_DEFAULTS = ("nextval", "uuid_generate")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_generated(name: str, default: str | None = None) -> bool:
    """Return whether a column is generated, based on its name and default expression."""
    return name.translate(_ASCII_LOWER) in GENERATED_NAMES or is_generated_default(
        default or ""
    )


def is_generated_default(default: str) -> bool:
    """Return whether a default expression uses a sequence, a UUID generator or the current time."""
    return any(
        marker in default.translate(_ASCII_LOWER) for marker in GENERATED_DEFAULTS
    )


def is_generated_timestamp(name: str, default: str | None = None) -> bool:
    """Return whether a generated column holds a timestamp rather than a unique identifier."""
    if is_generated_default(default or ""):
        return not any(
            marker in default.translate(_ASCII_LOWER) for marker in _UNIQUE_DEFAULTS
        )
    return name.translate(_ASCII_LOWER) != "id"


def generated_flag(name: Column, default: Column, data_type: Column) -> Column:
    """Return a non-null boolean expression that flags generated columns in a column catalog."""

    def ascii_lower(text: Column) -> Column:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)

    matches_rule = (
        ascii_lower(name).isin(*GENERATED_NAMES)
        | any_of(ascii_lower(default).contains(marker) for marker in GENERATED_DEFAULTS)
        | ascii_lower(data_type).contains(GENERATED_TYPE)
    )
    return coalesce(matches_rule, lit(False))
