"""Compare and fingerprint rows by content.

Null equals null and NaN equals NaN. Floats are compared after rounding and JSON by parsed value;
everything else is compared exactly, including floats inside arrays, maps and structs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    map_entries,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from evenkeel.functions.canonical import (
    FLOAT_TYPES,
    NESTED_TYPES,
    canonical_json_or_text,
    round_float,
)
from evenkeel.functions.columns import named

# Rows are serialized to strings for hashing, and this character prefixes every structural marker.
# It is doubled inside values, so no value can be mistaken for a null marker or a delimiter.
_ESCAPE = "\x1b"
_NULL, _NEXT, _OPEN, _CLOSE = (_ESCAPE + marker for marker in "0,[]")

# Types that Spark cannot hash or compare natively, or only by skipping nested nulls.
_OPAQUE_TYPES = (*NESTED_TYPES, VariantType)


@dataclass(frozen=True)
class Content:
    """The columns that make up a row's content, and which of them contain JSON.

    Both sides of a comparison must have these columns with these types.
    """

    fields: tuple[StructField, ...]
    json_columns: frozenset[str] = frozenset()
    round_floats: bool = True

    @classmethod
    def of(
        cls,
        schema: StructType,
        columns: Iterable[str] | None = None,
        json_columns: Iterable[str] = (),
    ) -> Content:
        """Build from ``columns`` of ``schema`` (all by default), ignoring column order."""
        names = sorted(schema.names if columns is None else columns)
        return _shared(
            cls(tuple(schema[name] for name in names), frozenset(json_columns))
        )

    @classmethod
    def identical(cls, schema: StructType) -> Content:
        """Use all columns as stored, without float rounding or JSON parsing, to verify a copy."""
        return replace(cls.of(schema), round_floats=False)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def exact_names(self) -> list[str]:
        """Names of the scalar columns that are compared as stored, without normalization."""
        return [field.name for field in self.fields if self._is_exact(field)]

    @property
    def json_names(self) -> list[str]:
        return [field.name for field in self.fields if self._is_json(field)]

    @cached_property
    def hashable_forms(self) -> dict[str, Column]:
        """A hashable scalar per column, equal for two rows if and only if their values match."""
        return {
            field.name: (
                self._token(named(field.name), field)
                if isinstance(field.dataType, _OPAQUE_TYPES)
                else self._normal(named(field.name), field)
            )
            for field in self.fields
        }

    @cached_property
    def fingerprint(self) -> Column:
        """The SHA-256 hash of the row's content, as 64 hex digits."""
        tokens = [self._token(named(field.name), field) for field in self.fields]
        return sha2(concat_ws(_NEXT, *tokens), 256)

    def differences(self, left: Column, right: Column) -> dict[str, Column]:
        """Return a flag per column that is true if the structs ``left`` and ``right`` differ in it."""
        return {
            field.name: ~self._same(left[field.name], right[field.name], field)
            for field in self.fields
        }

    def _same(self, left: Column, right: Column, field: StructField) -> Column:
        if self._is_exact(field):
            return left.eqNullSafe(right)
        tokens = transform(array(left, right), lambda value: self._token(value, field))
        tokens_equal = size(array_distinct(tokens)) == 1
        if isinstance(field.dataType, (StringType, *FLOAT_TYPES)):
            # Most pairs are identical as stored, so short-circuit to avoid parsing or rounding.
            return left.eqNullSafe(right) | tokens_equal
        return tokens_equal

    def _is_json(self, field: StructField) -> bool:
        return field.name in self.json_columns and isinstance(
            field.dataType, StringType
        )

    def _is_exact(self, field: StructField) -> bool:
        return not (
            self._is_json(field)
            or isinstance(field.dataType, FLOAT_TYPES + _OPAQUE_TYPES)
        )

    def _normal(self, value: Column, field: StructField) -> Column:
        if self._is_json(field):
            return canonical_json_or_text(value)
        if self.round_floats and isinstance(field.dataType, FLOAT_TYPES):
            return round_float(value)
        return value

    def _token(self, value: Column, field: StructField) -> Column:
        return _encode(self._normal(value, field), field.dataType)


@lru_cache
def _shared(content: Content) -> Content:
    """Intern equal instances so that every streaming micro-batch reuses the cached expressions."""
    return content


def _encode(value: Column, data_type: DataType) -> Column:
    return coalesce(_encode_non_null(value, data_type), lit(_NULL))


def _encode_non_null(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return F.replace(value, lit(_ESCAPE), lit(_ESCAPE * 2))
        case BinaryType():
            return F.hex(value)
        case TimestampType():
            return unix_micros(value).cast("string")
        case VariantType():
            return canonical_json_or_text(to_json(value, {"timeZone": "UTC"}))
        case ArrayType(elementType=element_type):
            return _wrap_in_brackets(
                transform(value, lambda element: _encode(element, element_type))
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            entries = transform(
                map_entries(value), lambda entry: _encode(entry, entry_type)
            )
            return _wrap_in_brackets(sort_array(entries))
        case StructType(fields=fields):
            sorted_fields = sorted(fields, key=lambda field: field.name)
            tokens = [
                _encode(value[field.name], field.dataType) for field in sorted_fields
            ]
            return when(value.isNotNull(), _wrap_in_brackets(array(*tokens)))
        case _:
            return value.cast("string")


def _wrap_in_brackets(tokens: Column) -> Column:
    # A delimiter follows every element, so an empty array differs from one with an empty string.
    joined = array_join(array_append(tokens, lit(_CLOSE)), _NEXT)
    return concat(lit(_OPEN), joined)
