"""Sort the keys of JSON that exceeds Spark's parser limits on depth, key length or string length.

Strings are decoded in chunks and hex-encoded, which hides any structural characters in them and
preserves code point order. A fold over the brackets then canonicalizes each array or object as it
closes and masks it as a scalar value. This is much slower than the parser, so it is only a
fallback for input that the parser cannot handle.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    concat,
    get,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    try_parse_json,
    unhex,
    when,
)

from evenkeel.functions.columns import let

# In the encoded form, a semicolon terminates each value and "!" marks malformed input.
_STRUCTURE, _DISGUISE = "[]{},:;", "<>()&=."
_VALUE = r"[^\[\]{},:;!]++;"
_MEMBER = rf'"[0-9A-F]*+";:{_VALUE}'
_FLAT_ARRAY = rf"\A\[(?:{_VALUE}(?:,{_VALUE})*+)?\]\z"
_FLAT_OBJECT = rf"\A\{{(?:{_MEMBER}(?:,{_MEMBER})*+)?\}}\z"
_BETWEEN_STRINGS = r"\A(?:[\[\]{},: \t\r\n]|true|false|null)*+\z"
_STRING_CHUNK = r"(?s)(?:\\u[dD][89abAB]..)?\\u....|\\.?|[^\\]{1,100000}+"


def canonicalize_json_by_fold(text: Column) -> Column:
    """Return compact JSON with sorted keys, or null if ``text`` is malformed or has duplicate keys.

    The input must not contain numbers or escaped backslashes; the caller must encode both first.
    """
    encoded = _transform_by_quotes(
        replace(text, lit('\\"'), lit("\\u0022")), _encode_hex_string, _encode_structure
    )
    stack = aggregate(split(encoded, r"(?=[\[\]{}])"), array(lit("")), _fold_step)
    root_value = regexp_substr(array_join(stack, "!", "!"), lit(rf"\A{_VALUE}\z"))
    unmasked = translate(root_value, _DISGUISE + ";", _STRUCTURE.removesuffix(";"))
    return _transform_by_quotes(unmasked, _decode_hex_string, lambda segment: segment)


def _transform_by_quotes(
    text: Column,
    quoted_fn: Callable[[Column], Column],
    unquoted_fn: Callable[[Column], Column],
) -> Column:
    def transform_segment(segment: Column, index: Column) -> Column:
        return when(index % 2 == 1, quoted_fn(segment)).otherwise(unquoted_fn(segment))

    return array_join(transform(split(text, '"'), transform_segment), "", "!")


def _encode_hex_string(content: Column) -> Column:
    def chunk_to_hex(chunk: Column) -> Column:
        return F.hex(try_parse_json(concat(lit('"'), chunk, lit('"'))).cast("string"))

    hex_chunks = transform(
        regexp_extract_all(content, lit(_STRING_CHUNK), 0), chunk_to_hex
    )
    return concat(lit('"'), array_join(hex_chunks, "", "!"), lit('";'))


def _encode_structure(between: Column) -> Column:
    terminated = regexp_replace(between, "true|false|null", "$0;")
    return when(between.rlike(_BETWEEN_STRINGS), translate(terminated, " \t\r\n", ""))


def _decode_hex_string(digits: Column) -> Column:
    return to_json(unhex(digits).cast("string").cast("variant"))


def _fold_step(stack: Column, chunk: Column) -> Column:
    """Consume one bracket and the text after it. The stack holds each open container's text."""
    bracket = left(chunk, lit(1))
    rest = substr(chunk, lit(2))
    top = get(stack, 0)
    new_top = concat(
        get(stack, 1), let(concat(top, bracket), _collapse_container), rest
    )
    return (
        when(bracket.isin("[", "{"), array_prepend(stack, chunk))
        .when(
            bracket.isin("]", "}"),
            array_prepend(F.slice(stack, 3, size(stack)), new_top),
        )
        .otherwise(array(chunk))
    )


def _collapse_container(flat: Column) -> Column:
    """Collapse an array or object into one value. Nested containers must already be collapsed."""

    def sort_members(members: Column) -> Column:
        keys = array_distinct(transform(members, lambda x: substring_index(x, ":", 1)))
        joined = concat(lit("{"), array_join(sort_array(members), ","), lit("}"))
        return when(size(keys) == size(members), joined)

    sorted_object = let(split(btrim(flat, lit("{}")), ","), sort_members)
    text = when(flat.rlike(_FLAT_ARRAY), flat).when(
        flat.rlike(_FLAT_OBJECT), sorted_object
    )
    # Chain ``replace`` calls: this runs once per container and ``translate`` is many times slower.
    for char, replacement in zip(_STRUCTURE, _DISGUISE):
        text = replace(text, lit(char), lit(replacement))
    return concat(text, lit(";"))
