"""Canonicalize JSON so that equal values serialize to identical strings.

Spark's variant parser does most of the work: it strips whitespace, sorts keys and normalizes
escapes. However, it ignores trailing text after the first value, rounds numbers that have an
exponent or over 38 digits, and sorts keys by UTF-16 code unit instead of by code point. Every
input is checked for trailing text. The few inputs that the other two limitations could affect are
escaped before parsing and unescaped afterwards. Inputs that are too deep or too long for the
parser fall back to ``json_fold``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    ltrim,
    octet_length,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    rpad,
    rtrim,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from evenkeel.functions.columns import let
from evenkeel.functions.json_fold import canonicalize_json_by_fold

# The highest UTF-16 code unit. Prefixing supplementary characters with it makes keys sort by code
# point. Followed by "n", it is the key of a placeholder object that wraps a number.
_MARKER = "\uffff"

_NEEDS_ESCAPING = (
    r"[0-9\\\x{FFFF}-\x{10FFFF}]"
    r"(?:(?<![0-9\\])|u[dDfF]|[0-9.]{36}|[eE][+-]?[0-9]++\s*+(?:[,\]}]|$))"
)
_NUMBER = r"(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?"
_TOKEN = rf'(?s)"(?:[^"\\]++|\\.)*+"|{_NUMBER}|[^"0-9-]++|.'
_HIGH_SURROGATE = r"\\u[dD][89abAB][0-9a-fA-F]{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"

# Numbers that start more than this many places from the decimal point use scientific notation.
_MAX_PLAIN_PLACES = 64

# The parser accepts 1,000 levels, but Spark serializes recursively and can overflow the stack
# before that.
_MAX_SAFE_DEPTH = 250
_NON_BRACKETS = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++'

# After escaping, this stays just below the parser's limit of 50,000 code units per key.
_MAX_SAFE_LENGTH = 12_000


def canonical_json(text: Column) -> Column:
    """Return ``text`` as compact JSON with keys sorted by code point and no loss of precision.

    The result is null if the text is not exactly one JSON value, has a duplicate key within an
    object or contains an escaped unpaired surrogate.
    """
    starts_with_bracket = text.startswith("{") | text.startswith("[")
    ends_with_bracket = right(rtrim(text, lit(" \t\r\n")), lit(1)).isin("}", "]")
    is_too_deep = _exceeds_safe_depth(text)
    use_fast_path = starts_with_bracket & ~text.rlike(_NEEDS_ESCAPING) & ~is_too_deep
    sentinel = xxhash64(text).cast("string")
    may_be_too_large = (length(text) > _MAX_SAFE_LENGTH) | is_too_deep

    def canonicalize(escaped: Column) -> Column:
        quotes_balanced = regexp_count(escaped, lit(r'(?<!\\)"')) % 2 == 0
        fallback = when(
            may_be_too_large & quotes_balanced, canonicalize_json_by_fold(escaped)
        )
        parsed = when(
            ~is_too_deep, to_json(_parse_with_sentinel(escaped, sentinel, "variant"))
        )
        return coalesce(parsed, fallback)

    return coalesce(
        when(use_fast_path, _parse_with_sentinel(text, sentinel, "string")),
        when(
            ~starts_with_bracket | ends_with_bracket,
            _unescape_tokens(let(_escape_tokens(text), canonicalize)),
        ),
    )


def _exceeds_safe_depth(text: Column) -> Column:
    """Check whether nesting exceeds the safe depth, skipping the scan if there are few brackets."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = (
            when(depth > _MAX_SAFE_DEPTH, 0)
            .when(bracket.isin("[", "{"), 1)
            .otherwise(-1)
        )
        return depth + delta

    size = octet_length(text)
    open_count = size - octet_length(replace(replace(text, lit("[")), lit("{")))
    depth = aggregate(
        split(regexp_replace(text, _NON_BRACKETS, ""), ""), lit(0), update_depth
    )
    return (
        (size > _MAX_SAFE_DEPTH)
        & (open_count > _MAX_SAFE_DEPTH)
        & (depth > _MAX_SAFE_DEPTH)
    )


def _parse_with_sentinel(text: Column, sentinel: Column, as_type: str) -> Column:
    """Parse ``[text, sentinel]`` to check that ``text`` is exactly one complete JSON value.

    Only then is the sentinel the second element; otherwise the result is null.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return let(
        try_variant_get(wrapped, "$", f"array<{as_type}>"),
        lambda values: when(get(values, 1).cast("string") == sentinel, values[0]),
    )


def _escape_tokens(text: Column) -> Column:
    # Rewrite escaped backslashes first so that every remaining backslash starts an escape sequence.
    text = replace(text, lit("\\\\"), lit("\\u005c"))
    unpaired = (
        f"{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|(?<!{_HIGH_SURROGATE}){_LOW_SURROGATE}"
    )
    text = regexp_replace(text, unpaired, r"\\invalid")
    text = regexp_replace(text, rf"{_MARKER}|\\u[fF]{{4}}", f"{_MARKER}-")
    text = regexp_replace(
        text, rf"[\x{{10000}}-\x{{10FFFF}}]|{_HIGH_SURROGATE}", f"{_MARKER}~$0"
    )
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return array_join(transform(tokens, _escape_number), "")


def _escape_number(token: Column) -> Column:
    normalized = coalesce(_normalize_number(token), token)
    placeholder = concat(lit(f'{{"{_MARKER}n":"'), normalized, lit('"}'))
    return when(token.rlike(rf"\A{_NUMBER}\z"), placeholder).otherwise(token)


def _unescape_tokens(text: Column) -> Column:
    return regexp_replace(
        text, rf'\{{"{_MARKER}n":"([^"]*)"\}}|{_MARKER}~|({_MARKER})-', "$1$2"
    )


def _normalize_number(token: Column) -> Column:
    """Normalize a number to the parser's output format, using string edits to avoid rounding."""
    sign, integer, fraction, exponent = (
        regexp_extract(token, _NUMBER, n) for n in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    parts = struct(
        rtrim(digits, lit("0")).alias("digits"),
        (length(digits) - length(fraction) + shift).alias("point"),
    )
    return let(
        parts,
        lambda number: when(number["digits"] == "", "0").otherwise(
            concat(sign, _place_decimal_point(number["digits"], number["point"]))
        ),
    )


def _place_decimal_point(digits: Column, exponent: Column) -> Column:
    """Format the number ``0.digits * 10 ** exponent`` as a string."""
    places = exponent.try_cast("int")
    return (
        when(
            F.abs(exponent) > _MAX_PLAIN_PLACES,
            concat(lit("0."), digits, lit("e"), exponent),
        )
        .when(exponent <= 0, concat(lit("0."), repeat(lit("0"), -places), digits))
        .when(exponent >= length(digits), rpad(digits, places, "0"))
        .otherwise(overlay(digits, lit("."), places + 1, 0))
    )
