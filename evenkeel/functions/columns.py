"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    lit,
    transform,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column called exactly ``name``; dots are not treated as nested field access."""
    return col(quoted(name))


def unique_column_name(candidate: str, existing: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it is not in ``existing``, ignoring case."""
    existing = {name.lower() for name in existing}
    while candidate.lower() in existing:
        candidate = f"_{candidate}"
    return candidate


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def any_null(names: Iterable[str]) -> Column:
    return any_of(named(name).isNull() for name in names)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce_zero(F.sum(value if where is None else when(where, value)))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` if the divisor is positive, otherwise 0."""
    return when(divisor > 0, try_divide(dividend, divisor)).otherwise(0.0)


def floor_div(value: Column, divisor: int) -> Column:
    """Apply integer floor division, which is exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, as an array sorted by code point."""
    labels = [when(conditions[label], label) for label in sorted(conditions)]
    return array_compact(array(*labels).cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]
