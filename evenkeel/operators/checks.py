"""Validate rows against a target table's declared constraints.

A database rejects invalid rows one at a time on insert, while files enforce no constraints. These
operators find all invalid rows up front. The ``validate_`` and ``require_`` functions raise an
error instead of returning the violations.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from evenkeel.errors import ConstraintError, SchemaError
from evenkeel.functions.columns import (
    any_null,
    any_of,
    first_matching_label,
    named,
    unique_column_name,
)
from evenkeel.operators.conform import cast_to_field, overflow_conditions
from evenkeel.operators.frames import DEST, SIDE, SOURCE, is_side, project, union_sides
from evenkeel.operators.skew import lookup
from evenkeel.spec import TableSpec

LOADED = "loaded"
PRESENT = "present"


@dataclass(frozen=True)
class Rule:
    """A constraint on a single column; ``broken`` is true for rows that violate it."""

    column_name: str
    rule_name: str
    broken: Column


def value_rules(
    source_schema: StructType, target_schema: StructType, spec: TableSpec
) -> list[Rule]:
    """Build the ``not_null``, ``length`` and ``precision`` rules for loading into the target."""
    rules = [Rule(name, "not_null", named(name).isNull()) for name in spec.required]
    rules += [
        Rule(name, "length", length(named(name)) > limit)
        for name, limit in spec.max_length.items()
    ]
    rules += [
        Rule(name, "precision", overflow)
        for name, overflow in overflow_conditions(source_schema, target_schema).items()
    ]
    return [rule for rule in rules if rule.column_name in source_schema.names]


def label_rules(
    source_schema: StructType, enums: Mapping[str, Sequence[str]]
) -> list[Rule]:
    """Build the ``label`` rules: a non-null value must exactly match one of its enum's labels."""
    return [
        Rule(name, "label", ~named(name).isin(*labels))
        for name, labels in enums.items()
        if name in source_schema.names
    ]


def all_rules(
    source_schema: StructType, target_schema: StructType, spec: TableSpec
) -> list[Rule]:
    return value_rules(source_schema, target_schema, spec) + label_rules(
        source_schema, spec.enums
    )


def find_rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule that it violates, with ``column_name`` and ``rule_name``."""
    rule_results = array(
        *(
            struct(lit(rule.column_name), lit(rule.rule_name), rule.broken)
            for rule in rules
        )
    ).cast("array<struct<column_name:string,rule_name:string,_broken:boolean>>")
    invalid_df = rows.where(any_of(rule.broken for rule in rules))
    return invalid_df.select("*", inline(rule_results)).where("_broken").drop("_broken")


def find_unknown_labels(
    rows: DataFrame, enums: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each invalid enum value as ``column_name``, ``bad_label`` and a ``bad_rows`` count."""
    value_by_column = create_map(
        *(part for name in enums for part in (lit(name), named(name)))
    )
    return (
        find_rule_violations(project(rows, enums), label_rules(rows.schema, enums))
        .groupBy(
            "column_name",
            value_by_column[col("column_name")].cast("string").alias("bad_label"),
        )
        .agg(F.count("*").alias("bad_rows"))
    )


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of ``key`` that contain a null or are duplicated.

    ``key_rows`` is the row count for each key and ``distinct_rows`` its distinct row count. A
    distinct count of 1 means that dropping exact duplicates would make the key unique.
    """
    row_counts_df = rows.groupBy(*map(named, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    violation_type = first_matching_label(
        {"null_key": any_null(key), "duplicate": F.sum("_copies") > 1}
    )
    return (
        row_counts_df.groupBy(*map(named, key))
        .agg(
            violation_type.alias("problem"),
            F.sum("_copies").alias("key_rows"),
            F.count("*").alias("distinct_rows"),
        )
        .where(col("problem").isNotNull())
    )


def with_load_outcome(
    source_df: DataFrame, target_df: DataFrame, spec: TableSpec, outcome_column: str
) -> DataFrame:
    """Add ``outcome_column`` with the first applicable outcome of loading each row by key.

    The outcomes are ``null_key``, ``null_<column>``, ``long_<column>``, ``out_of_range``,
    ``bad_label``, ``present`` (the key exists in the target), ``duplicate_key`` (several valid rows
    share a new key, so all are rejected) and ``loaded``.
    """
    rules = all_rules(source_df.schema, target_df.schema, spec)
    reject_reason = coalesce(
        *(when(rule.broken, _reason(rule, spec)) for rule in rules)
    )
    key = {
        name: cast_to_field(source_df.schema, target_df.schema[name])
        for name in spec.key
    }
    valid_keys_df = source_df.where(reject_reason.isNull()).select(*key.values())
    side_column = unique_column_name(SIDE, key)
    all_keys_df = union_sides(valid_keys_df, project(target_df, key), side_column)
    conflict_conditions = {
        PRESENT: bool_or(is_side(DEST, side_column)),
        "duplicate_key": count_if(is_side(SOURCE, side_column)) > 1,
    }
    key_outcomes_df = all_keys_df.groupBy(*map(named, key)).agg(
        first_matching_label(conflict_conditions).alias(outcome_column)
    )
    joined_df = lookup(source_df, key_outcomes_df, key)
    return joined_df.withColumn(
        outcome_column, coalesce(reject_reason, named(outcome_column), lit(LOADED))
    )


def validate_columns(
    columns: Sequence[str], target_schema: StructType, spec: TableSpec
) -> None:
    """Raise if the target lacks any of ``columns``, or if a required column is missing.

    A required column may be omitted if it is generated or has a default.
    """
    unknown_columns = [name for name in columns if name not in target_schema.names]
    if unknown_columns:
        raise SchemaError(f"the target lacks the columns {unknown_columns}")
    required_columns = spec.content_columns(spec.required)
    missing_columns = [
        name for name in required_columns if name not in (*columns, *spec.defaults)
    ]
    if missing_columns:
        raise SchemaError(
            f"the target requires the columns {missing_columns}, which have no default"
        )


def validate_rules(rows: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise if any row violates a rule. Scans the checked columns once, unless there are no rules."""
    if rules:
        _raise_on_violations(rules, rows.agg(*_violation_counts(rules)).first())


def observe_rules(
    rows: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``validate_rules``, but avoids an extra scan of rows that are expensive to compute.

    Returns:
        The observed DataFrame, and a callback to run after writing it that raises on violations.
    """
    if not rules:
        return rows, lambda: None
    observation = Observation()
    observed_df = rows.observe(observation, *_violation_counts(rules))
    return observed_df, lambda: _raise_on_violations(rules, observation.get.values())


def require_unique(
    rows: DataFrame, key: Sequence[str], beside: DataFrame | None = None
) -> None:
    """Raise if ``key`` has duplicates across ``rows`` and the optional table ``beside``."""
    if not key:
        return
    keys_df = project(rows, key)
    if beside is not None:
        keys_df = keys_df.unionByName(project(beside, key))
    key_counts_df = keys_df.groupBy(*map(named, key)).agg(F.count("*").alias("_copies"))
    duplicate_count = key_counts_df.where(col("_copies") > 1).count()
    if duplicate_count:
        raise ConstraintError(
            f"{duplicate_count} values of the key ({', '.join(key)}) would repeat"
        )


def _violation_counts(rules: Sequence[Rule]) -> list[Column]:
    return [count_if(rule.broken).alias(f"rule_{i}") for i, rule in enumerate(rules)]


def _raise_on_violations(rules: Sequence[Rule], counts: Iterable[int]) -> None:
    violations = [
        f"{rule.rule_name} of {rule.column_name} in {count} rows"
        for rule, count in zip(rules, counts, strict=True)
        if count
    ]
    if violations:
        raise ConstraintError("broken rules: " + "; ".join(violations))


def _reason(rule: Rule, spec: TableSpec) -> str:
    reasons = {
        "not_null": (
            "null_key" if rule.column_name in spec.key else f"null_{rule.column_name}"
        ),
        "length": f"long_{rule.column_name}",
        "precision": "out_of_range",
        "label": "bad_label",
    }
    return reasons[rule.rule_name]
