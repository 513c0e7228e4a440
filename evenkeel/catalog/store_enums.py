"""The enums of a live namespace by name, with labels either declared or inferred from the data."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, count, explode, lit

from evenkeel.functions.columns import named
from evenkeel.operators.frames import local_frame, union_all
from evenkeel.sources.base import Source
from evenkeel.spec import TableSpec


@dataclass(frozen=True)
class StoreEnums:
    store: Source

    @cached_property
    def columns(self) -> dict[tuple[str, str], list[str]]:
        """A mapping from ``(enum, table)`` to the table's columns that use the enum."""
        enum_columns = defaultdict(list)
        for table, spec in self._specs.items():
            for column, enum in spec.enum_columns(table).items():
                enum_columns[enum, table].append(column)
        return enum_columns

    def labels(self) -> DataFrame:
        """Return ``enum_name``, ``enum_label`` and ``sort_order`` (0 for inferred labels)."""
        declared = {
            spec.enum_columns(table)[column]: labels
            for table, spec in self._specs.items()
            for column, labels in spec.enums.items()
        } | self.store.enums()
        records = [
            {"enum_name": enum, "enum_label": label, "sort_order": float(order)}
            for enum, labels in declared.items()
            for order, label in enumerate(labels, start=1)
        ]
        schema = "enum_name string, enum_label string, sort_order double"
        undeclared_usage = self.usage(
            {enum for enum, _ in self.columns} - declared.keys()
        )
        observed = undeclared_usage.select(
            "enum_name", explode("labels"), lit(0.0)
        ).distinct()
        return local_frame(self.store.spark, records, schema).union(observed)

    def usage(self, enums: set[str] | None = None) -> DataFrame:
        """Count the ``rows`` for each combination of ``labels`` in the columns of an ``enum_name``."""
        frames = [
            local_frame(self.store.spark, [], "enum_name string, labels array<string>")
        ]
        frames += [
            self.store.read(table).select(
                lit(enum).alias("enum_name"),
                array(*(named(column).cast("string") for column in columns)).alias(
                    "labels"
                ),
            )
            for (enum, table), columns in self.columns.items()
            if enums is None or enum in enums
        ]
        counts = (
            union_all(frames)
            .groupBy("enum_name", "labels")
            .agg(count("*").alias("rows"))
        )
        return counts.withColumn("labels", array_compact("labels"))

    @cached_property
    def _specs(self) -> dict[str, TableSpec]:
        return {table: self.store.spec(table) for table in self.store.tables()}
