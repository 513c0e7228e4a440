"""Catalog snapshots: table, column, constraint and enum metadata for many databases."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructType

from evenkeel.catalog.store_enums import StoreEnums
from evenkeel.operators.frames import DEST, SOURCE, local_frame, is_side, union_sides
from evenkeel.sources.base import LEDGER_TABLE, Source
from evenkeel.spec import TableSpec
from evenkeel.threads import run_in_parallel
from evenkeel.workspace import save

TABLE_KEY = ["source_db", "table_name"]

BASE_TABLE = "BASE TABLE"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
INDEX = "index"

SCHEMAS = {
    "tables": """source_db string, side string, table_name string, table_type string,
        table_schema string, db_host string, row_count bigint""",
    "columns": """source_db string, side string, table_name string, column_name string,
        ordinal_position int, data_type string, is_nullable string, column_default string,
        character_maximum_length int, numeric_precision int, numeric_scale int, udt_name string,
        full_type string""",
    "constraints": """source_db string, side string, table_name string, constraint_kind string,
        constraint_name string, column_name string, key_position int, foreign_table_name string,
        foreign_column_name string, definition string""",
    "enums": """source_db string, side string, enum_name string, enum_label string,
        sort_order double""",
}

Record = dict[str, Any]


class Catalog:
    """The four metadata tables in ``SCHEMAS``, each loaded lazily by ``load(name)``.

    In every row, ``source_db`` identifies a database pair and ``side`` is ``source`` or ``dest``.
    """

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        self._load = load

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Catalog:
        return cls(lambda name: spark.read.parquet(_path(folder, name)))

    @classmethod
    def of_stores(
        cls, source: Source, dest: Source, *, count_rows: bool = True
    ) -> Catalog:
        """Snapshot two live namespaces. Row counts are null unless ``count_rows`` is true."""

        def describe(table_ref: tuple[str, Source, str]) -> dict[str, list[Record]]:
            side, store, table = table_ref
            key_fields = {"source_db": source.name, "side": side, "table_name": table}
            metadata = _describe_table(store, table, count_rows)
            return {
                name: [key_fields | record for record in metadata[name]]
                for name in metadata
            }

        sides = ((SOURCE, source), (DEST, dest))
        table_refs = [
            (side, store, table) for side, store in sides for table in store.tables()
        ]
        table_metadata = run_in_parallel(source.spark, describe, table_refs)

        def load(name: str) -> DataFrame:
            if name == "enums":
                labels = union_sides(
                    StoreEnums(source).labels(), StoreEnums(dest).labels()
                )
                return labels.select(lit(source.name).alias("source_db"), "*")
            records = [
                record for metadata in table_metadata for record in metadata[name]
            ]
            return local_frame(source.spark, records, SCHEMAS[name])

        return cls(load)

    def write(self, folder: str) -> Catalog:
        """Write the snapshot to a new folder and return a catalog backed by the written files."""
        frames = {name: self._load(name) for name in SCHEMAS}
        spark = frames["tables"].sparkSession
        saved = run_in_parallel(
            spark, lambda name: save(frames[name], _path(folder, name)), frames
        )
        return Catalog(dict(zip(frames, saved)).__getitem__)

    @cached_property
    def tables(self) -> DataFrame:
        return self._load("tables")

    @cached_property
    def columns(self) -> DataFrame:
        return self._load("columns")

    @cached_property
    def constraints(self) -> DataFrame:
        return self._load("constraints")

    @cached_property
    def enums(self) -> DataFrame:
        return self._load("enums")

    def base_tables(self, *sides: str) -> DataFrame:
        """Return the tables that jobs copy on the given sides, excluding views and the ledger."""
        is_copied = (col("table_type") == BASE_TABLE) & (
            col("table_name") != LEDGER_TABLE
        )
        return self.tables.where(is_copied & col("side").isin(*sides))

    def source_foreign_keys(self) -> DataFrame:
        return self.constraints.where(
            is_side(SOURCE) & (col("constraint_kind") == FOREIGN_KEY)
        )


def column_overview(catalog: Catalog) -> DataFrame:
    """List each column of a store snapshot with its full type, key position and table row count."""
    join_keys = [*TABLE_KEY, "side"]
    primary_keys = catalog.constraints.where(col("constraint_kind") == PRIMARY_KEY)
    return (
        catalog.columns.join(primary_keys, [*join_keys, "column_name"], "left")
        .join(catalog.tables, join_keys)
        .select(
            "source_db",
            "side",
            "table_name",
            "column_name",
            "ordinal_position",
            col("full_type").alias("data_type"),
            "key_position",
            col("row_count").alias("table_rows"),
        )
    )


def _describe_table(
    store: Source, table: str, count_rows: bool
) -> dict[str, list[Record]]:
    spec = store.spec(table)
    table_record = {
        "table_type": BASE_TABLE,
        "table_schema": store.name,
        "db_host": store.host,
        "row_count": store.count(table) if count_rows else None,
    }
    return {
        "tables": [table_record],
        "columns": list(_columns(table, store.schema(table), spec)),
        "constraints": list(_constraints(table, spec)),
    }


def _columns(table: str, schema: StructType, spec: TableSpec) -> Iterator[Record]:
    for position, field in enumerate(schema, start=1):
        full_type = field.dataType.simpleString()
        is_decimal = isinstance(field.dataType, DecimalType)
        yield {
            "column_name": field.name,
            "ordinal_position": position,
            "data_type": re.split(r"[(<]", full_type)[0],
            "is_nullable": "NO" if field.name in spec.required else "YES",
            "column_default": spec.defaults.get(field.name),
            "character_maximum_length": spec.max_length.get(field.name),
            "numeric_precision": field.dataType.precision if is_decimal else None,
            "numeric_scale": field.dataType.scale if is_decimal else None,
            "udt_name": spec.enum_columns(table).get(field.name, full_type),
            "full_type": full_type,
        }


def _constraints(table: str, spec: TableSpec) -> Iterator[Record]:
    for position, column in enumerate(spec.key, start=1):
        yield {
            "constraint_kind": PRIMARY_KEY,
            "constraint_name": f"{table}_pkey",
            "column_name": column,
            "key_position": position,
        }
    for fk in spec.foreign_keys:
        for position, (column, parent_column) in enumerate(
            zip(fk.columns, fk.parent_columns), start=1
        ):
            yield {
                "constraint_kind": FOREIGN_KEY,
                "constraint_name": fk.name,
                "column_name": column,
                "key_position": position,
                "foreign_table_name": fk.parent,
                "foreign_column_name": parent_column,
            }
    for index in spec.indexes:
        yield {"constraint_kind": INDEX, "constraint_name": index}


def _path(folder: str, name: str) -> str:
    return f"{folder}/catalog_{name}.parquet"
