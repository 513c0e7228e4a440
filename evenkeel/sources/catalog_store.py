"""A Parquet store whose tables can be queried through the Spark catalog."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from evenkeel.errors import SchemaError
from evenkeel.functions.columns import quoted
from evenkeel.sources.base import LEDGER_TABLE
from evenkeel.sources.files import escape_glob
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.sources.versions import TableVersion
from evenkeel.spec import TableSpec


class CatalogStore(ParquetStore):
    """Exposes each table as ``database.table``, a SQL view over its committed Parquet folders.

    The view is replaced atomically after every write, so ``spark.table`` never sees a partial
    write, and readers do not need this library. Table names must be valid catalog identifiers:
    lower-case letters, digits and underscores.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        *,
        specs: Mapping[str, TableSpec] | None = None,
    ) -> None:
        super().__init__(spark, path, name=database, specs=specs)
        self._file_schema = lru_cache(
            lambda folder: spark.read.parquet(escape_glob(folder)).schema
        )
        # Use a separate location so that dropping the database cannot delete the table data.
        database_location = f"{self.location}/.catalog".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{database_location}'"
        )
        # This also repairs any view left stale by a job that crashed just after its commit.
        for table in self.tables():
            self._show(table)

    def qualified(self, table: str) -> str:
        """Return the qualified table name for use with ``spark.table`` and SQL."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def _publish(
        self,
        table: str,
        update_fn: Callable[[TableVersion | None], TableVersion | None],
    ) -> bool:
        if not re.fullmatch("[a-z0-9_]+", table):
            raise SchemaError(f"Spark's catalog cannot hold a table named {table!r}")
        published = super()._publish(table, update_fn)
        if published and table != LEDGER_TABLE:
            self._show(table)
        return published

    def _show(self, table: str) -> None:
        schema = self._state(table).schema
        scans = [
            f"SELECT {_build_select_list(schema, file_schema.names)} FROM parquet.{quoted(pattern)}"
            for file_schema, folders in self._by_file_schema(self.folders(table))
            for pattern in _build_glob_patterns(folders)
        ]
        query = (
            " UNION ALL ".join(scans)
            or f"SELECT {_build_select_list(schema, [])} LIMIT 0"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS {query}")

    def _by_file_schema(
        self, folders: list[str]
    ) -> Iterator[tuple[StructType, list[str]]]:
        """Group folders by file schema. Schemas only ever widen, so each group is contiguous."""
        while folders:
            file_schema = self._file_schema(folders[0])
            end = bisect_left(
                folders,
                True,
                key=lambda folder: self._file_schema(folder) != file_schema,
            )
            yield file_schema, folders[:end]
            folders = folders[end:]


def _build_glob_patterns(folders: list[str]) -> list[str]:
    names_by_parent = defaultdict(list)
    for folder in folders:
        parent, _, name = folder.rpartition("/")
        names_by_parent[escape_glob(parent)].append(
            escape_glob(name).replace(",", "\\,")
        )
    return [
        f"{parent}/{{{','.join(names)}}}" for parent, names in names_by_parent.items()
    ]


def _build_select_list(schema: StructType, stored: list[str]) -> str:
    column_exprs = (quoted(name) if name in stored else "NULL" for name in schema.names)
    return ", ".join(
        f"CAST({expr} AS {_type_sql(field)}) AS {quoted(field.name)}"
        for expr, field in zip(column_exprs, schema)
    )


def _type_sql(field: StructField) -> str:
    return StructType().add("x", field.dataType).toNullable().toDDL().removeprefix("x ")
