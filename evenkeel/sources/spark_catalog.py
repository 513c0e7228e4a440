"""Expose a Spark catalog database as a read-only namespace."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.columns import quoted
from evenkeel.sources.base import Source
from evenkeel.spec import TableSpec


class CatalogSource(Source):
    """A source for the tables in ``database``, in any storage format. Views are not listed."""

    is_stored = False

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        *,
        specs: Mapping[str, TableSpec] | None = None,
    ) -> None:
        super().__init__(spark, database, f"catalog:{database}", specs=specs)

    def read(self, table: str) -> DataFrame:
        qualified_name = f"{self.name}.{quoted(table)}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise self._missing(table)
        return self.spark.table(qualified_name)

    def _table_names(self) -> Iterable[str]:
        tables = self.spark.catalog.listTables(self.name)
        return [t.name for t in tables if not t.isTemporary and t.tableType != "VIEW"]
