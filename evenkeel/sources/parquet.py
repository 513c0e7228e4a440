"""Plain Parquet files or folders as a read-only namespace."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.sources.base import Source
from evenkeel.sources.files import HadoopFolder, escape_glob
from evenkeel.spec import TableSpec


class ParquetSource(Source):
    """A source backed by Parquet ``paths``, keyed by table name."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        *,
        name: str = "source",
        specs: Mapping[str, TableSpec] | None = None,
        location: str | None = None,
    ) -> None:
        super().__init__(
            spark, name, location or ",".join(sorted(paths.values())), specs=specs
        )
        self.paths = dict(paths)

    @classmethod
    def discover(
        cls,
        spark: SparkSession,
        path: str,
        *,
        prefix: str = "",
        name: str | None = None,
        specs: Mapping[str, TableSpec] | None = None,
    ) -> ParquetSource:
        """Discover tables from folder entries ``<prefix><table>`` or ``<prefix><table>.parquet``."""
        folder = HadoopFolder(spark, path)
        if not folder.exists():
            raise FileNotFoundError(folder.uri)
        paths = {
            entry.removeprefix(prefix).removesuffix(".parquet"): escape_glob(
                folder.resolve(entry)
            )
            for entry in folder.names(prefix=prefix)
            if not entry.startswith(("_", "."))
        }
        name = name or folder.uri.rpartition("/")[2]
        return cls(spark, paths, name=name, specs=specs, location=folder.uri)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def count(self, table: str) -> int:
        # With an empty schema, Spark skips schema inference and reads only the Parquet footers.
        return self.spark.read.schema(StructType()).parquet(self._path(table)).count()

    def _table_names(self) -> Iterable[str]:
        return self.paths

    def _path(self, table: str) -> str:
        if table not in self.paths:
            raise self._missing(table)
        return self.paths[table]
