"""Open a namespace from a command-line location string."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from evenkeel.sources.base import Source, Store
from evenkeel.sources.catalog_store import CatalogStore
from evenkeel.sources.jdbc import JdbcSettings, JdbcStore
from evenkeel.sources.parquet import ParquetSource
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.sources.spark_catalog import CatalogSource
from evenkeel.spec import TableSpec

LOCATION_FORMS = """\
  store:PATH        Parquet tables written by these jobs
  store:PATH#NAME   the same, also shown as the database NAME of Spark's catalog
  jdbc:URL#SCHEMA   a schema of a relational database; public if none is given
  catalog:DATABASE  a database of Spark's catalog (read only)
  PATH              a folder with one Parquet file or folder per table (read only)
"""


def open_location(
    spark: SparkSession,
    location: str,
    *,
    specs: Mapping[str, TableSpec] | None = None,
    properties: Mapping[str, str] | None = None,
    batch_size: int = JdbcSettings.batch_size,
) -> Source | Store:
    """Open one of the ``LOCATION_FORMS``. ``properties`` and ``batch_size`` apply only to JDBC."""
    scheme, _, remainder = location.partition(":")
    if scheme == "store":
        path, _, database = remainder.partition("#")
        if database:
            return CatalogStore(spark, path, database, specs=specs)
        return ParquetStore(spark, path, specs=specs)
    if scheme == "catalog":
        return CatalogSource(spark, remainder, specs=specs)
    if scheme == "jdbc":
        url, _, schema = location.partition("#")
        settings = JdbcSettings(url, properties or {}, batch_size)
        return JdbcStore(spark, settings, schema or "public", specs=specs)
    return ParquetSource.discover(spark, location, specs=specs)
