"""DataFrames as a read-only namespace, for any input that Spark can read."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.base import Source
from evenkeel.spec import TableSpec


class FrameSource(Source):
    """A source backed by DataFrames keyed by table name. A job may evaluate each more than once."""

    is_stored = False

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        *,
        name: str = "source",
        specs: Mapping[str, TableSpec] | None = None,
        is_batch: bool = False,
    ) -> None:
        super().__init__(spark, name, f"frames:{name}", specs=specs)
        self._frames = dict(frames)
        self.is_batch = is_batch

    def read(self, table: str) -> DataFrame:
        if table not in self._frames:
            raise self._missing(table)
        return self._frames[table]

    def _table_names(self) -> Iterable[str]:
        return self._frames
