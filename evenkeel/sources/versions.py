"""Version files that list the data folders of each ``ParquetStore`` table."""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql.types import StructType

from evenkeel.errors import SyncError
from evenkeel.sources.files import HadoopFolder
from evenkeel.spec import TableSpec

_MAX_PUBLISH_ATTEMPTS = 10

# A local rename overwrites silently, so threads publishing to the same table must share a lock.
_PUBLISH_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


class TablePart(NamedTuple):
    """A folder of Parquet files, its partition label, and whether it came from a small load."""

    folder: str
    partition: str = ""
    is_small: bool = False


@dataclass(frozen=True)
class TableVersion:
    schema: StructType
    spec: TableSpec
    partition_by: str | None = None
    parts: tuple[TablePart, ...] = ()
    last_batches: Mapping[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {
                **vars(self),
                "schema": self.schema.jsonValue(),
                "spec": self.spec.to_dict(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        parsed = json.loads(text)
        parsed["schema"] = StructType.fromJson(parsed["schema"])
        parsed["spec"] = TableSpec.from_dict(parsed["spec"])
        parsed["parts"] = tuple(TablePart(*part) for part in parsed["parts"])
        return cls(**parsed)


class VersionLog:
    """A log of one table's immutable versions, numbered consecutively from 1."""

    def __init__(self, folder: HadoopFolder, prefix: str) -> None:
        self._folder = folder
        self._prefix = prefix
        self._last_seen = 0
        self.load = lru_cache(maxsize=2)(self._read)

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Uses exponential search to avoid listing a long version history.
        """
        version_number, step = self._last_seen, 1
        while step:
            if self._folder.exists(self._file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        self._last_seen = version_number
        return version_number

    def publish(
        self, update_fn: Callable[[TableVersion | None], TableVersion | None]
    ) -> bool:
        """Commit ``update_fn(latest version)`` as the next version, unless it is ``None``."""
        with _PUBLISH_LOCKS[self._folder.resolve(self._prefix)]:
            for _ in range(_MAX_PUBLISH_ATTEMPTS):
                version_number = self.latest_number()
                new_version = update_fn(
                    self.load(version_number) if version_number else None
                )
                if new_version is None:
                    return False
                if self._folder.create_text(
                    self._file(version_number + 1), new_version.to_json()
                ):
                    return True
        raise SyncError(
            f"could not add a version to {self._folder.resolve(self._prefix)}"
        )

    def _read(self, version_number: int) -> TableVersion:
        return TableVersion.from_json(
            self._folder.read_text(self._file(version_number))
        )

    def _file(self, version_number: int) -> str:
        return f"{self._prefix}/{version_number:010d}.json"
