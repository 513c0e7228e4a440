"""File operations used by stores, on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(root).toString()

    def resolve(self, relative_path: str) -> str:
        return f"{self.uri}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._path(relative_path))

    def names(self, relative_path: str = "", prefix: str = "") -> list[str]:
        """List a subfolder's entries that start with ``prefix``; empty if it does not exist."""
        pattern = self._path_class(
            escape_glob(f"{self.resolve(relative_path)}/{prefix}") + "*"
        )
        return [
            entry.getPath().getName()
            for entry in self._system.globStatus(pattern) or ()
        ]

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, relative_path: str, data: bytes) -> None:
        """Write a file that must not exist yet."""
        stream = self._system.create(self._path(relative_path), False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> bool:
        """Atomically create a text file. Return ``False`` if it already exists."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        self.write(temp_path, text.encode())
        final_path = self._path(relative_path)
        if self._system.exists(final_path) or not self._system.rename(
            self._path(temp_path), final_path
        ):
            self.discard(temp_path)
            return False
        return True

    def discard(self, relative_path: str = "") -> None:
        """Recursively delete temporary output that the caller just wrote under a unique name."""
        self._system.delete(self._path(relative_path), True)

    def _path(self, relative_path: str) -> object:
        return self._path_class(self.resolve(relative_path))
