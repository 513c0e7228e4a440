"""Write a table in several steps so that progress can be reported during the write."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from evenkeel.errors import SyncError
from evenkeel.operators.scans import file_count

_MAX_STEPS = 20
_MIN_FILES_PER_STEP = 16


@dataclass(frozen=True)
class ProgressReporter:
    """Writes in at most ``steps`` Spark jobs, passing ``report`` the running row count between them."""

    steps: int
    report: Callable[[int], None]

    def write(self, df: DataFrame, write_fn: Callable[[DataFrame], int]) -> int:
        """Write ``df`` in chunks with ``write_fn``, which must return each chunk's row count."""
        rows_written = 0
        chunks = _split_scan(df, self.steps)
        for chunk_df in chunks:
            if rows_written:
                self.report(rows_written)
            rows_written += write_fn(chunk_df)
        if len(chunks) > 1 and rows_written != df.count():
            raise SyncError("the table's files changed between the steps of its copy")
        return rows_written


NO_PROGRESS = ProgressReporter(1, lambda row_count: None)


def _split_scan(df: DataFrame, max_steps: int) -> list[DataFrame]:
    """Split a scan by file, so that each file is read once and every step uses all cores.

    A table with too few files is instead scanned twice, split into even and odd row indexes.
    """
    if max_steps < 2:
        return [df]
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return [df]
    files_per_step = max(
        df.sparkSession.sparkContext.defaultParallelism, _MIN_FILES_PER_STEP
    )
    steps, split_key = min(
        max_steps, _MAX_STEPS, file_count(df) // files_per_step
    ), F.hash(metadata["file_path"])
    if steps < 2:
        steps, split_key = 2, metadata["row_index"]
    return [df.where(pmod(split_key, steps) == step) for step in range(steps)]
