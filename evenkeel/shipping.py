"""Make this package importable in the executors' Python workers."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from evenkeel.sources.files import HadoopFolder
from evenkeel.workspace import new_scratch_path

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    package_dir = Path(__file__).parent
    spark_context = spark.sparkContext
    with _lock:
        if spark_context in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = HadoopFolder(spark, new_scratch_path(spark, "modules"))
        zip_name = f"{uuid.uuid4().hex}.zip"
        folder.write(zip_name, zip_buffer.getvalue())
        spark_context.addPyFile(folder.resolve(zip_name))
        _shipped_contexts.add(spark_context)
