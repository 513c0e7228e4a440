"""Entry points that run each operator and job on a folder of tables as ``query(spark, folder)``.

``dataset`` describes the tables expected in the folder. Jobs write only to the workspace. A
constant ending in ``_SQL`` is the DuckDB reference implementation of the query above it, and the
tests check that both return the same result.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def by_name() -> dict[str, Query]:
    """Return this package's public ``(spark, folder)`` query functions, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(import_module(module.name), _is_query)
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    expected_annotations = {"spark": SparkSession, "folder": str, "return": DataFrame}
    return inspect.get_annotations(member) == expected_annotations
