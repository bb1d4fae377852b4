"""Discovery of the queries that run on a directory of the standard input tables."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("zonetrail.plans", "zonetrail.streaming", "zonetrail.models")
_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    """Return all ``query_<name>`` functions in the library, keyed and sorted by ``<name>``."""
    queries = {}
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            for name, member in vars(import_module(module.name)).items():
                if name.startswith(_PREFIX):
                    queries[name.removeprefix(_PREFIX)] = member
    return dict(sorted(queries.items()))
