"""Expose each job and report as a ``(spark, data_dir) -> DataFrame`` function over a ``Snapshot``.

Queries that write tables use a temporary warehouse and return the data read back from it. Most
queries have a companion ``.sql`` file with a reference implementation in plain DuckDB SQL, not
designed to scale; the tests compare the two results.
"""

from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "refresh",
    "steps",
    "files",
    "changes",
    "quality",
    "sales",
    "customers",
    "streams",
    "estimates",
    "upkeep",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the topic packages, keyed by name."""
    packages = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for package in packages
        for name, member in vars(package).items()
        if getattr(member, "__module__", None) == package.__name__
        and not name.startswith("_")
    }


def read_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has no exact SQL equivalent."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
