"""File system helpers for the cluster's shared storage and scratch space.

All operations use the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
"""

import tempfile
from contextlib import closing
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owned_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, *parts: str) -> str:
    """Join ``parts`` into a fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, "/".join(parts))
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of direct subfolders, or an empty list if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and folders under ``folder`` that Spark ignores as hidden."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    hidden = []
    for entry in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        name = entry.getPath().getName()
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            hidden.append(name)
        elif entry.isDirectory():
            hidden += [
                f"{name}/{child}"
                for child in list_hidden_entries(spark, f"{folder}/{name}")
            ]
    return sorted(hidden)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write ``contents`` to a small file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(contents)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def allocate_owned_folder(parent: str, suffix: str = "") -> str:
    """Allocate a unique path under ``parent`` for a folder that this run owns and may delete."""
    folder = f"{parent}/{generate_unique_name()}{suffix}"
    _owned_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete ``folder`` only if this run allocated it, or it is a partition of such a folder."""
    parent, _, name = folder.rpartition("/")
    if (parent if "=" in name else folder) not in _owned_folders:
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.delete(hadoop_path, True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder shared by all executors and deleted when the application exits."""
    folder = f"{_get_scratch_root(spark)}/orderstrata-{generate_unique_name()}"
    make_folder(spark, folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss. Downstream steps get column pruning and an
    accurate size for choosing a join strategy.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderstrata-"))
    return context.getCheckpointDir()
