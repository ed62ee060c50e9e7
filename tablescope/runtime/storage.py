"""Shared scratch storage and small-file I/O on any file system that Spark supports."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Collection
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"tablescope-{uuid.uuid4().hex}"
_own_folders: set[str] = set()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_dir_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, falling back to a temporary one in local mode."""
    context = spark.sparkContext
    with _scratch_dir_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tablescope-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(Path(temp_dir).as_uri())
        return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory."""
    run_dir = f"{shared_folder(spark)}/{_RUN_FOLDER}"
    _own_folders.add(run_dir)
    return f"{run_dir}/{label}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete everything this run wrote via `scratch_path`, invalidating any DataFrames that read from it."""
    while _own_folders:
        file_system, path = _resolve_hadoop_path(spark, _own_folders.pop())
        file_system.delete(path, True)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write `df` to shared scratch storage and return a scan of it.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_bucketed(df: DataFrame, n_buckets: int, key: str) -> DataFrame:
    """Like `materialize`, but bucketed by `key` so that two such tables can be joined on it without a shuffle."""
    spark = df.sparkSession
    table_name = f"tablescope_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", path=scratch_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        # The scan retains the bucket spec, and dropping the external table leaves its files in place.
        spark.sql(f"DROP TABLE {table_name}")


def release(*tables: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if location := _materialized_paths.pop(table, None):
            file_system, path = _resolve_hadoop_path(table.sparkSession, location)
            file_system.delete(path, True)


def replace_materialized(
    old: DataFrame, new: DataFrame, label: str = "table"
) -> DataFrame:
    """Materialize the next iteration's state, then `release` the previous state, which it may depend on."""
    materialized_df = materialize(new, label)
    release(old)
    return materialized_df


class ManagedDirectories:
    """Allocates unique directories under `parent`, and only ever deletes those it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made = set()

    def new_name(self) -> str:
        """Allocate a unique directory name without creating the directory."""
        self._made.add(name := uuid.uuid4().hex)
        return name

    def path(self, name: str) -> str:
        """Return the full path of a directory."""
        return f"{self._parent}/{name}"

    def remove(self, names: Collection[str]) -> None:
        """Delete the named directories, skipping any that this instance did not allocate."""
        for name in [name for name in self._made if name in names]:
            file_system, path = _resolve_hadoop_path(self._spark, self.path(name))
            file_system.delete(path, True)
            self._made.remove(name)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file written by `write_text`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
