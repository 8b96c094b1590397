"""Saved tables on a shared file system, as versions that appear all at once.

A saved table is a folder. Each write goes to a new folder within it, and an
empty file in its log, created after the last row is written, makes that folder
the current version. Readers go by the newest entry of the log, so they never
see an unfinished write, and a write that breaks off changes nothing. Older
versions stay until the owner of the folder removes them; one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


#: Scratch folders made within the innermost `temporary_tables` block, if there is one.
_made_inside: ContextVar[list[str] | None] = ContextVar("made_inside", default=None)


def scratch_path(spark: SparkSession) -> str:
    """A new folder under the shared checkpoint folder, removed when the application ends.

    Raises where the session names no shared folder: executors do not see each
    other's local disks.
    """
    from ..session import checkpoint_root

    folder = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    if (made := _made_inside.get()) is not None:
        made.append(folder)
    return f"{folder}/data"


def checkpoint_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage by writing `df` as a Parquet table in a new scratch folder.

    Columnar and with statistics, so later joins still see its size.
    """
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Removes the scratch tables that are made within the block when it ends.

    Yields a function that writes a result which outlives the block. Any other
    DataFrame over the block's tables can't be read after it.
    """
    outside, made = _made_inside.get(), []
    token = _made_inside.set(made)

    def outlast(df: DataFrame) -> DataFrame:
        inside = _made_inside.set(outside)
        try:
            return checkpoint_table(spark, df)
        finally:
            _made_inside.reset(inside)

    try:
        yield outlast
    finally:
        _made_inside.reset(token)
        for folder in made:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


LOG = "_log"


def _log_entries(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """Entry number, version and folder of each switch of the table at `path`, in order."""
    if not path_exists(spark, f"{path}/{LOG}"):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{LOG}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName().split("-") for status in fs.listStatus(hpath)]
    return sorted((int(entry), int(version), folder) for entry, version, folder in names)


def _switch(spark: SparkSession, path: str, version: int, folder: str) -> None:
    entry = len(_log_entries(spark, path)) + 1
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{LOG}/{entry:08d}-{version}-{folder}")
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath):
        raise RuntimeError(f"another writer has changed {path}")


def current_version(spark: SparkSession, path: str) -> int | None:
    """The version that readers of the table at `path` see, if there is one."""
    entries = _log_entries(spark, path)
    return entries[-1][1] if entries else None


def write_table(df: DataFrame, path: str) -> int:
    """Publish the rows of `df` as the next version of the table at `path`, and return its number."""
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/{folder}")
    version = max((v for _, v, _ in _log_entries(spark, path)), default=0) + 1
    _switch(spark, path, version, folder)
    return version


def read_saved(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The current version of the table at `path`, or an earlier one."""
    entries = [e for e in _log_entries(spark, path) if version in (None, e[1])]
    if not entries:
        raise FileNotFoundError(f"{path} has no version {version or ''}".rstrip())
    return spark.read.parquet(f"{path}/{entries[-1][2]}")


def restore_version(spark: SparkSession, path: str, version: int) -> None:
    """Make an earlier version of the table at `path` the current one; nothing is written anew."""
    folders = {v: folder for _, v, folder in _log_entries(spark, path)}
    _switch(spark, path, version, folders[version])


def overwrite_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as the next version of the table at `path` and return the written rows."""
    return read_saved(spark, path, write_table(df, path))


def upsert(spark: SparkSession, path: str, batch: DataFrame, reduce_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge `batch` into the saved table at `path`.

    `reduce_rows` maps the union of saved and new rows to one row per key; it
    must be idempotent and order-insensitive so that any split of the feed
    into batches gives the same table.
    """
    if current_version(spark, path) is not None:
        batch = read_saved(spark, path).unionByName(batch)
    return overwrite_and_reload(spark, reduce_rows(batch), path)
