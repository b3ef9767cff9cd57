"""Folder utilities for any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """This session's folder below `spark.checkpoint.dir`, which outlives any executor.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tradeloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path under the shared folder."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside a `with` block and delete them on exit.

    DataFrames are lazy and may read from those folders, so write results out before leaving the block.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            file_system, path = _get_fs_and_path(spark, folder)
            file_system.delete(path, True)


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield the names in `folder` that match a glob, in descending order. Each is fetched lazily from the JVM."""
    file_system, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    for file_status in reversed(file_system.globStatus(path) or []):
        yield file_status.getPath().getName()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def fingerprint_files(spark: SparkSession, location: str) -> str:
    """Hash the paths, sizes and modification times of all files at `location` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    checksum = "bit_xor(xxhash64(path, length, modificationTime))"
    return files.selectExpr(f"md5(concat_ws(':', count(*), {checksum}))").first()[0]


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker that Spark writes after all data files."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` marker in `folder` if it does not exist."""
    file_system, path = _get_fs_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    file_system.createNewFile(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location` via the JVM, since PySpark does not wrap them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
