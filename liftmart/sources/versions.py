"""Folders that are replaced as a whole, so that readers never see half of a table or model.

A folder holds numbered versions. A version is current once its mark is there
and until a later one has its own. Writing never touches an earlier version:
a job that stops halfway, or that reads the table it replaces, leaves what was
there readable. Versions that are no longer wanted are the owner's to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PREFIX = "version-"
MARK = "_COMPLETE"


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def versions(spark: SparkSession, path: str) -> list[str]:
    """The names of all versions in ``path``, complete or not, oldest first."""
    files, where = _files(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(where)] if files.exists(where) else []
    return sorted(name for name in names if name.startswith(PREFIX))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version in ``path``; None if there is none."""
    for name in reversed(versions(spark, path)):
        files, mark = _files(spark, f"{path}/{name}/{MARK}")
        if files.exists(mark):
            return f"{path}/{name}"
    return None


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to write the next version to, which becomes current when the block ends.

    After an error what was made here is removed and the version before stays current.
    """
    path = path.rstrip("/")
    files, parent = _files(spark, path)
    is_new = not files.exists(parent)
    last = int(versions(spark, path)[-1].split("-")[1]) if versions(spark, path) else 0
    folder = f"{path}/{PREFIX}{last + 1:08d}-{uuid.uuid4().hex[:8]}"
    try:
        yield folder
    except BaseException:
        files.delete(_files(spark, folder)[1], True)
        if is_new and files.exists(parent) and not versions(spark, path):
            files.delete(parent, False)
        raise
    files, mark = _files(spark, f"{folder}/{MARK}")
    files.create(mark, False).close()
