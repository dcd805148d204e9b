"""Output that is replaced as a whole: each run writes a new version, and readers see it once it is complete.

A version is a folder of its own, so a run that breaks off leaves the one before as it was. Earlier
versions stay in place for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMPLETE = "_SUCCESS"


def listed(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files or folders that match a glob pattern."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(status.getPath().getName() for status in found or [])


def mark_complete(spark: SparkSession, folder: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """The folder of a new version below `root`; it becomes the current one when the block ends without an error."""
    numbers = [int(name.split("-")[1]) for name in listed(spark, f"{root}/version-*")]
    folder = f"{root}/version-{max(numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    yield folder
    mark_complete(spark, folder)


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete version below `root`."""
    complete = [name for name in listed(spark, f"{root}/version-*") if listed(spark, f"{root}/{name}/{COMPLETE}")]
    if not complete:
        raise FileNotFoundError(f"no complete version below {root}")
    return f"{root}/{max(complete, key=lambda name: (int(name.split('-')[1]), name))}"
