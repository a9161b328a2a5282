"""Session helpers: shipping this package to the Python workers.

The rating fold and the name normalizer run as Python on executors, so the
workers must be able to import :mod:`matchlens`.  On a cluster the package is
usually shipped with ``--py-files`` or installed on every node; when it is
not, :func:`ship_package` zips the package once per session and registers
the archive with ``addPyFile``, which copies it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHIPPED_CONF = "spark.matchlens.shipped"
_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` set to ``value`` for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def unsorted_partitions(spark: SparkSession, folders: int = 100):
    """Writes keep a file open for each of up to ``folders`` partitions, so a task need not hold and sort its rows first."""
    return session_setting(spark, _WRITERS_CONF, str(folders))


def ship_package(spark: SparkSession) -> None:
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="matchlens-code-"), "matchlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
