"""Where jobs write their tables, checkpoints and models.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir`` (override with ``spark.matchlens.workspace``), so
every executor sees what they write and a lost executor loses nothing.  Only
a local-mode session without either setting gets a fresh temporary folder,
which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.matchlens.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return os.path.join(checkpoint, "matchlens")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="matchlens-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(WORKSPACE_CONF, local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never overwrite each other."""
    return os.path.join(workspace_root(spark), job, uuid.uuid4().hex)


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """The persistent state folder of ``job`` fed from ``source`` (a table folder).

    State is kept per source, so jobs fed from different inputs never share it.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:16]
    return os.path.join(workspace_root(spark), job, digest)


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that the session uses for ``path``, and the path on it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
