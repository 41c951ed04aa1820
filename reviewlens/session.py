"""Where jobs keep intermediate files.

Intermediate tables, model versions written by analysis jobs, and streaming
progress must live on storage every executor can reach, so they go under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
(tests, a laptop) without that setting gets a fresh temporary folder; on a
cluster a missing setting is an error rather than a silent fall back to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder on shared storage "
            "(HDFS, S3, ...) that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_KEY, local)
    return sc.getCheckpointDir().rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.getFileStatus(p).isDirectory()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
