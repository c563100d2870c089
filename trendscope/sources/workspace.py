"""Where jobs keep what they write: a shared folder named by the session.

Tables a job writes (quarantine, merged state, streaming checkpoints, report
documents) go under ``spark.checkpoint.dir``, which on a cluster must name a
folder every executor can reach. Only a local session without that setting
gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, also made the folder of ``DataFrame.checkpoint``.

    Read from ``spark.checkpoint.dir``; a local session without the setting
    gets a new temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
    folder = tempfile.mkdtemp(prefix="trendscope-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
