"""Shared folders for job outputs, stream checkpoints and lineage cuts.

Everything a job writes goes under the cluster's shared checkpoint folder, read
from the session setting ``spark.checkpoint.dir`` (or a folder already set with
``SparkContext.setCheckpointDir``).  On a cluster jobs never fall back to a
machine-local temporary folder, which would not survive the loss of an executor.
Only a local session, whose executor is the driver, gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="clicktrail-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(for example on HDFS or an object store)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/clicktrail/lineage")
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job; a fresh run id unless ``run`` names a stable one."""
    return f"{shared_root(spark)}/clicktrail/{job}/{run or uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)
