"""Where jobs keep their own files.

Jobs that write (exports, stream checkpoints, cut lineage) use a folder
under the cluster's shared checkpoint directory, read from the session
(``spark.checkpoint.dir`` or ``SparkContext.getCheckpointDir``).  Only a
local-mode session without one gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint directory as configured: the same in every application,
    unlike ``getCheckpointDir``, to which Spark adds a new folder each time."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rpartition("/")[0]  # without the folder that each application adds
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="agora-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable working folder for ``job`` reading ``source``: reruns over the
    same source find their earlier progress there."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/agora/{job}-{tag}"
