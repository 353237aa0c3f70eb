"""Where jobs write their tables, models and streaming progress.

All durable output goes under the shared folder the cluster names in
``spark.checkpoint.dir``: every executor and a restarted driver can read it, so a
lost executor or a restarted job never depends on a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Only a local-mode session (one machine, where the local disk is shared by
    every task) without a setting gets a fresh temporary folder of its own; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame ``checkpoint()`` writes into the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dropsignal/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Sub-folders of ``path`` named ``<prefix><number>``, by number."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    found = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            found[int(name[len(prefix):])] = status.getPath().toString()
    return found


def complete_compactions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Compactions under ``folder`` that finished: the batch id each covers up to,
    mapped to its folder. A compaction is ``upto=<id>/<attempt>`` with a
    ``_SUCCESS`` marker; an interrupted attempt has none and is ignored."""
    done = {}
    for upto, base in numbered_folders(spark, folder, "upto=").items():
        for attempt in numbered_folders(spark, base, "").values():
            if path_exists(spark, f"{attempt}/_SUCCESS"):
                done[upto] = attempt
    return done


def new_attempt_id() -> str:
    """A fresh all-digit folder name for one write attempt."""
    return str(uuid.uuid4().int % 10**12)
