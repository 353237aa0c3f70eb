"""Make the package importable in Python workers.

Jobs that run NumPy code inside tasks (``mapInPandas``) ship functions that refer
to this package. When it is not installed on the executors, the package folder is
zipped once per session into the shared checkpoint folder and added with
``addPyFile``, Spark's standard way to send Python code to every executor.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dropsignal.workspace import checkpoint_root

_SHIPPED: set[str] = set()


def package_zip() -> bytes:
    """The package's Python and SQL files as a zip archive, in memory."""
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("dropsignal", os.path.relpath(full, root)))
    return buffer.getvalue()


def _write_shared(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` with Hadoop's file system API (any shared store)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path on executors."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    path = f"{checkpoint_root(spark)}/dropsignal/pyfiles/{uuid.uuid4().hex}/dropsignal.zip"
    _write_shared(spark, path, package_zip())
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


def blocks(batches: Iterable[pd.DataFrame], rows: int) -> Iterator[list[pd.DataFrame]]:
    """Consecutive batches together, until they hold at least ``rows`` rows; no empty ones."""
    frames, n = [], 0
    for frame in batches:
        if len(frame):
            frames.append(frame)
            n += len(frame)
        if n >= rows:
            yield frames
            frames, n = [], 0
    if frames:
        yield frames


def spread_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in several partitions of like size per core, for Python work that takes much
    longer than a shuffle: no core waits long for the largest partition."""
    return rows.repartition(4 * max(1, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in at least as many partitions as there are cores, for costly Python work.

    A table with enough partitions of its own is left as it is and not shuffled.
    """
    wanted = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows if rows.rdd.getNumPartitions() >= wanted else rows.repartition(wanted, *keys)
