"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dropsignal.workspace import new_run_dir

# Folders written since the innermost `temporary_tables` block began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor never causes the steps before to run again.
    """
    path = new_run_dir(df.sparkSession, job)
    made = _made.get()
    if made is not None:
        made.append(path)
    return written(df, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside this block when it ends.

    Write every result that is still needed before that.
    """
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in made:
            delete_table(spark, path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller has written in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
