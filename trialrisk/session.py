"""Where jobs put what they write: below the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class WorkDirNotSet(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.  A
    cluster session without either is an error; only a local session gets a
    folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a private folder is shared
        # by all of its tasks; it is named once and reused for the session.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialrisk-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkDirNotSet("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/trialrisk/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 16) -> Iterator[None]:
    """Jobs run in this block take ``rows`` rows at a time from Parquet files.

    A saved page holds up to thousands of studies, so the usual batch of some
    thousand rows can outgrow a task's memory.
    """
    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
