"""Session-level helpers: where a run keeps its tables and staged intermediates.

Everything a job writes lives under the session's checkpoint folder, which all
executors share: the one given to ``SparkContext.setCheckpointDir`` or named by
``spark.checkpoint.dir``.  Only a single-machine session that has neither gets a
fresh temporary folder; on a cluster a missing folder is an error, because no
machine-local path would be visible to the other executors.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get(CHECKPOINT_KEY, None)
        if not root and re.match(r"local(\[|$)", sc.master):
            root = tempfile.mkdtemp(prefix="run-")
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A folder no earlier run used, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/strata-{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    Later plans start at the files, so a lost executor costs a reread and not a
    recomputation, and Spark knows the table's size when it plans joins.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders; by default Spark starts a task for each of them."""
    before = spark.conf.get(LISTING_KEY)
    spark.conf.set(LISTING_KEY, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_KEY, before)
