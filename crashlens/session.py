"""Where jobs keep intermediate data: the cluster's shared checkpoint folder.

Lineage is cut with reliable checkpoints or written tables in the folder named by
``spark.checkpoint.dir``, never in a machine-local temporary folder.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_SETTING, None)
    if not folder:
        try:
            folder = spark.conf.get(CHECKPOINT_SETTING)
        except Exception:
            folder = None
    if not folder:
        folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="crashlens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that every executor can reach")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's outputs."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _at_most(spark: SparkSession, setting: str, most: int) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def listing_in_few_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark lists many files or folders in two tasks per core, by default in one task for each."""
    return _at_most(spark, LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)


def small_state(spark: SparkSession) -> AbstractContextManager[None]:
    """A new stream started within this block keeps its state in one part per core at most.

    Each part costs every batch several files, however few groups it holds.
    """
    return _at_most(spark, SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
