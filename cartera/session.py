"""Session settings and the shared folder for intermediate data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions, also where
# that costs one more shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app: str = "cartera", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def open_folders(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let the tasks of a partitioned write keep files in ``folders`` partitions open.

    Otherwise each task first sorts its rows by partition, and holds them all for it.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data.

    This is ``spark.checkpoint.dir`` as the session names it.  The checkpoint
    directory of the context is set to it when unset, so ``checkpoint()``
    writes there too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
