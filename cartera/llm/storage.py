"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartera.session import new_work_dir


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below ``spark.checkpoint.dir``.

    Without that setting, a session on one machine gets a new local folder as its
    checkpoint directory; on a cluster, whose executors could not reach that, it
    is an error.
    """
    try:
        return new_work_dir(spark, label)
    except RuntimeError:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise
        local = spark.sparkContext.getCheckpointDir()
        if local is None:
            local = tempfile.mkdtemp(prefix="cartera-")
            spark.sparkContext.setCheckpointDir(local)
        return f"{local}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Each value of the columns ``folders`` gets a folder of its own.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on partitioning stay the same for every reader.
    """
    folder = work_dir(df.sparkSession, label)
    df.write.partitionBy(*folders).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)
