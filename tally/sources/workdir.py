"""Where jobs put the tables they write and the lineage cuts they take.

Everything lands under the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never takes written state with it
and every node sees the same files. A session without that setting is refused
rather than pointed at a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every node shares"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of a job; nothing is created yet."""
    return f"{work_root(spark)}/tally/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder.

    Later stages read the stored copy, so a lost executor recomputes from the
    checkpoint instead of replaying the whole plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
