"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: a fixed session zone for zone-less timestamps,
# adaptive execution for runtime re-planning (join strategy, skew splits,
# partition coalescing), and Arrow for the few vectorised Python helpers.
# The small minimum coalesced partition size matters only for shuffles of a
# few megabytes, such as a day-partitioned write of a short range: there the
# cost is one file per day, not bytes, and merging every day into one task
# would create all files one after another.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tally", **extra: str) -> SparkSession:
    """A session with :data:`JOB_SETTINGS` plus ``extra`` settings.

    On a cluster, leave ``master`` unset and let the launcher supply it, along
    with ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
