"""Passing arriving events on without the rows that were loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.partitioning import with_partition_columns
from tally.sources.tables import EVENT_COLUMNS, RAW_EVENTS
from tally.streaming.events import append_once, land_batches, read_event_stream, stored_rows, within_days


def distinct_events_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Append each distinct event once to a table partitioned by arrival month and day.

    Copies are equal in all columns, NULL equal to NULL, whether they come in one file or years
    apart. Equal rows have equal arrival times, so a micro-batch is compared only with the
    days it brings rows for. The table itself is the memory of what was passed on: no
    stream state grows, and no row is forgotten. That holds for a micro-batch that runs again
    after a stop too: what its first attempt stored is in the table. Returns the started query.
    """

    def land(batch: DataFrame, name: str, may_be_replay: bool) -> None:
        arrived = with_partition_columns(batch)
        passed_on = within_days(stored_rows(arrived, out_path), arrived).select(*batch.columns)
        # One grouping drops the copies within the batch and those of stored rows.
        both = batch.withColumn("_stored", F.lit(False)).unionByName(passed_on.withColumn("_stored", F.lit(True)))
        new = both.groupBy(*batch.columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")
        append_once(with_partition_columns(new), out_path, name, may_be_replay=False)

    return land_batches(read_event_stream(spark, source, max_files_per_trigger), checkpoint, land, available_now)


def distinct_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The events that :func:`distinct_events_stream` has passed on."""
    return spark.read.schema(RAW_EVENTS).parquet(out_path).select(*EVENT_COLUMNS)
