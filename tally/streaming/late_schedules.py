"""Arriving events and trip schedules that may become known after them.

An event whose schedule is missing may only be early. It is called an orphan once
:data:`WAIT` has passed without its schedule. Both sides are landed by a stream of their own, and what
counts is when a row became known, not when its file was read. So the order of files, restarts and
the speed of either stream change nothing, and no stream state has to hold waiting events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timecols import ts_literal
from tally.operators.partitioning import ARRIVAL
from tally.sources.tables import SCHEDULES
from tally.streaming.events import append_once, land_batches, read_event_stream

#: How long an event waits for its schedule. A schedule known exactly then still counts.
WAIT = "INTERVAL 30 DAYS"

_EVENTS = f"idevento bigint, idvehiculo string, {ARRIVAL} timestamp_ntz, idprogramacion bigint"
_SCHEDULES = "idprogramacion bigint, fecha_salida timestamp_ntz"


def arriving_events_stream(
    spark: SparkSession, source: str, checkpoint: str, out_path: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Append arriving events that name a schedule; rows without arrival time are left out. Returns the started query."""

    def land(batch: DataFrame, name: str, may_be_replay: bool) -> None:
        rows = batch.where(F.col("idprogramacion").isNotNull() & F.col(ARRIVAL).isNotNull())
        append_once(rows.select("idevento", "idvehiculo", ARRIVAL, "idprogramacion"), out_path, name, may_be_replay, by_day=False)

    return land_batches(read_event_stream(spark, source, max_files_per_trigger), checkpoint, land, available_now)


def arriving_schedules_stream(
    spark: SparkSession, source: str, checkpoint: str, out_path: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Append arriving schedules with the time from which they are known. Returns the started query."""

    def land(batch: DataFrame, name: str, may_be_replay: bool) -> None:
        rows = batch.where(F.col("idprogramacion").isNotNull() & F.col("fecha_salida").isNotNull())
        append_once(rows.select("idprogramacion", "fecha_salida"), out_path, name, may_be_replay, by_day=False)

    return land_batches(read_event_stream(spark, source, max_files_per_trigger, SCHEDULES), checkpoint, land, available_now)


def events_with_schedules(spark: SparkSession, events_path: str, schedules_path: str, now: dt.datetime | None = None) -> DataFrame:
    """Each landed event with its schedule's departure, or marked as an orphan.

    While files still arrive, give the time up to which both sides are complete as ``now``: events without
    a schedule whose wait lasts beyond it are then left out, as they may still find one. Without it, all
    files are taken to have arrived. Of a schedule id known several times the first departure counts.
    """
    events = spark.read.schema(_EVENTS).parquet(events_path)
    known = spark.read.schema(_SCHEDULES).parquet(schedules_path).groupBy("idprogramacion").agg(F.min("fecha_salida").alias("_known"))
    until = F.col(ARRIVAL) + F.expr(WAIT)
    in_time = F.coalesce(F.col("_known") <= until, F.lit(False))
    joined = events.join(known, "idprogramacion", "left")
    if now is not None:
        joined = joined.where(in_time | (until < ts_literal(now)))
    return joined.select(
        "idevento", "idvehiculo", ARRIVAL, "idprogramacion", F.when(in_time, F.col("_known")).alias("fecha_salida"), (~in_time).alias("huerfano")
    )
