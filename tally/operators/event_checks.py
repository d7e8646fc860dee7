"""Checks over the raw event table and the migrated copy.

The event table has no unique key, so copies and id repeats are found by
grouping on a short identity of the full row; identical rows are combined map-side
before the shuffle, which keeps a heavily copied row from skewing one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.rows import row_identity
from tally.functions.timecols import month_label, whole_hours_between
from tally.sources.tables import EVENT_COLUMNS, RAW_EVENTS


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """One row per full row stored two or more times, NULLs equal to NULLs."""
    return (
        events.groupBy("idevento", "idvehiculo", "fecha_insercion", *row_identity(EVENT_COLUMNS))
        .agg(F.count(F.lit(1)).alias("copias"))
        .where(F.col("copias") >= 2)
        .select("idevento", "idvehiculo", "fecha_insercion", "copias")
    )


def event_id_repeats(events: DataFrame) -> DataFrame:
    """Non-NULL ids carried by two or more rows, with how many distinct rows share them."""
    variants = (
        events.where(F.col("idevento").isNotNull())
        .groupBy("idevento", *row_identity(EVENT_COLUMNS))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        variants.groupBy("idevento")
        .agg(F.sum("_n").alias("filas"), F.count(F.lit(1)).alias("distintas"))
        .where(F.col("filas") >= 2)
    )


def late_arriving_events(events: DataFrame, ts: str = "fecha", arrival: str = "fecha_insercion") -> DataFrame:
    """Counts of events whose event month differs from their arrival month.

    ``retraso_max_horas`` is the largest arrival delay in whole hours, negative
    when the event time lies after the arrival.
    """
    e, a = F.col(ts), F.col(arrival)
    rows = events.where(e.isNotNull() & a.isNotNull()).select(
        month_label(a).alias("mes_llegada"),
        month_label(e).alias("mes_evento"),
        whole_hours_between(e, a).alias("_h"),
    )
    return (
        rows.where(F.col("mes_llegada") != F.col("mes_evento"))
        .groupBy("mes_llegada", "mes_evento")
        .agg(F.count(F.lit(1)).alias("cantidad"), F.max("_h").cast("bigint").alias("retraso_max_horas"))
    )


def row_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full rows whose number of copies differs between source and target.

    Both sides are tagged and unioned, then grouped once on the full row: one
    shuffle instead of two aggregations and a twenty-column outer join, with
    NULLs grouping together as equal values.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_EVENTS.fields]
    src = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    dst = target.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    return (
        src.unionByName(dst)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.sum("_s").cast("bigint").alias("en_origen"), F.sum("_t").cast("bigint").alias("en_destino"))
        .where(F.col("en_origen") != F.col("en_destino"))
    )
