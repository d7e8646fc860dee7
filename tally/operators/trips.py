"""Finding the trip that an event without a schedule id belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.carry import carry_forward

# Trips in this state never took place.
CANCELLED = "CANCELADA"


def assign_trips(events: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each event with ``viaje``, its vehicle's latest departure at or before the event time.

    ``viaje`` holds the schedule's ``idprogramacion``, ``fecha_salida`` and ``fecha_llegada``, or is
    NULL if the vehicle has not left before; of two departures at one time the higher id
    counts. Cancelled trips don't count. ``en_viaje`` tells whether the event happened before the
    trip's arrival; a trip without one is still under way. Rows, repeats and columns
    of ``events`` are kept.

    Departures and events stand in one order of vehicle and time, and each event takes the
    last departure before it. Every row is shuffled once, whatever share of them one
    vehicle has.
    """
    trip = F.struct("idprogramacion", "fecha_salida", "fecha_llegada")
    departures = schedules.where((F.col("estado") != CANCELLED) & F.col("idvehiculo").isNotNull() & F.col("fecha_salida").isNotNull())
    departures = departures.select(
        F.col("idvehiculo").alias("_vehicle"), F.col("fecha_salida").alias("_at"), F.col("idprogramacion").alias("_tie"), trip.alias("viaje")
    )
    rows = events.select(F.struct(*events.columns).alias("_event"), F.col("idvehiculo").alias("_vehicle"), F.col("fecha").alias("_at"))
    both = departures.unionByName(rows, allowMissingColumns=True)
    order = [F.col("_at").asc_nulls_first(), F.col("_event").isNotNull(), F.col("_tie")]
    found = carry_forward(both, "_vehicle", order, ["viaje"]).where("_event IS NOT NULL")
    under_way = F.col("viaje.fecha_llegada").isNull() | (F.col("_event.fecha") <= F.col("viaje.fecha_llegada"))
    return found.select("_event.*", "viaje", (F.col("viaje").isNotNull() & under_way).alias("en_viaje"))


def with_trip_ids(events: DataFrame, assigned: DataFrame) -> DataFrame:
    """The whole event table, with the trip ids of those assigned events that lie within a trip.

    ``assigned`` holds the events without a schedule id as :func:`assign_trips` returns them.
    """
    trip = F.when(F.col("en_viaje"), F.col("viaje.idprogramacion"))
    filled = assigned.withColumn("idprogramacion", trip).select(*events.columns)
    return events.where(F.col("idprogramacion").isNotNull()).unionByName(filled)
