"""Migration jobs over a data folder: each function reads the tables and returns one result.

Every function takes ``(spark, root)`` where ``root`` holds ``eventos`` and
``progvehiculos`` as ``<name>.parquet``. Jobs that need the migrated table
use one calendar-wide backfill per Spark application, written once under the
shared work folder and reused, as a real target would be.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timecols import month_label
from tally.operators import catalog as cat
from tally.operators import constraints as cons
from tally.operators import event_checks as checks
from tally.operators import partitioning as part
from tally.operators.delays import daily_delays, delay_percentiles
from tally.operators.map_layout import read_region, write_map_target
from tally.operators.stop_places import stop_places
from tally.operators.target_care import archive_months
from tally.operators.trips import assign_trips, with_trip_ids
from tally.sources.tables import (
    EVENT_COLUMNS,
    PARTITIONED_EVENTS,
    RAW_EVENTS,
    read_table,
    table_path,
)
from tally.sources.workdir import new_work_dir

CALENDAR = part.Calendar()
# The hand-run copy of the original job loaded September 2025 day by day.
SINGLE_MONTH = dt.date(2025, 9, 1)
# The original control query counted February 2025 before the move.
SAMPLE_RANGE = (dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1))
# Months before this one leave the live target.
ARCHIVE_BEFORE = dt.date(2025, 1, 1)
# A stretch of the map: west, east, south and north limit.
SAMPLE_REGION = tuple(Decimal(v) for v in ("-76.2", "-76.1", "2.85", "2.95"))

ID_COLUMNS = ("idevento", "idvehiculo", "fecha_insercion")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eventos")


def _schedules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "progvehiculos")


_TARGETS: dict[tuple, str] = {}


def calendar_target(spark: SparkSession, root: str) -> str:
    """Folder of the calendar-wide backfill of ``root``'s events.

    It is written once per application and again whenever the source's files change.
    """
    files = _events(spark, root).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = files.distinct().agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
    key = (spark.sparkContext.applicationId, table_path(root, "eventos"), *state)
    if key not in _TARGETS:
        path = new_work_dir(spark, "eventos_particionado")
        part.backfill(_events(spark, root), path, CALENDAR.start, CALENDAR.end)
        _TARGETS[key] = path
    return _TARGETS[key]


def _target(spark: SparkSession, root: str) -> DataFrame:
    return part.read_target(spark, calendar_target(spark, root))


def _fresh_database(spark: SparkSession) -> str:
    db = f"tally_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db}")
    return db


# ------------------------------------------------------------ source checks


def event_total_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the event table before a move."""
    return part.total_count(_events(spark, root))


def monthly_event_counts(spark: SparkSession, root: str, desde=None, hasta=None) -> DataFrame:
    """Rows per arrival month, of the whole event table or of arrivals in ``[desde, hasta)``."""
    return part.monthly_counts(_events(spark, root), lo=desde, hi=hasta)


def event_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival day over the whole event table."""
    return part.daily_counts(_events(spark, root))


def late_arriving_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose event month differs from their arrival month."""
    return checks.late_arriving_events(_events(spark, root))


def arrival_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How long events take to arrive, per month and year, from one stored summary per arrival day."""
    summaries = f"{new_work_dir(spark, 'arrival_delay_percentiles')}/resumen_diario"
    daily_delays(_events(spark, root)).write.parquet(summaries)
    return delay_percentiles(spark.read.parquet(summaries))


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Full event rows stored more than once."""
    return checks.duplicate_event_rows(_events(spark, root))


def event_id_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Event ids carried by several rows."""
    return checks.event_id_repeats(_events(spark, root))


def unroutable_events(spark: SparkSession, root: str) -> DataFrame:
    """Events no monthly partition can take."""
    return part.unroutable(_events(spark, root), calendar=CALENDAR)


def route_events_to_months(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its monthly partition, month and day by arrival time."""
    routed = part.route_to_partition(_events(spark, root), calendar=CALENDAR)
    return routed.select("idevento", "idvehiculo", "fecha", "fecha_insercion", "particion", "mes", "dia")


def event_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every broken target rule of the raw events, one row per row and rule."""
    return cons.constraint_violations(_events(spark, root))


def conform_event_schema(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw events in the target's column order and types."""
    return cons.valid_conformed(_events(spark, root))


def event_schedule_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Events whose trip schedule id has no schedule."""
    orphans = cons.foreign_key_orphans(_events(spark, root), _schedules(spark, root), "idprogramacion")
    return orphans.select(*ID_COLUMNS, "idprogramacion")


# ------------------------------------------------------------------ loading


def event_trip_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The trip of every event that arrived without a schedule id.

    Besides, the whole event table is written with the ids of the trips found, for the foreign
    key that the target declares. An event after its trip's arrival shows the trip here
    but gets no id there.
    """
    events, out = _events(spark, root), new_work_dir(spark, "event_trip_assignment")
    assign_trips(events.where(F.col("idprogramacion").isNull()), _schedules(spark, root)).write.parquet(f"{out}/asignados")
    assigned = spark.read.parquet(f"{out}/asignados")
    with_trip_ids(events, assigned).write.parquet(f"{out}/eventos")
    return assigned.select(*ID_COLUMNS[:2], "fecha", "fecha_insercion", "viaje.idprogramacion", "viaje.fecha_salida", "en_viaje")


def event_backfill(spark: SparkSession, root: str, desde=CALENDAR.start, hasta=CALENDAR.end) -> DataFrame:
    """Backfill whole arrival days ``[desde, hasta)`` into a fresh target and read them back."""
    path = new_work_dir(spark, "event_backfill")
    part.backfill(_events(spark, root), path, desde, hasta)
    return part.read_range(spark, path, desde, hasta)


def event_backfill_by_event_time(
    spark: SparkSession, root: str, desde=CALENDAR.start, hasta=CALENDAR.end
) -> DataFrame:
    """Backfill whole days of event time into a target partitioned by it, for teams that read by event time.

    A row belongs to the day it happened, however late it arrived.
    """
    path = new_work_dir(spark, "event_backfill_by_event_time")
    part.backfill(_events(spark, root), path, desde, hasta, ts="fecha")
    return part.read_range(spark, path, desde, hasta, ts="fecha")


def daily_load_log(spark: SparkSession, root: str, desde=CALENDAR.start, hasta=CALENDAR.end) -> DataFrame:
    """Load log of a backfill of ``[desde, hasta)``: rows per day, empty days included."""
    path = new_work_dir(spark, "event_backfill")
    batches = part.backfill(_events(spark, root), path, desde, hasta)
    log = part.load_log(spark, path, batches)
    log.write.mode("append").parquet(f"{path}_load_log")
    return spark.read.parquet(f"{path}_load_log")


def single_month_backfill(spark: SparkSession, root: str, mes: dt.date = SINGLE_MONTH) -> DataFrame:
    """One arrival month, given by its first day, loaded into its day partitions, with the day log."""
    return daily_load_log(spark, root, mes, (mes + dt.timedelta(days=31)).replace(day=1))


def event_range_read(spark: SparkSession, root: str, desde=SAMPLE_RANGE[0], hasta=SAMPLE_RANGE[1]) -> DataFrame:
    """Arrivals in ``[desde, hasta)`` read back from the target, touching only their day partitions."""
    return part.read_range(spark, calendar_target(spark, root), desde, hasta)


def map_region_target(spark: SparkSession, root: str, region: tuple[Decimal, ...] = SAMPLE_REGION) -> DataFrame:
    """All valid events written in map order, and one region read back from the few files that can hold it."""
    path = new_work_dir(spark, "map_region_target")
    write_map_target(cons.valid_conformed(_events(spark, root)), path)
    return read_region(spark, path, *region)


def vehicle_stop_places(spark: SparkSession, root: str) -> DataFrame:
    """Places where vehicles stop often, from the positions of their stop events."""
    return stop_places(_events(spark, root))


def event_month_archive(spark: SparkSession, root: str, limite: dt.date = ARCHIVE_BEFORE) -> DataFrame:
    """Load the calendar, then move the months before ``limite`` into an archive; rows per month and side."""
    work = new_work_dir(spark, "event_month_archive")
    live = f"{work}/eventos_particionado"
    part.backfill(_events(spark, root), live, CALENDAR.start, CALENDAR.end)
    return archive_months(spark, live, f"{work}/archivo", limite)


def partition_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose month or day partition disagrees with their arrival time."""
    return part.layout_violations(_target(spark, root), calendar=CALENDAR)


def target_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival month of the loaded target."""
    return part.monthly_counts(_target(spark, root))


def reconcile_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of source and target side by side."""
    return part.reconcile_counts(_events(spark, root), _target(spark, root))


def migration_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Full rows whose number of copies differs between source and target."""
    return checks.row_diff(_events(spark, root), _target(spark, root))


def event_column_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Store column statistics of the loaded target in the catalog and return them."""
    db = _fresh_database(spark)
    name = f"{db}.eventos_particionado"
    cat.register_external(spark, name, calendar_target(spark, root), PARTITIONED_EVENTS, ("mes", "dia"))
    cat.analyze_table(spark, name)
    return cat.column_statistics(spark.table(name), list(EVENT_COLUMNS))


# ----------------------------------------------------------------- cut-over


def cut_over_tables(spark: SparkSession, root: str) -> DataFrame:
    """Swap the loaded target into the live name when counts reconcile; report the outcome."""
    db = _fresh_database(spark)
    names = cat.CutOverNames(f"{db}.eventos", f"{db}.eventos_particionado", f"{db}.eventos_old")
    cat.register_external(spark, names.live, table_path(root, "eventos"), RAW_EVENTS)
    cat.register_external(spark, names.staged, calendar_target(spark, root), PARTITIONED_EVENTS, ("mes", "dia"))
    return cat.cut_over(spark, names)


# ------------------------------------------------------------ whole jobs


def rejection_rules(events: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each event with the array of every rule it breaks, orphan and routing included.

    Only rows with a schedule id are joined to the schedules; the many without one
    break nothing and stay out of the shuffle. Rule names are those of the constraint check plus
    ``orphan:idprogramacion`` and ``unroutable``.
    """
    known = schedules.select("idprogramacion").distinct().withColumn("_known", F.lit(True))
    joined = (
        events.where("idprogramacion IS NOT NULL")
        .join(known, "idprogramacion", "left")
        .unionByName(events.where("idprogramacion IS NULL").withColumn("_known", F.lit(None).cast("boolean")))
    )
    orphan = F.col("idprogramacion").isNotNull() & F.col("_known").isNull()
    routable = F.coalesce(CALENDAR.holds(F.col("fecha_insercion")), F.lit(False))
    extra = F.filter(
        F.array(
            F.when(orphan, F.lit("orphan:idprogramacion")),
            F.when(~routable, F.lit("unroutable")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select(*EVENT_COLUMNS, F.concat(cons.broken_rules(), extra).alias("reglas"))


VALIDATION_SCHEMA = (
    "etapa string, clave string, origen bigint, destino bigint, diferencia bigint, hecho boolean"
)


def run_migration(
    spark: SparkSession,
    events: DataFrame,
    schedules: DataFrame,
    out_root: str,
    source_path: str | None = None,
) -> DataFrame:
    """Validate, load, analyze, reconcile and cut over; one result row per check.

    Validation comes first and writes nothing when any rule has rows. A clean
    source is loaded over the whole calendar, registered and analyzed; its
    monthly counts are reconciled against the source and the swap happens
    only when every month matches.
    """
    per_rule = (
        rejection_rules(events, schedules)
        .select(F.explode("reglas").alias("clave"))
        .groupBy("clave")
        .agg(F.count(F.lit(1)).alias("origen"))
    )
    broken = per_rule.collect()
    if broken:
        rows = [("validacion", r["clave"], r["origen"], None, None, False) for r in broken]
        return spark.createDataFrame(rows, VALIDATION_SCHEMA)

    target_path = f"{out_root}/eventos_particionado"
    part.backfill(events, target_path, CALENDAR.start, CALENDAR.end)
    db = _fresh_database(spark)
    names = cat.CutOverNames(f"{db}.eventos", f"{db}.eventos_particionado", f"{db}.eventos_old")
    # The live table is the source's own files when they are known (nothing is
    # copied; the swap only renames catalog entries), otherwise one written copy.
    live_path = source_path
    if live_path is None:
        live_path = f"{out_root}/eventos"
        events.select(*EVENT_COLUMNS).write.parquet(live_path)
    cat.register_external(spark, names.live, live_path, RAW_EVENTS)
    cat.register_external(spark, names.staged, target_path, PARTITIONED_EVENTS, ("mes", "dia"))
    cat.analyze_table(spark, names.staged)
    recon = part.reconcile_counts(spark.table(names.live), spark.table(names.staged)).collect()
    done = cat.cut_over(spark, names).first()["hecho"]
    rows = [
        ("conciliacion", r["mes"], r["origen"], r["destino"], r["diferencia"], bool(done))
        for r in recon
    ]
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def vehicle_event_migration(spark: SparkSession, root: str) -> DataFrame:
    """The whole migration of ``root``'s event table."""
    return run_migration(
        spark,
        _events(spark, root),
        _schedules(spark, root),
        new_work_dir(spark, "vehicle_event_migration"),
        source_path=table_path(root, "eventos"),
    )


QUARANTINE_SCHEMA = "mes string, origen bigint, cargadas bigint, apartadas bigint"


def migrate_with_quarantine(
    spark: SparkSession, events: DataFrame, schedules: DataFrame, target_path: str, quarantine_path: str
) -> DataFrame:
    """Load accepted events over the whole calendar and set rejected ones aside.

    Rejected rows keep their twenty columns plus the list of rules they
    break. Returns per month (of the calendar, or of any arrival; NULL for
    rows without one) the source count, the rows loaded and the rows set
    aside, each counted from what was actually written.
    """
    annotated = rejection_rules(events, schedules)
    accepted = annotated.where(F.size("reglas") == 0)
    part.write_days(
        part.with_partition_columns(cons.conform_schema(accepted)),
        target_path,
    )
    annotated.where(F.size("reglas") > 0).write.parquet(quarantine_path)

    label = month_label(F.col("fecha_insercion")).alias("mes")

    def tagged(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(label).agg(F.count(F.lit(1)).alias(column))

    months = part.month_calendar(spark, CALENDAR.start, CALENDAR.end).select(
        month_label(F.col("desde")).alias("mes")
    )
    parts = [
        months.withColumns({"origen": F.lit(0), "cargadas": F.lit(0), "apartadas": F.lit(0)}),
        tagged(events, "origen").withColumns({"cargadas": F.lit(0), "apartadas": F.lit(0)}),
        tagged(part.read_target(spark, target_path), "cargadas").withColumns(
            {"origen": F.lit(0), "apartadas": F.lit(0)}
        ),
        tagged(spark.read.parquet(quarantine_path), "apartadas").withColumns(
            {"origen": F.lit(0), "cargadas": F.lit(0)}
        ),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("mes").agg(
        F.sum("origen").cast("bigint").alias("origen"),
        F.sum("cargadas").cast("bigint").alias("cargadas"),
        F.sum("apartadas").cast("bigint").alias("apartadas"),
    )


def event_migration_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the valid, routable, known-schedule events and quarantine the rest."""
    out = new_work_dir(spark, "event_migration_with_quarantine")
    return migrate_with_quarantine(
        spark, _events(spark, root), _schedules(spark, root), f"{out}/eventos_particionado", f"{out}/cuarentena"
    )
