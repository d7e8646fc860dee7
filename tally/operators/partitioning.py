"""Monthly calendar, routing by arrival time, counts, and the partitioned backfill.

The target layout is one dataset partitioned by ``mes`` (first day of the
arrival month) and ``dia`` (arrival date). A day is the unit that is replaced
and reconciled: a backfill overwrites exactly the days it loads, so a rerun
never duplicates rows and days outside the range keep their content.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.timecols import (
    in_half_open,
    month_label,
    month_start,
    month_start_date,
    next_month_start,
    ts_literal,
)
from tally.operators.constraints import is_valid, valid_conformed
from tally.sources.tables import EVENT_COLUMNS, PARTITIONED_EVENTS

# The monthly partitions of the event table cover [2023-06-01, 2027-01-01).
CALENDAR_START = dt.date(2023, 6, 1)
CALENDAR_END = dt.date(2027, 1, 1)
PARTITION_PREFIX = "eventos"
ARRIVAL = "fecha_insercion"


@dataclass(frozen=True)
class Calendar:
    """Half-open span of whole months that the partitioned table accepts."""

    start: dt.date = CALENDAR_START
    end: dt.date = CALENDAR_END

    def __post_init__(self):
        for d in (self.start, self.end):
            if d.day != 1:
                raise ValueError(f"calendar bounds must be first days of a month, not {d}")

    def holds(self, ts: Column) -> Column:
        return in_half_open(ts, self.start, self.end)


def as_date(value) -> dt.date:
    """Parse a day bound, refusing anything that is not a midnight."""
    if isinstance(value, dt.datetime):
        if value.time() != dt.time(0, 0):
            raise ValueError(f"{value} is not a whole day")
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) > 10:
        parsed = dt.datetime.fromisoformat(text)
        return as_date(parsed)
    return dt.date.fromisoformat(text)


def month_calendar(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    prefix: str = PARTITION_PREFIX,
) -> DataFrame:
    """One row per month of ``[start, end)``: partition name and its half-open bounds.

    Reversed or equal bounds give no rows, like a loop that never runs.
    """
    Calendar(start, end)
    if start >= end:
        months = spark.range(0).select(F.lit(None).cast("date").alias("m"))
    else:
        months = spark.range(1).select(
            F.explode(
                F.sequence(
                    F.lit(start),
                    F.lit(end),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("m")
        ).where(F.col("m") < F.lit(end))
    return months.select(
        F.format_string(f"{prefix}_%s", F.date_format("m", "yyyy_MM")).alias("particion"),
        F.col("m").cast("timestamp_ntz").alias("desde"),
        F.add_months("m", 1).cast("timestamp_ntz").alias("hasta"),
    )


def route_to_partition(
    df: DataFrame,
    ts: str = ARRIVAL,
    calendar: Calendar = Calendar(),
    prefix: str = PARTITION_PREFIX,
) -> DataFrame:
    """Add ``particion``, ``mes`` and ``dia`` from the arrival time.

    Months are derived arithmetically, which equals an equi-join with the
    calendar and needs no join at all. Rows outside the calendar or without an
    arrival time get NULL in all three.
    """
    c = F.col(ts)
    fits = calendar.holds(c)
    return df.withColumns(
        {
            "particion": F.when(
                fits, F.format_string(f"{prefix}_%s", F.date_format(c, "yyyy_MM"))
            ),
            "mes": F.when(fits, month_start_date(c)),
            "dia": F.when(fits, c.cast("date")),
        }
    )


def unroutable(df: DataFrame, ts: str = ARRIVAL, calendar: Calendar = Calendar()) -> DataFrame:
    """Rows no monthly partition can take: NULL arrival or outside the calendar."""
    return df.where(~F.coalesce(calendar.holds(F.col(ts)), F.lit(False)))


def total_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("cantidad"))


def monthly_counts(df: DataFrame, ts: str = ARRIVAL, lo=None, hi=None) -> DataFrame:
    """Rows per arrival month, optionally within ``[lo, hi)``.

    Grouping is on the month start alone; the label and the month end follow
    from it, so the shuffle carries one key. NULL arrival times are not
    counted and empty months give no row.
    """
    c = F.col(ts)
    rows = df.where(c.isNotNull() & in_half_open(c, lo, hi))
    counts = rows.groupBy(month_start(c).alias("fecha_inicio")).agg(
        F.count(F.lit(1)).alias("cantidad")
    )
    return counts.select(
        month_label(F.col("fecha_inicio")).alias("mes"),
        "fecha_inicio",
        next_month_start(F.col("fecha_inicio")).alias("fecha_fin"),
        "cantidad",
    )


def daily_counts(df: DataFrame, ts: str = ARRIVAL) -> DataFrame:
    """Rows per arrival date; NULL arrival times are not counted."""
    c = F.col(ts)
    return (
        df.where(c.isNotNull())
        .groupBy(c.cast("date").alias("dia"))
        .agg(F.count(F.lit(1)).alias("cantidad"))
    )


def with_partition_columns(df: DataFrame, ts: str = ARRIVAL) -> DataFrame:
    """Add ``mes`` and ``dia`` partition values derived from the arrival time."""
    c = F.col(ts)
    return df.withColumns({"mes": month_start_date(c), "dia": c.cast("date")})


def check_day_range(start, end, calendar: Calendar = Calendar()) -> tuple[dt.date, dt.date]:
    """Validate a backfill range: whole days, ``start < end``, inside the calendar."""
    lo, hi = as_date(start), as_date(end)
    if not lo < hi:
        raise ValueError(f"empty or reversed range [{lo}, {hi})")
    if lo < calendar.start or hi > calendar.end:
        raise ValueError(f"range [{lo}, {hi}) leaves the calendar [{calendar.start}, {calendar.end})")
    return lo, hi


def backfill_rows(source: DataFrame, start: dt.date, end: dt.date, ts: str = ARRIVAL) -> DataFrame:
    """Valid source rows arriving in ``[start, end)``, shaped for the target."""
    c = F.col(ts)
    in_range = source.where(in_half_open(c, start, end))
    return with_partition_columns(valid_conformed(in_range), ts)


def write_days(rows: DataFrame, target_path: str, max_records_per_file: int | None = None) -> None:
    """Write rows into the ``mes``/``dia`` layout, replacing exactly the days present.

    Dynamic partition overwrite stages each day and swaps it in at job commit,
    so an interrupted job leaves no half-written day visible. A rebalance on
    the partition columns keeps a day's rows together in few files while AQE
    splits a day that holds a large share of all rows across several tasks.
    """
    writer = (
        rows.hint("rebalance", "mes", "dia")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mes", "dia")
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(target_path)


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    """The partitioned target with its declared schema and partition types."""
    return spark.read.schema(PARTITIONED_EVENTS).parquet(target_path)


def read_range(spark: SparkSession, target_path: str, lo, hi, ts: str = ARRIVAL) -> DataFrame:
    """Rows with ``lo <= ts < hi`` from the target, reading only the days that meet the range.

    The bound on ``dia`` is what prunes directories; the timestamp bound alone
    would scan every partition.
    """
    lo_ts = ts_literal(lo) if lo is not None else None
    hi_ts = ts_literal(hi) if hi is not None else None
    df = read_target(spark, target_path)
    cond = F.lit(True)
    if lo_ts is not None:
        cond = cond & (F.col("dia") >= lo_ts.cast("date")) & (F.col(ts) >= lo_ts)
    if hi_ts is not None:
        cond = cond & (F.col("dia") <= hi_ts.cast("date")) & (F.col(ts) < hi_ts)
    return df.where(cond)


def day_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of ``[start, end)``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("dia")
    )


def _days(df: DataFrame) -> set[dt.date]:
    return {r["dia"] for r in df.select("dia").distinct().collect()}


def loaded_days(spark: SparkSession, target_path: str, start: dt.date, end: dt.date) -> set[dt.date]:
    """Days in ``[start, end)`` that hold rows; none before the first load."""
    try:
        target = read_target(spark, target_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return _days(target.where((F.col("dia") >= F.lit(start)) & (F.col("dia") < F.lit(end))))


def empty_days(spark: SparkSession, target_path: str, days: Iterable[dt.date]) -> None:
    """Overwrite days of the target with no rows."""
    stored = T.StructType([f for f in PARTITIONED_EVENTS.fields if f.name not in ("mes", "dia")])
    nothing = spark.createDataFrame([], stored).coalesce(1)
    for day in sorted(days):
        nothing.write.mode("overwrite").parquet(f"{target_path}/mes={day.replace(day=1)}/dia={day}")


def replace_range(rows: DataFrame, target_path: str, start: dt.date, end: dt.date, max_records_per_file: int | None = None) -> None:
    """Write the rows of ``[start, end)``; days that hold rows but get none become empty.

    A write replaces only days it has rows for. Each other loaded day of the range is
    overwritten with no rows, in the same way; days outside the range stay as they are.
    """
    before = loaded_days(rows.sparkSession, target_path, start, end)
    write_days(rows, target_path, max_records_per_file)
    if before:
        empty_days(rows.sparkSession, target_path, before - _days(rows))


@dataclass(frozen=True)
class Batch:
    start: dt.date
    end: dt.date
    began: dt.datetime
    ended: dt.datetime


def backfill(
    source: DataFrame,
    target_path: str,
    start,
    end,
    ts: str = ARRIVAL,
    calendar: Calendar = Calendar(),
    days_per_batch: int | None = None,
    max_records_per_file: int | None = None,
) -> list[Batch]:
    """Copy valid rows arriving in whole days ``[start, end)`` into the target.

    Each batch is one Spark job that scans the source once for its range and
    replaces its days. By default the whole range is one batch; a smaller
    ``days_per_batch`` bounds the work of each commit. Returns the batches with
    their wall-clock times, for the load log.
    """
    lo, hi = check_day_range(start, end, calendar)
    step = dt.timedelta(days=days_per_batch) if days_per_batch else hi - lo
    batches = []
    cur = lo
    while cur < hi:
        nxt = min(cur + step, hi)
        began = dt.datetime.now()
        replace_range(backfill_rows(source, cur, nxt, ts), target_path, cur, nxt, max_records_per_file)
        batches.append(Batch(cur, nxt, began, dt.datetime.now()))
        cur = nxt
    return batches


def load_log(spark: SparkSession, target_path: str, batches: list[Batch], ts: str = ARRIVAL) -> DataFrame:
    """Rows loaded per day of the batches, zero-row days included, with batch times.

    Counts come from the written target, grouped on the ``dia`` partition
    column of the loaded range only; the day list is tiny and built from the
    range itself.
    """
    if not batches:
        raise ValueError("no batches to log")
    lo, hi = batches[0].start, batches[-1].end
    loaded = (
        read_target(spark, target_path)
        .where((F.col("dia") >= F.lit(lo)) & (F.col("dia") < F.lit(hi)))
        .groupBy("dia")
        .agg(F.count(F.lit(1)).alias("filas"))
    )
    times = spark.createDataFrame(
        [(b.start, b.end, b.began, b.ended) for b in batches],
        "b_lo date, b_hi date, inicio timestamp, fin timestamp",
    )
    days = day_calendar(spark, lo, hi)
    with_times = days.join(
        F.broadcast(times), (F.col("dia") >= F.col("b_lo")) & (F.col("dia") < F.col("b_hi"))
    )
    return with_times.join(loaded, "dia", "left").select(
        "dia",
        F.coalesce(F.col("filas"), F.lit(0)).cast("bigint").alias("filas"),
        "inicio",
        "fin",
    )


def reconcile_counts(source: DataFrame, target: DataFrame, ts: str = ARRIVAL, lo=None, hi=None) -> DataFrame:
    """Monthly counts of both sides side by side, missing counts as 0, with the difference."""
    s = monthly_counts(source, ts, lo, hi).select("mes", F.col("cantidad").alias("origen"))
    t = monthly_counts(target, ts, lo, hi).select("mes", F.col("cantidad").alias("destino"))
    return s.join(t, "mes", "full_outer").select(
        "mes",
        F.coalesce(F.col("origen"), F.lit(0)).cast("bigint").alias("origen"),
        F.coalesce(F.col("destino"), F.lit(0)).cast("bigint").alias("destino"),
        (F.coalesce(F.col("origen"), F.lit(0)) - F.coalesce(F.col("destino"), F.lit(0)))
        .cast("bigint")
        .alias("diferencia"),
    )


def layout_violations(target: DataFrame, ts: str = ARRIVAL, calendar: Calendar = Calendar()) -> DataFrame:
    """Stored rows whose partition values disagree with their arrival time."""
    c = F.col(ts)
    wrong = (
        c.isNull()
        | ~calendar.holds(c)
        | ~F.col("mes").eqNullSafe(month_start_date(c))
        | ~F.col("dia").eqNullSafe(c.cast("date"))
    )
    return target.where(wrong).select("idevento", ts, "mes", "dia")


def accepted_for_target(ts: str = ARRIVAL, calendar: Calendar = Calendar()) -> Column:
    """Valid by the target rules and routable by arrival time."""
    return is_valid() & F.coalesce(calendar.holds(F.col(ts)), F.lit(False))


__all__ = [
    "ARRIVAL",
    "CALENDAR_END",
    "CALENDAR_START",
    "EVENT_COLUMNS",
    "Calendar",
    "accepted_for_target",
    "backfill",
    "backfill_rows",
    "check_day_range",
    "daily_counts",
    "day_calendar",
    "empty_days",
    "layout_violations",
    "load_log",
    "month_calendar",
    "monthly_counts",
    "read_range",
    "read_target",
    "reconcile_counts",
    "route_to_partition",
    "total_count",
    "unroutable",
    "with_partition_columns",
    "write_days",
]
