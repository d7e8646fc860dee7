"""Upkeep of a loaded target: archiving old months, repairing days that differ from the source, merging small files.

Both work on whole month and day partitions and send at most one row per day of the
calendar to the driver. A stopped run is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.partitioning import Calendar, as_date, backfill_rows, empty_days, read_target, write_days
from tally.sources.tables import EVENT_COLUMNS, PARTITIONED_EVENTS
from tally.streaming.events import BATCH, append_once

ARCHIVE_REPORT = "mes string, filas bigint, en_vivo bigint, en_archivo bigint"
COMPACTION_REPORT = "dia date, filas_antes bigint, filas_despues bigint, archivos_antes bigint, archivos_despues bigint"
REPAIR_REPORT = "dia date, filas_antes bigint, filas_despues bigint, faltaban bigint, sobraban bigint"

# Steps of a month's move, in the order they are logged.
COPIED, REMOVED = "copiado", "retirado"
#: A day's files are merged into files of about this many bytes.
FILE_BYTES = 128 * 1024 * 1024
CONFIRMED, REPLACED = "confirmado", "sustituido"
_MERGES = "copia string, paso string, hecho timestamp"
_MOVES = "mes date, paso string, hecho timestamp, copia string"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _month_rows(table: DataFrame, before: dt.date) -> dict[dt.date, int]:
    counts = table.where(F.col("dia") < F.lit(before)).groupBy("mes").count()
    return {r["mes"]: r["count"] for r in counts.collect()}


def _remove_month(spark: SparkSession, target_path: str, month: dt.date) -> None:
    """Overwrite one month of the target with no rows."""
    columns = [f for f in PARTITIONED_EVENTS.fields if f.name != "mes"]
    nothing = spark.createDataFrame([], T.StructType(columns))
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dia").parquet(
        f"{target_path}/mes={month}"
    )


def archive_months(spark: SparkSession, live_path: str, archive_path: str, before) -> DataFrame:
    """Move all rows that arrived before the month start ``before`` into the archive.

    Stop the writers of those months first. Rows are added to the archive, compared day by
    day, logged as copied, and only then removed from the live target. What the archive
    holds already is never rewritten, so rows that reach an archived month later are added by
    the next run. Each copy has a name, which stays the same until it is logged: a run that
    follows a stopped one adds only what is missing. Of a month that was being removed at
    the stop, only rows that the archive lacks are copied again. Returns, per month that
    held rows, the rows before the move and those now on either side.
    """
    limit = as_date(before)
    if limit.day != 1:
        raise ValueError(f"{limit} is not the first day of a month")
    log_path = f"{archive_path}_movimientos"
    stored = T.StructType([*PARTITIONED_EVENTS.fields, T.StructField(BATCH, T.StringType())])

    def log(months: list[dt.date], step: str) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(m, step, now, copy) for m in months]
        spark.createDataFrame(rows, _MOVES).coalesce(1).write.mode("append").parquet(log_path)

    def archive() -> DataFrame:
        return _read_or_empty(spark, archive_path, stored)

    moves = _read_or_empty(spark, log_path, _MOVES)
    copy = f"archivo#{moves.where(F.col('paso') == COPIED).select('copia').distinct().count()}"
    last = moves.groupBy("mes").agg(F.max_by("paso", "hecho").alias("paso"), F.max_by("copia", "hecho").alias("copia"))
    half_removed = {r["mes"]: r["copia"] for r in last.where(F.col("paso") == COPIED).collect()}
    rows = read_target(spark, live_path).where((F.col("dia") < F.lit(limit)) & ~F.col("mes").isin(list(half_removed)))
    for month, done in half_removed.items():
        left = read_target(spark, live_path).where(F.col("mes") == F.lit(month))
        rows = rows.unionByName(left.exceptAll(archive().where((F.col("mes") == F.lit(month)) & (F.col(BATCH) == done)).drop(BATCH)))
    held = _month_rows(archive().where(F.col(BATCH) != copy), limit)
    new = _month_rows(rows, limit)
    if new:
        append_once(rows, archive_path, copy, may_be_replay=True)
        copied = archive().where(F.col(BATCH) == copy).groupBy("dia").agg(F.count(F.lit(1)).alias("_copied"))
        short = rows.groupBy("dia").count().join(copied, "dia", "full_outer").where("NOT count <=> _copied")
        if not short.isEmpty():
            raise RuntimeError("archived days do not match the live target; nothing was removed")
        log(sorted(new), COPIED)
    leaving = sorted({*half_removed, *new})
    for month in leaving:
        _remove_month(spark, live_path, month)
    if leaving:
        log(leaving, REMOVED)

    now_live, now_archived = _month_rows(read_target(spark, live_path), limit), _month_rows(archive(), limit)
    report = [
        (f"{m:%Y-%m}", held.get(m, 0) + new.get(m, 0), now_live.get(m, 0), now_archived.get(m, 0)) for m in {*held, *new}
    ]
    stay = read_target(spark, live_path).where(F.col("dia") >= F.lit(limit)).groupBy("mes").count()
    report += [(f"{r['mes']:%Y-%m}", r["count"], r["count"], 0) for r in stay.collect()]
    return spark.createDataFrame(sorted(report), ARCHIVE_REPORT)


def _fingerprints(rows: DataFrame, side: str) -> DataFrame:
    """Rows and a hash of the rows per day. NULLs are hashed by position, as hashing skips them."""
    values = [F.col(c) for c in EVENT_COLUMNS]
    row_hash = F.xxhash64(*values, *[c.isNull() for c in values]).cast("decimal(20,0)")
    return rows.groupBy("dia").agg(F.count(F.lit(1)).alias(f"n_{side}"), F.sum(row_hash).alias(f"h_{side}"))


def differing_days(source_rows: DataFrame, target: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Days whose rows differ as multisets, with their number of source and target rows."""
    both = _fingerprints(source_rows, "s").join(_fingerprints(target, "t"), "dia", "full_outer")
    differ = both.where("NOT (n_s <=> n_t AND h_s <=> h_t)")
    return {r["dia"]: (r["n_s"] or 0, r["n_t"] or 0) for r in differ.collect()}


def repair_target(source: DataFrame, target_path: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Rewrite the days of the target that differ from the source's valid rows, and report them.

    Days are compared by row count and the sum of their rows' hashes, so only days that
    differ are compared row by row and written. Days the source no longer has become empty.
    The comparison is repeated at the end and raises if a day still differs.
    """
    spark = source.sparkSession
    wanted = backfill_rows(source, calendar.start, calendar.end)
    days = differing_days(wanted, read_target(spark, target_path))
    if not days:
        return spark.createDataFrame([], REPAIR_REPORT)
    among = F.col("dia").isin(list(days))
    fresh, stored = wanted.where(among), read_target(spark, target_path).where(among)
    surplus = (
        fresh.withColumn("_n", F.lit(1))
        .unionByName(stored.withColumn("_n", F.lit(-1)))
        .groupBy("dia", *EVENT_COLUMNS)
        .agg(F.sum("_n").alias("_n"))
    )
    per_day = surplus.groupBy("dia").agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("faltaban"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("sobraban")
    )
    changes = {r["dia"]: (r["faltaban"], r["sobraban"]) for r in per_day.collect()}

    write_days(fresh, target_path)
    empty_days(spark, target_path, [day for day, (n_source, _) in days.items() if n_source == 0])

    if differing_days(wanted, read_target(spark, target_path)):
        raise RuntimeError("days still differ from the source after the repair")
    counts = read_target(spark, target_path).where(among).groupBy("dia").count()
    after = {r["dia"]: r["count"] for r in counts.collect()}
    report = [(day, n_target, after.get(day, 0), *changes[day]) for day, (_, n_target) in sorted(days.items())]
    return spark.createDataFrame(report, REPAIR_REPORT)


def _day_files(target: DataFrame) -> dict[dt.date, tuple[int, int, int, int]]:
    """Rows, files that hold them, their bytes, and rows that name the micro-batch that wrote them, per day."""
    named = F.count(BATCH) if BATCH in target.columns else F.lit(0)
    files = target.groupBy("dia", "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"), named.alias("named"))
    days = files.groupBy("dia").agg(F.sum("n"), F.count(F.lit(1)), F.sum("file_size"), F.sum("named"))
    return {day: tuple(sums) for day, *sums in days.collect()}


def _write_merged(rows: DataFrame, parts: dict[dt.date, int], path: str) -> None:
    """Replace the days of ``rows``, each written by as many tasks as ``parts`` says and so into as many files."""
    spark = rows.sparkSession
    sizes = F.broadcast(spark.createDataFrame(list(parts.items()), "dia date, _parts int"))
    part, files = F.pmod(F.xxhash64(*EVENT_COLUMNS), F.col("_parts")), sum(parts.values())
    tasks = min(files, max(int(spark.conf.get("spark.sql.shuffle.partitions")), files // 8))
    spread = rows.join(sizes, "dia").withColumn("_part", part).repartition(tasks, "dia", "_part").drop("_parts", "_part")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes", "dia").parquet(path)


def _add_missing(merged: DataFrame, target: DataFrame, target_path: str) -> None:
    """Append the rows of a confirmed copy that the target lost when their days were being replaced."""
    held = target.where(F.col("dia").isin([r["dia"] for r in merged.select("dia").distinct().collect()]))
    among = F.col("dia").isin(list(differing_days(merged, held)))
    lost = merged.where(among).exceptAll(held.where(among))
    lost.hint("rebalance", "mes", "dia").write.mode("append").partitionBy("mes", "dia").parquet(target_path)


def compact_days(spark: SparkSession, target_path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each day into as few as ``file_bytes`` allows; rows, columns and days stay.

    Stop the target's writers first. Merged rows are written beside the target and compared with the
    days they come from. Only then are they logged as confirmed and put in place of the old files.
    If a run stops while days are being replaced, the next one first adds what the target lacks of the
    confirmed copy, so rows that arrived in between stay. Days that have few enough files are not
    touched. Copies and log stay beside the target. Returns rows and files of every day before and after.
    """
    log_path = f"{target_path}_compactaciones"
    named = T.StructType([*PARTITIONED_EVENTS.fields, T.StructField(BATCH, T.StringType())])

    def log(copy: str, step: str) -> None:
        row = (copy, step, dt.datetime.now(dt.timezone.utc))
        spark.createDataFrame([row], _MERGES).coalesce(1).write.mode("append").parquet(log_path)

    def stored(path: str) -> DataFrame:
        """All rows of a table, with the names of the micro-batches that wrote them."""
        return spark.read.schema(named).parquet(path)

    def parts(days: dict[dt.date, tuple[int, int, int, int]]) -> dict[dt.date, int]:
        return {day: min(files, -(-size // file_bytes)) for day, (_, files, size, _) in days.items()}

    steps = _read_or_empty(spark, log_path, _MERGES)
    last = steps.groupBy("copia").agg(F.max_by("paso", "hecho").alias("paso"))
    for stopped in last.where(F.col("paso") == CONFIRMED).collect():
        merged = stored(stopped["copia"])
        if merged.where(F.col(BATCH).isNotNull()).isEmpty():
            merged = merged.drop(BATCH)
        _add_missing(merged, stored(target_path).select(*merged.columns), target_path)
        log(stopped["copia"], REPLACED)

    target = stored(target_path)
    before = _day_files(target)
    fewer = {day: n for day, n in parts(before).items() if n < before[day][1]}
    if fewer:
        copy = f"{target_path}_fusion/{uuid.uuid4().hex}"
        rows = target.where(F.col("dia").isin(list(fewer)))
        if not any(before[day][3] for day in fewer):  # no column that would hold only NULL
            rows = rows.drop(BATCH)
        _write_merged(rows, fewer, copy)
        copied = stored(copy)
        merged = copied.select(*rows.columns)
        if differing_days(rows, merged):
            raise RuntimeError("merged days do not match the target; nothing was replaced")
        log(copy, CONFIRMED)
        _write_merged(merged, parts(_day_files(copied)), target_path)
        log(copy, REPLACED)
    after = _day_files(read_target(spark, target_path))
    report = [(day, n, after.get(day, (0, 0))[0], files, after.get(day, (0, 0))[1]) for day, (n, files, *_) in sorted(before.items())]
    return spark.createDataFrame(report, COMPACTION_REPORT)
