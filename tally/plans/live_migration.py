"""Moving an event table that is still being written to.

:func:`take_arrived` copies the files that the source folder holds into the partitioned target
and sets rejected rows aside; its first run copies the history, each later run what arrived since.
:func:`finish` compares every month and swaps the table names. One checkpoint covers history
and later arrivals, so no file falls between the two and a restart takes none twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timecols import month_label
from tally.operators import catalog as cat
from tally.operators.constraints import conform_schema
from tally.operators.partitioning import ARRIVAL, with_partition_columns
from tally.plans.migration import rejection_rules
from tally.sources.tables import PARTITIONED_EVENTS, RAW_EVENTS
from tally.streaming.events import BATCH, append_once, land_batches, read_event_stream

COUNTS = ("origen", "carga_inicial", "puesta_al_dia", "apartadas", "en_vivo")


def take_arrived(spark: SparkSession, source: str, schedules: DataFrame, out_root: str, available_now: bool = True):
    """Copy every source file not taken yet into ``out_root``; returns the started query.

    Accepted rows go to ``eventos_particionado`` by arrival day, rejected ones with the rules
    they break to ``cuarentena``.
    """

    def land(batch: DataFrame, name: str, may_be_replay: bool) -> None:
        checked = rejection_rules(batch, schedules)
        accepted = with_partition_columns(conform_schema(checked.where(F.size("reglas") == 0)))
        append_once(accepted, f"{out_root}/eventos_particionado", name, may_be_replay)
        rejected = checked.where(F.size("reglas") > 0)
        append_once(rejected, f"{out_root}/cuarentena", name, may_be_replay, by_day=False)

    return land_batches(read_event_stream(spark, source), f"{out_root}/checkpoint", land, available_now)


def finish(spark: SparkSession, source: str, out_root: str, names: cat.CutOverNames) -> DataFrame:
    """Swap the loaded table into the live name if every month adds up, and count each month.

    Stop the writers of the source and take what has arrived before. A month adds up when its source
    rows equal the loaded and the rejected ones. If one does not, the live name stays with the
    source; take what is missing and call this again. The live table may stand in the catalog
    already; otherwise it is registered over ``source``. A call after a stop between the two
    renames finishes or undoes the swap, and one after a finished swap only counts.
    """
    exists = spark.catalog.tableExists
    target_path = f"{out_root}/eventos_particionado"
    if not exists(names.live) and not exists(names.backup):
        cat.register_external(spark, names.live, source, RAW_EVENTS)
    swapped = exists(names.live) and exists(names.backup)
    if exists(names.staged):
        spark.sql(f"MSCK REPAIR TABLE {names.staged}")
    elif not swapped:
        cat.register_external(spark, names.staged, target_path, PARTITIONED_EVENTS, ("mes", "dia"))
    old = names.backup if exists(names.backup) else names.live
    spark.catalog.refreshTable(old)
    month = month_label(F.col(ARRIVAL)).alias("mes")

    def monthly(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy(month).agg(F.count(F.lit(1)).alias(column))

    def side_by_side(*counts: DataFrame) -> DataFrame:
        merged = counts[0]
        for more in counts[1:]:
            merged = merged.unionByName(more, allowMissingColumns=True)
        columns = [c for c in COUNTS if c in merged.columns]
        return merged.groupBy("mes").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])

    loaded = spark.read.schema(f"{ARRIVAL} timestamp_ntz, {BATCH} string").parquet(target_path)
    # The first micro-batch of the checkpoint holds all files that existed at the start.
    initial = F.col(BATCH).endswith("#0")
    compared = f"{out_root}/conciliacion/{uuid.uuid4().hex}"
    side_by_side(
        monthly(spark.table(old), "origen"),
        monthly(loaded.where(initial), "carga_inicial"),
        monthly(loaded.where(~initial), "puesta_al_dia"),
        monthly(spark.read.parquet(f"{out_root}/cuarentena"), "apartadas"),
    ).write.parquet(compared)
    before = spark.read.parquet(compared)
    adds_up = before.where("origen <> carga_inicial + puesta_al_dia + apartadas").isEmpty()
    if not exists(names.live):
        # An earlier call stopped when only the old table had been renamed.
        spark.sql(f"ALTER TABLE {names.staged if adds_up else names.backup} RENAME TO {names.live}")
    elif adds_up and not swapped:
        cat.swap_names(spark, names)
    spark.catalog.refreshTable(names.live)
    return side_by_side(before, monthly(spark.table(names.live), "en_vivo")).select("mes", *COUNTS)
