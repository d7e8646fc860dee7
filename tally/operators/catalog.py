"""Catalog steps of the migration: external tables, statistics and a guarded swap.

Tables are registered as *external* tables over their folders. Renaming an
external table changes only the catalog entry, so the swap moves no data;
renaming a managed partitioned table would leave its partitions pointing at
the old folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.partitioning import ARRIVAL, reconcile_counts


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Register ``path`` as an external Parquet table ``name`` and load its partitions."""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{part} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def analyze_table(spark: SparkSession, name: str) -> None:
    """Store size and per-column statistics of a table in the catalog."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def _text(c, dtype: T.DataType):
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_statistics(df: DataFrame, columns: list[str] | None = None, lg_buckets: int = 13) -> DataFrame:
    """Per column: rows, NULLs, approximate distinct count, minimum and maximum as text.

    One aggregation over one scan with map-side partial results. A task keeps one sketch of
    ``2 ** lg_buckets`` bytes per column; 13 puts the standard error of the distinct
    counts near 1 %. The result holds one row per column.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    figures = [F.count(F.lit(1)).alias("_rows")]
    items = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        value_hash = F.when(c.isNotNull(), F.xxhash64(c))
        figures += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, lg_buckets)).alias(f"_d{i}"),
            _text(F.min(c), f.dataType).alias(f"_lo{i}"),
            _text(F.max(c), f.dataType).alias(f"_hi{i}"),
        ]
        items.append(
            F.struct(
                F.lit(f.name).alias("columna"),
                F.col("_rows").alias("filas"),
                F.col(f"_n{i}").alias("nulos"),
                F.coalesce(F.col(f"_d{i}"), F.lit(0)).cast("bigint").alias("distintos"),
                F.col(f"_lo{i}").alias("minimo"),
                F.col(f"_hi{i}").alias("maximo"),
            )
        )
    return df.agg(*figures).select(F.explode(F.array(*items)).alias("s")).select("s.*")


@dataclass(frozen=True)
class CutOverNames:
    """Catalog names taking part in a cut-over."""

    live: str
    staged: str
    backup: str


CUT_OVER_SCHEMA = "hecho boolean, filas_vivo bigint, filas_respaldo bigint, meses_distintos bigint"


def _count(spark: SparkSession, name: str) -> int | None:
    return spark.table(name).count() if spark.catalog.tableExists(name) else None


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def _result(spark: SparkSession, names: CutOverNames, done: bool, mismatched: int) -> DataFrame:
    row = (done, _count(spark, names.live), _count(spark, names.backup), mismatched)
    return spark.createDataFrame([row], CUT_OVER_SCHEMA)


def _mismatched_months(spark: SparkSession, old: str, new: str, ts: str) -> int:
    recon = reconcile_counts(spark.table(old), spark.table(new), ts)
    return recon.where(F.col("diferencia") != 0).count()


def swap_names(spark: SparkSession, names: CutOverNames) -> None:
    """Make the live table the backup and the staged one live; undone if the second step fails."""
    _rename(spark, names.live, names.backup)
    try:
        _rename(spark, names.staged, names.live)
    except Exception:
        _rename(spark, names.backup, names.live)
        raise


def cut_over(spark: SparkSession, names: CutOverNames, ts: str = ARRIVAL) -> DataFrame:
    """Swap the staged table into the live name when monthly counts reconcile.

    Any month whose counts differ refuses the swap and nothing is renamed.
    Otherwise the live table becomes the backup and the staged table the live
    one. Returns one row with the outcome and row counts read afterwards.
    The caller stops writers to the live table first.
    """
    mismatched = _mismatched_months(spark, names.live, names.staged, ts)
    if mismatched:
        return _result(spark, names, False, mismatched)
    swap_names(spark, names)
    return _result(spark, names, True, 0)


def resume_cut_over(spark: SparkSession, names: CutOverNames, ts: str = ARRIVAL) -> DataFrame:
    """Finish or undo a cut-over that stopped between its two renames, then report.

    * live missing, backup and staged present: the first rename happened.
      If the backup and staged tables still reconcile, the staged table takes
      the live name; otherwise, or if that rename fails, the backup is put
      back as live.
    * live and staged present, no backup: nothing happened yet; run it.
    * live and backup present, staged gone: it already finished.
    """
    exists = spark.catalog.tableExists
    live, staged, backup = exists(names.live), exists(names.staged), exists(names.backup)
    if not live and backup and staged:
        mismatched = _mismatched_months(spark, names.backup, names.staged, ts)
        if mismatched:
            _rename(spark, names.backup, names.live)
            return _result(spark, names, False, mismatched)
        try:
            _rename(spark, names.staged, names.live)
        except Exception:
            _rename(spark, names.backup, names.live)
            raise
        return _result(spark, names, True, 0)
    if live and staged and not backup:
        return cut_over(spark, names, ts)
    if live and backup and not staged:
        return _result(spark, names, True, 0)
    raise RuntimeError(
        f"unexpected catalog state: live={live}, staged={staged}, backup={backup}"
    )
