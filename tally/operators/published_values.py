"""What published billing runs wrote: the history of each value, and taking one run back.

Both work from the small list of written cells, so the large tables are only streamed past it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.billing import WIDE_MONEY
from tally.operators.updates import small_side

#: Columns that name a cell besides its run.
CELL_KEY = ("tabla", "columna", "cod_sfav", "cod_pred", "cod_peri", "nro_seq", "cod_conc")
#: Columns by which a run finds the rows it writes. In any one row it writes one column only.
ROW_KEYS = {
    "saldo_favor_cab": ["cod_sfav", "cod_pred"],
    "factura_det": ["cod_pred", "cod_peri", "nro_seq", "cod_conc"],
    "factura_cab": ["cod_pred", "cod_peri", "nro_seq"],
}
_TRACKED = {"saldo_favor_cab": ("valor", ["cod_sfav"]), "factura_cab": ("total", ["cod_pred", "cod_peri", "nro_seq"])}


def _place(runs: Sequence[int]):
    return F.array_position(F.array(*[F.lit(r) for r in runs]), F.col("periodo"))


def value_history(tables: dict[str, DataFrame], cells: DataFrame, runs: Sequence[int]) -> DataFrame:
    """For how long each credit value and invoice total held, over all published versions.

    ``tables`` are those before the first run, which count as version 0; ``cells`` is what the ``runs``
    wrote, in their order. One row per value and unbroken series of versions with it; ``hasta`` is the
    version that replaced it, NULL if it still holds. A run that writes an equal value starts no row.
    """
    changed = cells.where("NOT valor_anterior <=> valor_nuevo")
    parts = []
    for table, (column, key) in _TRACKED.items():
        # A value has at most one change per run.
        entry = F.struct(_place(runs).alias("orden"), F.col("periodo").alias("desde"), F.col("valor_nuevo").alias("valor"))
        later = changed.where(F.col("tabla") == table).groupBy(*key).agg(F.array_sort(F.collect_set(entry)).alias("_later"))
        first = F.struct(F.lit(0).cast("bigint").alias("orden"), F.lit(0).alias("desde"), F.col(column).cast(WIDE_MONEY).alias("valor"))
        held = tables[table].select(*key, column).join(small_side(later), key, "left")
        series = held.withColumn("_all", F.when(F.col("_later").isNull(), F.array(first)).otherwise(F.concat(F.array(first), "_later")))
        names = {c: F.col(c) if c in key else F.lit(None) for c in ("cod_sfav", "cod_pred", "cod_peri", "nro_seq")}
        types = {"cod_peri": "int"}
        parts.append(
            series.select("*", F.posexplode("_all").alias("_at", "_v")).select(
                F.lit(table).alias("tabla"),
                *[c.cast(types.get(n, "bigint")).alias(n) for n, c in names.items()],
                F.col("_v.desde").alias("desde"),
                F.get("_all", F.col("_at") + 1)["desde"].alias("hasta"),
                F.col("_v.valor").alias("valor"),
            )
        )
    return parts[0].unionByName(parts[1])


def reversible_cells(cells: DataFrame, run: int, later: Sequence[int]) -> DataFrame:
    """The cells that ``run`` wrote, their present value and whether taking the run back restores them.

    A cell that one of the ``later`` runs wrote again, even with an equal value, stays as it is.
    """
    written = cells.where(F.col("periodo") == run).drop("periodo")
    if not later:
        return written.withColumns({"valor_actual": F.col("valor_nuevo"), "revertido": F.lit(True)})
    again = cells.where(F.col("periodo").isin(list(later))).groupBy(*[F.col(c).alias(f"_{c}") for c in CELL_KEY])
    again = small_side(again.agg(F.max_by("valor_nuevo", _place(later)).alias("_last"), F.lit(True).alias("_again")))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CELL_KEY))
    stays = F.coalesce("_again", F.lit(False))
    present = F.when(stays, F.col("_last")).otherwise(F.col("valor_nuevo"))
    return written.join(again, same, "left").select(*written.columns, present.alias("valor_actual"), (~stays).alias("revertido"))


def without_run(table: str, now: DataFrame, before: DataFrame, reversible: DataFrame) -> DataFrame:
    """A table with the cells of a run restored, given its rows just ``before`` that run and ``now``.

    No run writes any other column of these rows, so a row to restore equals its earlier self. That also
    gives each of several lines with one key its own amount back.
    """
    key = ROW_KEYS[table]
    restored = small_side(reversible.where(F.col("revertido") & (F.col("tabla") == table)).select(*key).distinct())
    return now.join(restored, key, "left_anti").unionByName(before.join(restored, key, "left_semi"))
