"""Running totals within groups that stay balanced when one group is very large.

A window ``partitionBy(group).orderBy(...)`` puts every row of a group into
one task. Here rows are range-partitioned on ``(group, order)`` instead, so a
large group is cut into consecutive blocks held by different tasks. Each
block computes its own running totals; a small summary (one row per block and
group, so at most the number of partitions per group) gives each block the
totals of the blocks before it, and adding the two yields the running totals
over the whole group. The blocked rows are stored once in the shared
checkpoint folder, so the session needs ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.workdir import cut_lineage

POSITION = "_pos"
_BLOCK = "_block"
# Lets many rows that are equal in group and order lie in several blocks.
_SALT = "_salt"


def running_totals(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add each row's 1-based position in its group and inclusive running sums.

    ``order`` must order the rows of a group completely (ties get an arbitrary
    but consistent order). ``sums`` maps an output name to an expression;
    NULL values count as 0. The position column is :data:`POSITION`.
    """
    names = list(sums)
    staged = df.select("*", *[F.coalesce(sums[n], F.lit(0)).alias(f"_x{i}") for i, n in enumerate(names)])
    # The block id is a partition index, so it is stored once: every later
    # branch (block totals, carried totals, the join) reads the same ids, and
    # a lost executor recomputes from the stored copy.
    blocked = cut_lineage(
        staged.withColumn(_SALT, F.rand(0))
        .repartitionByRange(F.col(group), *order, F.col(_SALT))
        .drop(_SALT)
        .withColumn(_BLOCK, F.spark_partition_id())
    )

    in_block = Window.partitionBy(_BLOCK, group).orderBy(*order)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_block = Window.partitionBy(_BLOCK, group)
    local = blocked.select(
        "*",
        F.row_number().over(in_block).alias("_lpos"),
        F.count(F.lit(1)).over(whole_block).alias("_bn"),
        *[F.sum(f"_x{i}").over(upto).alias(f"_l{i}") for i in range(len(names))],
    )

    summary = local.where(F.col("_lpos") == F.col("_bn")).select(
        _BLOCK, group, "_bn", *[F.col(f"_l{i}").alias(f"_b{i}") for i in range(len(names))]
    )
    earlier = Window.partitionBy(group).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        _BLOCK,
        group,
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_cn"),
        *[F.sum(f"_b{i}").over(earlier).alias(f"_c{i}") for i in range(len(names))],
    )

    lo, co = local.alias("lo"), carry.alias("co")
    same = (F.col(f"lo.{_BLOCK}") == F.col(f"co.{_BLOCK}")) & F.col(f"lo.{group}").eqNullSafe(F.col(f"co.{group}"))
    joined = lo.join(co, same, "inner")
    return joined.select(
        *[F.col(f"lo.{c}") for c in df.columns],
        (F.col("co._cn") + F.col("lo._lpos")).alias(POSITION),
        *[
            (F.coalesce(F.col(f"co._c{i}"), F.lit(0)) + F.col(f"lo._l{i}")).alias(n)
            for i, n in enumerate(names)
        ],
    )
