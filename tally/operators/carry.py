"""The last known value at every row of an ordered group, also where one group is very large.

This is the step below as-of joins and overlap joins: rows of both sides stand in one order,
and each row takes what the other side said last. As in :mod:`tally.operators.running`, rows
are range-partitioned on group and order, so a large group is cut into consecutive blocks
held by different tasks. Each block carries its own values; what it needs from earlier blocks
comes from a summary of one row per block and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.workdir import cut_lineage

_BLOCK = "_block"


def carry_forward(df: DataFrame, group: str, order: Sequence[Column], carried: Sequence[str]) -> DataFrame:
    """Fill each carried column with its last value that isn't NULL at or before the row.

    ``order`` orders the rows of a group; ties get an arbitrary but consistent order. Rows
    without a group take nothing from each other. Columns and their order are kept.
    """
    # The block is a partition index, so it is stored once and every branch reads the same.
    blocked = cut_lineage(df.repartitionByRange(F.col(group), *order).withColumn(_BLOCK, F.spark_partition_id()))
    in_block = Window.partitionBy(_BLOCK, group).orderBy(*order)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumns(
        {c: F.last(c, ignorenulls=True).over(upto) for c in carried}
        | {"_left": F.lead(F.lit(1), 1, 0).over(in_block)}
    )
    earlier = Window.partitionBy(group).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = local.where("_left = 0").select(
        _BLOCK, group, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_b{i}") for i, c in enumerate(carried)]
    )
    joined = local.join(before, [_BLOCK, group], "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_b{i}")) for i, c in enumerate(carried)}
    known = F.col(group).isNotNull()
    return joined.select(*[F.when(known, filled[c]).alias(c) if c in filled else F.col(c) for c in df.columns])
