"""An event table laid out along a space-filling curve, so that a map region lies in few files.

Positions are numbered along a Z-order curve, which keeps points near each other on the map
mostly near each other in the order. Rows are range-partitioned and sorted by that number, and
a second small table tells the limits of every file. A region read opens only the files whose
limits meet the region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import EVENT_COLUMNS, TARGET_EVENTS

#: Steps per unit of position on the curve, and the span around 0 that has steps of its own.
#: Positions beyond the span are stored like any other, only less well ordered.
_STEPS, _SPAN = 2048, 512
#: Shifts and masks that move the bits of a 21-bit number to every second place.
_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _every_second_bit(number: Column) -> Column:
    for shift, mask in _SPREAD:
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def curve_position(x: Column, y: Column) -> Column:
    """Place of a point along the Z-order curve; NULL if a coordinate is."""

    def step(value: Column) -> Column:
        last = 2 * _SPAN * _STEPS - 1
        steps = F.floor((value.cast("double") + _SPAN) * _STEPS)
        return F.when(value.isNotNull(), F.least(F.greatest(steps, F.lit(0)), F.lit(last)).cast("bigint"))

    return _every_second_bit(step(x)).bitwiseOR(F.shiftleft(_every_second_bit(step(y)), 1))


def write_map_target(rows: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write all rows in map order below a fresh ``path``, then the limits of each file.

    Rows of one position are told apart by a hash of their columns, so a depot or the rows
    without a position are spread over many tasks. A write that stopped half-way has no table
    of limits and cannot be read.
    """
    order = [curve_position(F.col("xpos"), F.col("ypos")), F.xxhash64(*rows.columns)]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{path}/filas"
    )
    stored = rows.sparkSession.read.schema(TARGET_EVENTS).parquet(f"{path}/filas")
    placed = F.col("xpos").isNotNull() & F.col("ypos").isNotNull()
    limits = [f(F.when(placed, F.col(c))).alias(f"{c}_{n}") for c in ("xpos", "ypos") for n, f in (("min", F.min), ("max", F.max))]
    stored.groupBy(F.col("_metadata.file_name").alias("archivo")).agg(F.count(F.lit(1)).alias("filas"), *limits).coalesce(
        1
    ).write.parquet(f"{path}/archivos")


def region_files(spark: SparkSession, path: str, x_from, x_to, y_from, y_to) -> list[str]:
    """Files that can hold rows of the region; a few names, as each holds up to millions of rows."""
    meets = (F.col("xpos_max") >= x_from) & (F.col("xpos_min") < x_to) & (F.col("ypos_max") >= y_from) & (F.col("ypos_min") < y_to)
    found = spark.read.parquet(f"{path}/archivos").where(meets).select("archivo").collect()
    return sorted(f"{path}/filas/{r['archivo']}" for r in found)


def read_region(spark: SparkSession, path: str, x_from, x_to, y_from, y_to) -> DataFrame:
    """Rows with ``x_from <= xpos < x_to`` and ``y_from <= ypos < y_to``; rows without a position are in no region.

    Bounds are decimals, so that adjoining regions never share a row.
    """
    if not (x_from < x_to and y_from < y_to):
        raise ValueError(f"empty or reversed region [{x_from}, {x_to}) x [{y_from}, {y_to})")
    files = region_files(spark, path, x_from, x_to, y_from, y_to)
    if not files:
        return spark.createDataFrame([], TARGET_EVENTS)
    x, y = F.col("xpos"), F.col("ypos")
    rows = spark.read.schema(TARGET_EVENTS).parquet(*files)
    return rows.where((x >= x_from) & (x < x_to) & (y >= y_from) & (y < y_to)).select(*EVENT_COLUMNS)
