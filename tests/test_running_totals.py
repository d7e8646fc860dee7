"""Running totals over a group split into several range blocks."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from tally.operators.running import POSITION, running_totals


def test_running_totals_join_up_across_blocks(spark):
    rng = random.Random(3)
    rows = [(0, i, rng.randint(-50, 50)) for i in range(2000)]  # one group with most rows
    rows += [(g, i, rng.randint(-5, 5)) for g in range(1, 40) for i in range(rng.randint(1, 20))]
    rows += [(None, i, 1) for i in range(5)]  # NULL group keys form their own group
    df = spark.createDataFrame(rows, "g bigint, k bigint, v bigint").repartition(7)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = running_totals(df, "g", [F.col("k")], {"run": F.col("v")})
        blocks = out.select(F.spark_partition_id().alias("p")).distinct().count()
        got = {(r["g"], r["k"]): (r[POSITION], r["run"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert blocks > 1
    expected = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for g, grp in itertools.groupby(ordered, key=lambda r: r[0]):
        total = 0
        for pos, (_, k, v) in enumerate(grp, start=1):
            total += v
            expected[(g, k)] = (pos, total)
    assert got == expected


def test_equal_rows_are_spread_over_blocks(spark):
    rows = spark.range(4000).select(F.lit(1).alias("g"), F.lit(5).alias("k"), F.lit(2).alias("x"))
    got = running_totals(rows, "g", [F.col("k")], {"s": F.col("x")})
    assert sorted((r[POSITION], r["s"]) for r in got.collect()) == [(i, 2 * i) for i in range(1, 4001)]
