"""How long events take to arrive, from daily summaries that combine into months and years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.partitioning import ARRIVAL

#: Size of a day's quantile sketch (KLL). 4000 puts the error of a rank near 0.1 % of the rows,
#: for a day as for all days of a year together; a sketch takes up to about 100 KB.
SKETCH_SIZE = 4000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_delays(events: DataFrame) -> DataFrame:
    """One summary per arrival day: ``dia``, ``filas`` and ``resumen``, a sketch of the delays.

    A delay is arrival time minus event time in microseconds, negative if the event time is
    later. Rows without either don't count. Sketches are built before the shuffle, so a
    day with a large share of the rows is no burden.
    """
    rows = events.where(F.col(ARRIVAL).isNotNull() & F.col("fecha").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("fecha"), F.col(ARRIVAL))
    return rows.groupBy(F.col(ARRIVAL).cast("date").alias("dia")).agg(
        F.count(F.lit(1)).alias("filas"), F.kll_sketch_agg_bigint(delay, F.lit(SKETCH_SIZE)).alias("resumen")
    )


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Rows and percentiles of the delay in seconds, per month and per year of arrival.

    Only the daily summaries are read. Each percentile is a delay that occurs in the period.
    """
    periods = F.array(F.date_format("dia", "yyyy-MM"), F.date_format("dia", "yyyy"))
    merged = (
        summaries.withColumn("periodo", F.explode(periods))
        .groupBy("periodo")
        .agg(F.sum("filas").alias("filas"), F.kll_merge_agg_bigint("resumen", F.lit(SKETCH_SIZE)).alias("resumen"))
    )
    found = {n: (F.kll_sketch_get_quantile_bigint("resumen", F.lit(q)) / 1e6).alias(n) for n, q in PERCENTILES.items()}
    return merged.select("periodo", "filas", *found.values())
