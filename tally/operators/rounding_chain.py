"""Adding amounts one by one and rounding to cents each time, spread over many tasks.

Each step needs the value before it, but a block of steps can be summed up without it: from a
value in whole cents, a step adds whole cents, and one cent more where a half-cent tie is
rounded up, which holds from some starting value on. So a block turns a start ``x`` into ``x``
plus a fixed sum plus the number of such limits at or below ``x``. Blocks are summed up in
parallel, their starts follow from one row per block, and then every block is run for itself.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.sources.workdir import cut_lineage

#: Stands in for a missing rounding-line amount when the next step is added to it.
MISSING_ROUNDING_DEFAULT = Decimal(2)
_CENT = Decimal("0.01")
_SUMMARY = "cod_pred long, block int, a_sum string, a_limits array<string>, a_end string, t_sum string, t_limits array<string>, t_end string"
_STARTS = "_of long, _in int, _first boolean, _a decimal(38,6), _t decimal(38,6)"
#: Ends of a block that don't depend on its start are amounts, or this for NULL.
_NULL = "null"


def _cents(x: Decimal) -> Decimal:
    return x.quantize(_CENT, rounding=ROUND_HALF_UP)


class Chain:
    """A row of steps from a start that may not be known yet, in cents."""

    def __init__(self, default: Decimal | None):
        self.default = default
        self.sum, self.limits = 0, []
        self.known, self.value = False, None

    def begin(self, value: Decimal | None) -> None:
        self.known, self.value = True, value

    def add(self, d: Decimal | None) -> None:
        if self.known or d is None:
            base = self.default if self.value is None else self.value
            self.begin(None if d is None or base is None else _cents(base + d))
            return
        whole, rest = divmod(int(d.scaleb(6)), 10_000)
        if rest == 5_000:
            # Rounded up where the value before the tie, plus its whole cents, isn't negative.
            at = self.sum + whole
            below = bisect_left(range(len(self.limits)), 0, key=lambda i: self.limits[i] + at + i + 1)
            limit = -(at + below)
            insort(self.limits, min(limit, self.limits[below]) if below < len(self.limits) else limit)
        self.sum += whole + (rest > 5_000)

    def summary(self) -> tuple[str, list[str], str | None]:
        end = (_NULL if self.value is None else str(self.value)) if self.known else None
        return str(self.sum), [str(x) for x in self.limits], end


def _end(start: Decimal | None, default: Decimal | None, total: str, limits, end: str | None) -> Decimal | None:
    """The value after a block that begins with ``start``."""
    if end is not None:
        return None if end == _NULL else Decimal(end)
    start = default if start is None else start
    if start is None:
        return None
    x = int(start.scaleb(2))
    return Decimal(x + int(total) + bisect_right(limits, x, key=int)).scaleb(-2)


def _optional(value) -> Decimal | None:
    return None if value is None or pd.isna(value) else value


def _summed_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per property and block. The first block of a property knows its start."""
    at, a, t = None, None, None

    def row():
        return (*at, *a.summary(), *t.summary())

    names = [f.split()[0] for f in _SUMMARY.split(", ")]
    with localcontext() as exact:
        exact.prec = 60
        for rows in batches:
            done = []
            for r in rows.itertuples(index=False):
                if (r.cod_pred, r.block) != at:
                    if at:
                        done.append(row())
                    at, a, t = (r.cod_pred, r.block), Chain(MISSING_ROUNDING_DEFAULT), Chain(None)
                    if r.paso == 1:
                        a.begin(_optional(r.ajuste_actual))
                        t.begin(_optional(r.total))
                a.add(_optional(r.d))
                t.add(_optional(r.d))
            yield pd.DataFrame(done, columns=names)
        if at:
            yield pd.DataFrame([row()], columns=names)


def _starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The values with which each block of a property begins."""
    at, a, t = None, None, None
    with localcontext() as exact:
        exact.prec = 60
        for blocks in batches:
            found = []
            for b in blocks.itertuples(index=False):
                first = b.cod_pred != at
                if first:
                    at, a, t = b.cod_pred, None, None
                found.append((at, b.block, first, a, t))
                a = _end(a, MISSING_ROUNDING_DEFAULT, b.a_sum, b.a_limits, b.a_end)
                t = _end(t, None, b.t_sum, b.t_limits, b.t_end)
            yield pd.DataFrame(found, columns=[f.split()[0] for f in _STARTS.split(", ")])


def _run(names: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, a, t = None, None, None
        with localcontext() as exact:
            exact.prec = 60
            for rows in batches:
                out = []
                for r in rows.itertuples(index=False):
                    if (r.cod_pred, r.block) != at:
                        at, a, t = (r.cod_pred, r.block), Chain(MISSING_ROUNDING_DEFAULT), Chain(None)
                        a.begin(_optional(r.ajuste_actual))
                        t.begin(_optional(r.total))
                    d, before = _optional(r.d), (a.value, t.value)
                    a.add(d)
                    t.add(d)
                    line = None if pd.isna(r.linea_seq) else int(r.linea_seq)
                    out.append((r.cod_pred, r.cod_sfav, line, d, r.paso, r.n_pasos, before[0], a.value, before[1], t.value))
                yield pd.DataFrame(out, columns=names).astype({"linea_seq": "Int64", "paso": "int32", "n_pasos": "int32"})

    return run


def run_in_blocks(steps: DataFrame, schema: T.StructType) -> DataFrame:
    """Runs numbered steps exactly, whatever share of them one property has.

    ``steps`` has a row per step: ``cod_pred``, ``cod_sfav``, ``linea_seq``, ``d``, its number ``paso``
    from 1, ``n_pasos``, and the property's starting values ``total`` and ``ajuste_actual``.
    Tasks hold one property's running values and, while blocks are summed up, a number for
    each half-cent tie of a block.
    """
    order = ["cod_pred", "paso"]
    # The block is a partition index, so it is stored once and both passes read the same.
    blocked = cut_lineage(steps.repartitionByRange(*order).withColumn("block", F.spark_partition_id()).sortWithinPartitions(*order))
    if blocked.isEmpty():
        return blocked.sparkSession.createDataFrame([], schema)
    starts = (
        blocked.mapInPandas(_summed_up, _SUMMARY)
        .repartition("cod_pred")
        .sortWithinPartitions("cod_pred", "block")
        .mapInPandas(_starts, _STARTS)
    )
    begun = blocked.join(starts, (F.col("cod_pred") == F.col("_of")) & (F.col("block") == F.col("_in")))
    begun = begun.withColumns(
        {
            "ajuste_actual": F.when(F.col("_first"), F.col("ajuste_actual")).otherwise(F.col("_a")),
            "total": F.when(F.col("_first"), F.col("total")).otherwise(F.col("_t")),
        }
    )
    columns = [*steps.columns, "block"]
    return (
        begun.select(*columns)
        .repartition("cod_pred", "block")
        .sortWithinPartitions("cod_pred", "block", "paso")
        .mapInPandas(_run(schema.names), schema)
    )
