"""Target rules of the event table: which rows fit, and shaping those that do.

Parquet does not enforce ``NOT NULL``, varchar limits or decimal precision,
so the rules the partitioned table declares are checked here, in one pass
over the rows, before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.timecols import ts_literal
from tally.sources.tables import EVENT_TARGET, TargetColumn

# Coordinates of the target are decimal(16,8): at most 8 integer digits.
COORDINATE_LIMIT = 10**8

ROW_ID_COLUMNS = ("idevento", "idvehiculo", "fecha_insercion")


def _overflow_limit(col: TargetColumn) -> int | None:
    if isinstance(col.dtype, T.DecimalType):
        return 10 ** (col.dtype.precision - col.dtype.scale)
    return None


def rule_checks(spec: Sequence[TargetColumn] = EVENT_TARGET) -> list[tuple[str, Column, Column]]:
    """``(rule, broken, offending value)`` for every rule of ``spec``.

    Rules are ``not_null:<col>``, ``length:<col>`` (characters, not bytes) and
    ``overflow:<col>`` for decimals too wide for the target. Empty text is not
    NULL and breaks nothing.
    """
    checks: list[tuple[str, Column, Column]] = []
    for col in spec:
        c = F.col(col.name)
        if not col.nullable:
            checks.append((f"not_null:{col.name}", c.isNull(), F.lit(None).cast("string")))
    for col in spec:
        c = F.col(col.name)
        if col.max_chars is not None:
            checks.append((f"length:{col.name}", F.char_length(c) > col.max_chars, c))
    for col in spec:
        c = F.col(col.name)
        limit = _overflow_limit(col)
        if limit is not None:
            checks.append((f"overflow:{col.name}", F.abs(c) >= F.lit(limit), c.cast("string")))
    return checks


def broken_rules(spec: Sequence[TargetColumn] = EVENT_TARGET) -> Column:
    """Array of the rule names a row breaks; empty for a valid row."""
    names = [F.when(broken, F.lit(rule)) for rule, broken, _ in rule_checks(spec)]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def is_valid(spec: Sequence[TargetColumn] = EVENT_TARGET) -> Column:
    """True when a row breaks no rule of ``spec``."""
    cond = F.lit(True)
    for _, broken, _ in rule_checks(spec):
        cond = cond & ~F.coalesce(broken, F.lit(False))
    return cond


def constraint_violations(df: DataFrame, spec: Sequence[TargetColumn] = EVENT_TARGET) -> DataFrame:
    """One row per (input row, broken rule), with identifying columns and the bad value.

    A single narrow pass: each row builds the array of its broken rules and
    explodes it, so no shuffle is needed and repeated rows repeat their rows.
    """
    items = [
        F.when(broken, F.struct(F.lit(rule).alias("regla"), value.cast("string").alias("valor")))
        for rule, broken, value in rule_checks(spec)
    ]
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select(*ROW_ID_COLUMNS, F.explode(found).alias("_v")).select(
        *ROW_ID_COLUMNS, F.col("_v.regla").alias("regla"), F.col("_v.valor").alias("valor")
    )


def conform_schema(df: DataFrame, spec: Sequence[TargetColumn] = EVENT_TARGET) -> DataFrame:
    """Columns of ``spec`` in its order and types, matched by name.

    Decimals that do not fit become NULL rather than failing the job; valid
    rows always fit, so on validated input nothing changes value.
    """
    return df.select(*[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in spec])


def valid_conformed(df: DataFrame, spec: Sequence[TargetColumn] = EVENT_TARGET) -> DataFrame:
    """Valid rows only, shaped to the target."""
    return conform_schema(df.where(is_valid(spec)), spec)


# Column defaults of the target: a literal, or the load time for the arrival column.
DEFAULT_ZERO_COLUMNS = ("indicegeocerca",)
DEFAULT_LOAD_TIME_COLUMNS = ("fecha_insercion",)


def apply_defaults(df: DataFrame, load_time, spec: Sequence[TargetColumn] = EVENT_TARGET) -> DataFrame:
    """Fill columns that are *absent* from ``df`` with the target defaults.

    ``indicegeocerca`` becomes 0 and ``fecha_insercion`` one load time shared
    by every row of the run (taken once by the caller, passed as a literal).
    A column present with NULL values stays NULL. Columns come in the target's order
    with the values and types they have, so values that do not fit the target can still be found.
    """
    present = set(df.columns)
    fills = {}
    for name in DEFAULT_ZERO_COLUMNS:
        if name not in present:
            fills[name] = F.lit(0)
    for name in DEFAULT_LOAD_TIME_COLUMNS:
        if name not in present:
            fills[name] = ts_literal(load_time)
    return (df.withColumns(fills) if fills else df).select(*[c.name for c in spec])


def assign_ids(
    df: DataFrame,
    column: str = "idevento",
    start: int = 1,
    order_by: str = "fecha_insercion",
) -> DataFrame:
    """Give every row a unique, non-NULL id that grows with ``order_by``.

    Rows are range-partitioned and sorted on ``order_by`` (NULLs last), then
    numbered ``start + monotonically_increasing_id()``: the partition index is
    the high part of the id and the position within the sorted partition the
    low part, so ids rise with the sort key across the whole table without a
    global window or any per-partition count sent to the driver. A row's
    position in its input breaks ties in the sort, so even one arrival time
    shared by a large share of the rows is spread over many range partitions.
    Ties take any order; gaps between partitions are allowed. Identical rows
    get different ids.
    """
    tie = "_input_position"
    ordered = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(
        F.col(order_by).asc_nulls_last(), F.col(tie)
    )
    return ordered.withColumn(
        column, F.lit(start).cast("bigint") + F.monotonically_increasing_id()
    ).drop(tie)


def foreign_key_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent; NULL keys pass."""
    return child.where(F.col(key).isNotNull()).join(
        parent.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )
