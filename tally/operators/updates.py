"""Keyed updates and keyed lookups expressed as joins.

Parquet tables are immutable, so an ``UPDATE ... WHERE keys`` becomes a left
join of the whole table to a key-unique change set, followed by one
projection that picks the new value where a change matched. The match flag,
not the new value, decides: a change may legitimately set NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "_changed"

# Largest change set, in rows, that a keyed update copies to every task instead
# of shuffling the table it updates. Change rows are a few keys and amounts,
# so this stays well under a hundred megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows. Counts are summed, no rows gathered."""
    return df.count() <= max_rows


def small_side(df: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged.

    ``broadcast`` carries a decision the caller has already proven (for
    instance from a bound on a stored input); ``None`` checks ``df`` itself
    with a count. Beyond the bound the join stays a shuffle join,
    which adaptive execution may still convert or split.
    """
    if broadcast is None:
        broadcast = fits_broadcast(df)
    return F.broadcast(df) if broadcast else df


def keyed_update(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Return ``table`` with ``assignments`` applied to rows whose keys match ``changes``.

    ``changes`` must hold at most one row per key; ``assignments`` maps a
    column of ``table`` to an expression over the joined row. ``where`` narrows
    the matched rows further, like extra ``WHERE`` terms of an ``UPDATE``.
    Rows with a NULL key never match. Row count, repeats and column order of
    ``table`` are kept. ``changes`` is broadcast when proven small (see
    :func:`small_side`), so the updated table is streamed without a shuffle.
    """
    flagged = small_side(changes.withColumn(MATCHED, F.lit(True)), broadcast)
    joined = table.join(flagged, list(keys), "left")
    hit = F.coalesce(F.col(MATCHED), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    out = []
    for field in table.schema.fields:
        name = field.name
        if name in assignments:
            out.append(
                F.when(hit, assignments[name].cast(field.dataType))
                .otherwise(F.col(name))
                .alias(name)
            )
        else:
            out.append(F.col(name))
    return joined.select(*out, hit.alias(MATCHED))

