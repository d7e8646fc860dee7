"""Telling whole rows apart by a few bytes instead of all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_identity(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together name a row's values, so that grouping shuffles 16 bytes a row.

    NULL equals NULL and nothing else; hashing alone skips NULLs, so their places are hashed too.
    """
    values = [F.col(c) for c in columns]
    values += [v.isNull() for v in values]
    return [F.xxhash64(*values).alias("_id1"), F.xxhash64(F.lit("second"), *values).alias("_id2")]
