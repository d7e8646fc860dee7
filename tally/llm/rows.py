"""Passing rows through tasks that look at one text column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_and_row(df: DataFrame, text_col: str, carry: Iterable[str]) -> DataFrame:
    """Columns ``text`` and ``row``, a struct of the carried columns.

    Carried values stay inside the struct, so their names can't clash with results.
    """
    return df.select(F.col(text_col).cast("string").alias("text"), F.struct(*[F.col(c) for c in carry]).alias("row"))


def row_type(df: DataFrame) -> str:
    """The type of the column ``row`` as Spark's DDL writes it."""
    return df.schema["row"].dataType.simpleString()
