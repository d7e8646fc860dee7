"""Text normalisation used to spot near-copies of a reason text."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def fold_text(text: str) -> str:
    """NFC form, outer white space trimmed, inner runs collapsed, case folded."""
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", text).strip()).casefold()


@F.pandas_udf(T.StringType())
def _fold_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else fold_text(v))


def folded(c: Column) -> Column:
    """Arrow-batched :func:`fold_text` over a string column; NULL stays NULL.

    Spark has no built-in Unicode normaliser, so this is a vectorised Python
    helper; callers apply it only to rows a JVM-side filter has already
    narrowed down.
    """
    return _fold_series(c)
