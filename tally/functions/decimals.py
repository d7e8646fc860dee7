"""Exact decimal helpers with the rounding rules the billing job relies on.

Amounts never pass through floating point: the rules test ``= 0`` and
``% 1``, which binary fractions would break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_MONEY = T.DecimalType(38, 6)


def wide(c: Column) -> Column:
    """Cast to the wide working type used for sums and computed amounts."""
    return c.cast(WIDE_MONEY)


def round_half_away(c: Column, scale: int) -> Column:
    """Round a decimal to ``scale`` places, ties away from zero (-2.5 gives -3)."""
    return F.round(c, scale)


def fraction(c: Column) -> Column:
    """Fractional part with the sign of the value (-7.25 gives -0.25)."""
    return c % F.lit(1)


def truncate_toward_zero(c: Column) -> Column:
    """Drop the fraction toward zero (-7.25 gives -7); ``floor`` would give -8."""
    return c - (c % F.lit(1))


def is_half_cent_tie(c: Column) -> Column:
    """True when rounding ``c`` to cents is an exact tie (a remainder of half a cent)."""
    return F.abs((c * F.lit(100)) % F.lit(1)) == F.lit(0.5).cast("decimal(2,1)")
