"""Small hand-built billing tables for rule tests.

All ids, amounts and texts are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from tally.sources.tables import (
    COHORT,
    CREDIT_APPLICATIONS,
    CREDIT_HEADERS,
    INVOICE_HEADERS,
    INVOICE_LINES,
    BillingTables,
)

REASON = "Solicitud #480117 Carga valores compensación"
PERIOD = 202510


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def tables(
    spark: SparkSession,
    credits=(),
    applications=(),
    headers=(),
    lines=(),
    cohort=(),
) -> BillingTables:
    """Billing tables from tuples in schema order; amounts may be given as text or numbers."""

    def money(rows, positions):
        out = []
        for r in rows:
            r = list(r)
            for p in positions:
                r[p] = D(r[p])
            out.append(tuple(r))
        return out

    return BillingTables(
        credits=spark.createDataFrame(money(credits, [2]), CREDIT_HEADERS),
        applications=spark.createDataFrame(money(applications, [1]), CREDIT_APPLICATIONS),
        headers=spark.createDataFrame(money(headers, [4]), INVOICE_HEADERS),
        lines=spark.createDataFrame(money(lines, [5, 6, 7]), INVOICE_LINES),
        cohort=spark.createDataFrame([(c,) for c in cohort], COHORT),
    )
