"""Paying open invoices with pending credits, in order on both sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.billing import ACTIVE_STATUS
from tally.operators.carry import carry_forward
from tally.operators.running import POSITION, running_totals

AMOUNT = "decimal(38,6)"


def _stretches(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Each row as the stretch ``name`` of its property's running total that it covers."""
    totals = running_totals(rows, "cod_pred", [F.col(c) for c in order], {"_end": F.col(amount)}).drop(POSITION)
    end = F.col("_end").cast(AMOUNT)
    return totals.select("cod_pred", end.alias("_at"), F.struct(*order, (end - F.col(amount)).cast(AMOUNT).alias("begin"), end.alias("end")).alias(name))


def open_invoices(headers: DataFrame) -> DataFrame:
    """Active invoices of any period with an amount to pay."""
    return headers.where((F.col("estado") == ACTIVE_STATUS) & (F.col("total") > 0))


def settle(pending: DataFrame, headers: DataFrame) -> DataFrame:
    """Which credit pays how much of which invoice of its property.

    Credits with a pending amount above zero are spent in order of ``cod_sfav`` on the
    property's open invoices in order of period and sequence. Returns a row per credit and
    invoice between which money moves: ``importe``, and what the credit (``saldo_credito``) and the
    invoice (``saldo_factura``) have left after it. Amounts are exact.

    Laid end to end, a property's credits cover stretches of one line and its invoices
    stretches of another. Wherever one of them ends, so does a payment, made by the credit
    and to the invoice that cover that point. So the work grows with the number of credits
    and invoices, not with their product, and a large property is spread over tasks.
    """
    credits = pending.where((F.col("pend_x_aplicar") > 0) & F.col("cod_pred").isNotNull())
    invoices = open_invoices(headers).join(credits.select("cod_pred"), "cod_pred", "left_semi")
    sides = _stretches(credits.select("cod_pred", "cod_sfav", "pend_x_aplicar"), ["cod_sfav"], "pend_x_aplicar", "credit")
    sides = sides.unionByName(
        _stretches(invoices.select("cod_pred", "cod_peri", "nro_seq", "total"), ["cod_peri", "nro_seq"], "total", "invoice"),
        allowMissingColumns=True,
    )
    ends = sides.groupBy("cod_pred", "_at").agg(F.max("credit").alias("credit"), F.max("invoice").alias("invoice"))
    # From the far end, the last stretch seen that ends at or behind a point covers it.
    paid = carry_forward(ends, "cod_pred", [F.desc("_at")], ["credit", "invoice"]).where("credit IS NOT NULL AND invoice IS NOT NULL")

    def exact(amount: Column, name: str) -> Column:
        return amount.cast(AMOUNT).alias(name)

    return paid.select(
        "cod_pred",
        "credit.cod_sfav",
        "invoice.cod_peri",
        "invoice.nro_seq",
        exact(F.col("_at") - F.greatest("credit.begin", "invoice.begin"), "importe"),
        exact(F.col("credit.end") - F.col("_at"), "saldo_credito"),
        exact(F.col("invoice.end") - F.col("_at"), "saldo_factura"),
    )
