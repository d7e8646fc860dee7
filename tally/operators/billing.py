"""Billing operators: remove fractional leftovers of compensation credits.

A compensation credit that still has a fractional pending amount is either
truncated (its face value loses the fraction) or, when fully applied, its
credit line's rounding gap is moved into the invoice: the rounding line,
the credit line's adjustment component and the invoice total change.

The original job walked a cursor row by row; here each step is a set-based
DataFrame operation, and the one truly sequential part - several adjustments
of one property applied in turn, each rounded to cents - is a running
computation over a window (see :func:`fold_steps`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.decimals import (
    WIDE_MONEY,
    fraction,
    is_half_cent_tie,
    round_half_away,
    truncate_toward_zero,
    wide,
)
from tally.operators.rounding_chain import MISSING_ROUNDING_DEFAULT, run_in_blocks
from tally.operators.running import POSITION, running_totals
from tally.operators.updates import MATCHED, keyed_update, small_side
from tally.sources.tables import MONEY
from tally.sources.workdir import cut_lineage

# The two action labels of the adjustment plan, as the billing system stores them.
ADJUST = "sumar al campo vad_conc de factura_det"
TRUNCATE = "Quitar valor decimal de la tabla saldo_favor_cab"

ACTIVE_STATUS = "A"
CREDIT_LINE_CONCEPT = 77
ROUNDING_LINE_CONCEPT = 3

PENDING_COLUMNS = ("cod_sfav", "cod_pred", "valor", "valor_apl", "pend_x_aplicar")
PLAN_COLUMNS = PENDING_COLUMNS + (
    "nro_seq",
    "descripcion",
    "total_concp",
    "accion_realizar",
    "factura_det_ajuste",
    "saldo_favor_cab_decimal",
    "nuevo_valod_ajuste",
)


class NoActionRowsError(RuntimeError):
    """Raised before any write when the plan holds rows with no action."""


def pending_credit(
    credits: DataFrame, applications: DataFrame, cohort: DataFrame | None, reason: str
) -> DataFrame:
    """Applied and pending amounts per selected compensation credit.

    Selected credits belong to a cohort property (without a cohort, to any) and carry exactly ``reason``.
    Each credit is paired with each of its applications (or one empty one);
    ``pend_x_aplicar`` sums ``round(valor - coalesce(valor_apl, 0), 2)`` over
    the pairs, so a credit used in ``n`` parts counts its face value ``n``
    times. That is the job's rule and is kept as is.
    """
    key = ["cod_sfav", "cod_pred", "valor"]
    # Selected credits, one row per distinct credit with its number of copies.
    chosen = credits.where((F.col("motivo") == F.lit(reason)) & F.col("cod_pred").isNotNull())
    if cohort is not None:
        chosen = chosen.join(cohort.select("cod_pred"), "cod_pred", "left_semi")
    selected = chosen.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    # Credits with applications: an inner join, which adaptive execution can
    # split on either side when one credit carries a large share of the
    # applications, with the sums combined map-side.
    per_pair = round_half_away(F.col("valor") - F.coalesce(F.col("valor_apl"), F.lit(0)), 2)
    used = (
        selected.join(applications.select("cod_sfav", "valor_apl"), "cod_sfav", "inner")
        .groupBy(*key)
        .agg(
            F.sum("valor_apl").alias("_apl"),
            F.sum(per_pair).alias("_pend"),
            F.lit(True).alias("_used"),
        )
    )
    # Every selected credit once (the used sums are one row per credit, so
    # this join has no hot key); an unused credit is paired with one empty
    # application. Each copy of a credit row counts its pairs again.
    s, u = selected.alias("s"), used.alias("u")
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"u.{k}")) for k in key]
    copies = F.col("s._copies")
    return s.join(u, same[0] & same[1] & same[2], "left").select(
        *[F.col(f"s.{k}").alias(k) for k in key],
        wide(F.col("u._apl") * copies).alias("valor_apl"),
        wide(
            F.when(F.col("u._used").isNull(), round_half_away(F.col("s.valor"), 2) * copies).otherwise(
                F.col("u._pend") * copies
            )
        ).alias("pend_x_aplicar"),
    )


def active_headers(headers: DataFrame, period: int, status: str = ACTIVE_STATUS) -> DataFrame:
    """Headers of ``period`` whose status is exactly ``status``."""
    return headers.where((F.col("cod_peri") == F.lit(period)) & (F.col("estado") == F.lit(status)))


def rounding_gap_lines(
    headers: DataFrame,
    lines: DataFrame,
    cohort: DataFrame,
    period: int,
    status: str = ACTIVE_STATUS,
    concept: int = CREDIT_LINE_CONCEPT,
) -> DataFrame:
    """Credit lines of cohort properties with an active period invoice, and their gap.

    Each active header is paired with every credit line of the same property
    and period, whatever its invoice sequence, so two active headers give each
    line twice. ``decimale_ajustar`` is the gap to the nearest whole amount.
    """
    active = (
        active_headers(headers, period, status)
        .join(cohort.select("cod_pred"), "cod_pred", "left_semi")
        .select("cod_pred", "cod_peri")
    )
    credit_lines = lines.where(
        (F.col("cod_peri") == F.lit(period)) & (F.col("cod_conc") == F.lit(concept))
    )
    pairs = active.join(credit_lines, ["cod_pred", "cod_peri"], "inner")
    return pairs.select(
        "cod_pred",
        "nro_seq",
        "cod_conc",
        "descripcion",
        "total_concp",
        "vsf_conc",
        "vad_conc",
        wide(round_half_away(F.col("total_concp"), 0) - F.col("total_concp")).alias(
            "decimale_ajustar"
        ),
    )


LINE_TOTAL_KEY = ("cod_pred", "nro_seq", "cod_conc")


def invoice_rounding_gap(
    headers: DataFrame,
    lines: DataFrame,
    cohort: DataFrame,
    period: int,
    status: str = ACTIVE_STATUS,
    concept: int = CREDIT_LINE_CONCEPT,
) -> DataFrame:
    """:func:`rounding_gap_lines` with ``valor_total``, the line sum per property, sequence and concept.

    ``valor_total`` adds ``total_concp + vsf_conc + vad_conc`` over every
    result row with the same key; a row with a NULL term adds nothing. It is
    a grouped sum joined back rather than a window over the key, so a key
    holding a large share of the rows is summed map-side and its rows are
    spread by the join instead of landing in one task.
    """
    gaps = rounding_gap_lines(headers, lines, cohort, period, status, concept)
    line_sum = F.col("total_concp") + F.col("vsf_conc") + F.col("vad_conc")
    sums = gaps.groupBy(*LINE_TOTAL_KEY).agg(wide(F.sum(line_sum)).alias("valor_total"))
    g, t = gaps.alias("g"), sums.alias("t")
    same_key = [F.col(f"g.{k}").eqNullSafe(F.col(f"t.{k}")) for k in LINE_TOTAL_KEY]
    cond = same_key[0]
    for c in same_key[1:]:
        cond = cond & c
    return g.join(t, cond, "left").select(
        *[F.col(f"g.{c}") for c in ("cod_pred", "nro_seq", "cod_conc", "descripcion", "total_concp", "vsf_conc", "vad_conc")],
        F.col("t.valor_total"),
        F.col("g.decimale_ajustar"),
    )


def _is_adjust(pend: Column, applied: Column) -> Column:
    return (pend == F.lit(0)) & applied.isNotNull()


def _is_truncate(pend: Column) -> Column:
    return (pend != F.lit(0)) & (fraction(pend) != F.lit(0))


def adjustment_plan_detail(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    """The adjustment plan with the gap line's extra fields kept for later steps.

    Each pending credit is paired with every gap line of its property (or kept
    once with NULL gap fields). The first matching rule decides the action:
    adjust when nothing is pending and something was applied, truncate when
    the pending amount has a fraction, otherwise no action.
    """
    gap = gaps.select(
        "cod_pred",
        "nro_seq",
        "descripcion",
        "total_concp",
        F.col("vad_conc").alias("gap_vad_conc"),
        "decimale_ajustar",
    )
    pend = F.col("pend_x_aplicar")
    adjust = _is_adjust(pend, F.col("valor_apl"))
    trunc = _is_truncate(pend)
    zero = F.lit(0).cast(WIDE_MONEY)
    # The left join as an inner join (adaptive execution can split a property
    # with very many credits or lines on either side) plus the credits of
    # properties without any gap line, whose gap fields stay NULL.
    matched = pending.join(gap, "cod_pred", "inner")
    alone = pending.join(gap.select("cod_pred").distinct(), "cod_pred", "left_anti")
    pairs = matched.unionByName(alone, allowMissingColumns=True)
    return pairs.select(
        *PENDING_COLUMNS,
        "nro_seq",
        "descripcion",
        "total_concp",
        F.when(adjust, F.lit(ADJUST)).when(trunc, F.lit(TRUNCATE)).alias("accion_realizar"),
        wide(F.when(adjust, F.col("decimale_ajustar")).otherwise(zero)).alias("factura_det_ajuste"),
        wide(F.when(trunc, fraction(pend)).otherwise(zero)).alias("saldo_favor_cab_decimal"),
        wide(F.col("gap_vad_conc") + F.col("decimale_ajustar")).alias("nuevo_valod_ajuste"),
        "gap_vad_conc",
        "decimale_ajustar",
    )


def adjustment_plan(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    """The plan in its published columns."""
    return adjustment_plan_detail(pending, gaps).select(*PLAN_COLUMNS)


def plan_without_action(plan: DataFrame) -> DataFrame:
    """Plan rows with no action, in the five pending-credit columns."""
    return plan.where(F.col("accion_realizar").isNull()).select(*PENDING_COLUMNS)


def cohort_readiness(credits: DataFrame, applications: DataFrame, reason: str) -> DataFrame:
    """Per property with selected credits, their number by action; ``lista`` when none lacks an action."""
    pend = F.col("pend_x_aplicar")
    adjust = F.coalesce(_is_adjust(pend, F.col("valor_apl")), F.lit(False))
    truncate = F.coalesce(_is_truncate(pend), F.lit(False))
    return (
        pending_credit(credits, applications, None, reason)
        .groupBy("cod_pred")
        .agg(
            F.count(F.lit(1)).alias("creditos"),
            F.count_if(adjust).alias("a_ajustar"),
            F.count_if(truncate).alias("a_truncar"),
            F.count_if(~adjust & ~truncate).alias("sin_accion"),
        )
        .withColumn("lista", F.col("sin_accion") == 0)
    )


def require_actionable(plan: DataFrame, on_no_action: str = "error") -> DataFrame:
    """Stop the run on rows without action, or leave them out in ``"skip"`` mode.

    The check is one small job that returns a single boolean to the driver;
    it runs before anything is written.
    """
    if on_no_action == "skip":
        return plan.where(F.col("accion_realizar").isNotNull())
    if on_no_action != "error":
        raise ValueError(f"on_no_action must be 'error' or 'skip', not {on_no_action!r}")
    if not plan.where(F.col("accion_realizar").isNull()).isEmpty():
        raise NoActionRowsError("the adjustment plan has rows with no action; nothing was written")
    return plan


def credit_truncations(plan: DataFrame) -> DataFrame:
    """One change per truncated credit: the pending amount without its fraction."""
    return (
        plan.where(F.col("accion_realizar") == F.lit(TRUNCATE))
        .select(
            "cod_sfav",
            "cod_pred",
            truncate_toward_zero(F.col("pend_x_aplicar")).cast(MONEY).alias("valor_nuevo"),
        )
        .dropDuplicates(["cod_sfav", "cod_pred"])
    )


def truncate_credits_flagged(
    credits: DataFrame, plan: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """The credit table after truncation, with a flag on changed rows."""
    return keyed_update(
        credits,
        credit_truncations(plan),
        ["cod_sfav", "cod_pred"],
        {"valor": F.col("valor_nuevo")},
        broadcast=broadcast,
    )


def truncate_credits(credits: DataFrame, plan: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The credit table with truncated face values; every other row unchanged.

    ``broadcast`` is as in :func:`~tally.operators.updates.small_side`: the
    change set has at most one row per plan row.
    """
    return truncate_credits_flagged(credits, plan, broadcast).drop(MATCHED)


def pending_after_truncation(applications: DataFrame, plan: DataFrame) -> DataFrame:
    """Per truncated credit, the pending amount before and after the new face value.

    Truncation writes the truncated *pending* amount over the *face* value and
    leaves the applications in place, so the pending rule of
    :func:`pending_credit` deducts them again from the new value. This shows
    both amounts side by side: ``pend_despues`` sums
    ``round(valor_nuevo - coalesce(valor_apl, 0), 2)`` over the credit's
    applications (or one empty one), exactly as the next run would.
    """
    truncated = plan.where(F.col("accion_realizar") == F.lit(TRUNCATE))
    before = truncated.select("cod_sfav", "cod_pred", "valor", "valor_apl", "pend_x_aplicar").dropDuplicates(
        ["cod_sfav", "cod_pred"]
    )
    changes = credit_truncations(plan)
    key = ["cod_sfav", "cod_pred", "valor_nuevo"]
    per_pair = round_half_away(F.col("valor_nuevo") - F.coalesce(F.col("valor_apl"), F.lit(0)), 2)
    # Inner join and map-side sums first, so a credit with very many
    # applications can be split; then every truncated credit once.
    used = (
        changes.join(applications.select("cod_sfav", "valor_apl"), "cod_sfav", "inner")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(per_pair).alias("_pend"))
    )
    after = changes.join(used, key, "left").select(
        *key,
        F.coalesce(F.col("_n"), F.lit(0)).alias("n_aplicaciones"),
        wide(F.coalesce(F.col("_pend"), round_half_away(F.col("valor_nuevo"), 2))).alias("pend_despues"),
    )
    return before.join(after, ["cod_sfav", "cod_pred"], "inner").select(
        "cod_sfav",
        "cod_pred",
        "valor",
        "valor_nuevo",
        "n_aplicaciones",
        "valor_apl",
        F.col("pend_x_aplicar").alias("pend_antes"),
        "pend_despues",
    )


def adjusted_properties(plan: DataFrame) -> DataFrame:
    """Distinct properties with at least one adjust row."""
    return plan.where(F.col("accion_realizar") == F.lit(ADJUST)).select("cod_pred").distinct()


def active_invoice_state(
    headers: DataFrame,
    lines: DataFrame,
    plan: DataFrame,
    period: int,
    status: str = ACTIVE_STATUS,
    concept: int = ROUNDING_LINE_CONCEPT,
) -> DataFrame:
    """Per property to adjust: the chosen active invoice and its rounding line.

    The chosen invoice is the lowest active sequence of the period; its
    rounding-line amount is the lowest non-NULL amount among its lines of
    ``concept``. Values are those of the inputs, before any change.
    """
    props = adjusted_properties(plan)
    chosen = (
        active_headers(headers, period, status)
        .join(props, "cod_pred", "left_semi")
        .groupBy("cod_pred")
        .agg(
            F.min("nro_seq").alias("nro_seq"),
            F.min_by(F.col("total"), F.col("nro_seq")).alias("total"),
        )
    )
    rounding = (
        lines.where((F.col("cod_peri") == F.lit(period)) & (F.col("cod_conc") == F.lit(concept)))
        .join(props, "cod_pred", "left_semi")
        .groupBy("cod_pred", "nro_seq")
        .agg(F.min("total_concp").alias("ajuste_actual"), F.lit(True).alias("tiene_ajuste"))
    )
    return (
        props.join(chosen, "cod_pred", "left")
        .join(rounding, ["cod_pred", "nro_seq"], "left")
        .select(
            "cod_pred",
            "nro_seq",
            "total",
            "ajuste_actual",
            F.coalesce(F.col("tiene_ajuste"), F.lit(False)).alias("tiene_ajuste"),
        )
    )


FOLD_STEP_SCHEMA = T.StructType(
    [
        T.StructField("cod_pred", T.LongType()),
        T.StructField("cod_sfav", T.LongType()),
        T.StructField("linea_seq", T.LongType()),
        T.StructField("d", WIDE_MONEY),
        T.StructField("paso", T.IntegerType()),
        T.StructField("n_pasos", T.IntegerType()),
        T.StructField("a_prev", WIDE_MONEY),
        T.StructField("a", WIDE_MONEY),
        T.StructField("t_prev", WIDE_MONEY),
        T.StructField("t", WIDE_MONEY),
    ]
)

_STEP_ORDER = ("cod_sfav", "linea_seq", "d")


def fold_steps(plan: DataFrame, state: DataFrame) -> DataFrame:
    """Every adjust row of a property applied in turn, with values before and after.

    For a property with deltas ``d[1..n]`` (ordered by credit, line sequence
    and delta, NULL first), starting from ``a0`` = the rounding-line amount and
    ``t0`` = the invoice total::

        a[i] = round(coalesce(a[i-1], 2) + d[i], 2)
        t[i] = round(t[i-1] + d[i], 2)

    with NULL propagating. Once a value ``v`` sits on whole cents, adding ``d``
    and rounding equals adding ``r = round(d, 2)``, except on an exact
    half-cent tie, where the sign of ``v + d`` decides the direction. So with
    ``S[i]`` the running sum of ``r`` and ``s`` the first row after the last
    NULL delta (the segment start)::

        t[i] = round(t0 + d[1], 2) + S[i] - r[1]        (NULL once any d is NULL)
        a[i] = round(base + d[s], 2) + S[i] - S[s]      (base = coalesce(a0, 2) before
                                                         the first NULL, else 2)

    ``S`` and the positions come from :func:`running_totals`, which spreads a
    property with very many rows over several tasks; segment starts and
    per-property values are grouped aggregates joined back. Three versions of
    ``S`` are kept, rounding ties away from zero, toward +inf and toward -inf.
    Per property (and separately for ``t`` and ``a``) the first version whose
    assumed tie directions agree with the signs of its own running values is
    exact, by induction over the steps; a running total that stays positive,
    for instance, is exact under the toward-+inf version. Only properties
    where no version is consistent (ties on both sides of a sign change) are
    re-run step by step, in blocks whose starting values are worked out first
    (see :mod:`tally.operators.rounding_chain`).
    """
    rows = plan.where(F.col("accion_realizar") == F.lit(ADJUST)).select(
        "cod_pred",
        "cod_sfav",
        F.col("nro_seq").alias("linea_seq"),
        F.col("nuevo_valod_ajuste").alias("d"),
    )
    steps = rows.join(state.select("cod_pred", "total", "ajuste_actual"), "cod_pred", "left")

    order = [F.asc_nulls_first(c) for c in _STEP_ORDER]
    d = F.col("d")
    is_null = d.isNull().cast("int")
    # Three ways to round a delta to cents, which differ only on an exact
    # half-cent tie: away from zero (the sign of the delta decides), toward
    # +inf (right while the running value stays positive) and toward -inf
    # (right while it stays negative).
    half = F.lit(Decimal("0.5"))
    rounders = {
        "A": lambda x: wide(round_half_away(x, 2)),
        "P": lambda x: wide(F.floor(x * 100 + half) / 100),
        "N": lambda x: wide(F.ceil(x * 100 - half) / 100),
    }
    sums = {f"_S{k}": f(d) for k, f in rounders.items()}
    pre = running_totals(steps, "cod_pred", order, {**sums, "_NI": is_null})
    pre = pre.withColumns({"paso": F.col(POSITION).cast("int"), "_seg": F.col("_NI") - is_null})

    segments = pre.groupBy("cod_pred", "_seg").agg(
        F.min("paso").alias("_s_pos"),
        F.min_by("d", "paso").alias("_s_d"),
        *[F.min_by(f"_S{k}", "paso").alias(f"_s_S{k}") for k in rounders],
    )
    props = pre.groupBy("cod_pred").agg(
        F.count(F.lit(1)).cast("int").alias("n_pasos"),
        F.min_by("d", "paso").alias("_d1"),
    )
    j = pre.join(segments, ["cod_pred", "_seg"], "left").join(props, "cod_pred", "left")

    # Every branch is cast to the working type so that no CASE narrows the scale.
    paso, seg = F.col("paso"), F.col("_seg")
    null_money = F.lit(None).cast(WIDE_MONEY)
    t_head = wide(round_half_away(F.col("total") + F.col("_d1"), 2))
    base = F.when(seg == 0, F.coalesce(F.col("ajuste_actual"), F.lit(MISSING_ROUNDING_DEFAULT))).otherwise(
        F.lit(MISSING_ROUNDING_DEFAULT)
    )
    a_head = wide(round_half_away(base + F.col("_s_d"), 2))
    seg_first = paso == F.col("_s_pos")
    tie = is_half_cent_tie(d)

    series = {}
    for k, rnd in rounders.items():
        S, s_S = wide(F.col(f"_S{k}")), wide(F.col(f"_s_S{k}"))
        r_here = F.coalesce(rnd(d), F.lit(0).cast(WIDE_MONEY))
        r1 = rnd(F.col("_d1"))
        series[f"t_{k}"] = F.when((F.col("_NI") >= 1) | F.col("total").isNull(), null_money).otherwise(
            wide(t_head + S - r1)
        )
        series[f"t_prev_{k}"] = (
            F.when(paso == 1, wide(F.col("total")))
            .when((seg >= 1) | F.col("total").isNull(), null_money)
            .otherwise(wide(t_head + S - r_here - r1))
        )
        series[f"a_{k}"] = F.when(d.isNull(), null_money).otherwise(wide(a_head + S - s_S))
        series[f"a_prev_{k}"] = (
            F.when(paso == 1, wide(F.col("ajuste_actual")))
            .when(seg_first, null_money)
            .otherwise(wide(a_head + S - r_here - s_S))
        )
    cand = j.select(
        "cod_pred", "cod_sfav", "linea_seq", "d", "paso", "n_pasos", "total", "ajuste_actual",
        seg_first.alias("_seg_first"), *[c.alias(n) for n, c in series.items()],
    )

    # A series is exact for a property when, at every tie after the first
    # step (of the total, or of a rounding-line segment), the running value
    # it assumed has the sign its rounding relies on.
    def wrong(k: str, prev: Column) -> Column:
        positive = prev + d > 0
        rule = {"A": positive != (d > 0), "P": ~positive, "N": positive}[k]
        return F.coalesce(tie & prev.isNotNull() & rule, F.lit(False)).cast("int")

    flags = cand.groupBy("cod_pred").agg(
        *[F.max(F.when(paso > 1, wrong(k, F.col(f"t_prev_{k}"))).otherwise(0)).alias(f"_wt{k}") for k in rounders],
        *[F.max(F.when(~F.col("_seg_first"), wrong(k, F.col(f"a_prev_{k}"))).otherwise(0)).alias(f"_wa{k}")
          for k in rounders],
    )
    cand = cand.join(flags, "cod_pred", "left")

    def pick(prefix: str, flag: str) -> Column:
        out = None
        for k in rounders:
            ok = F.col(f"_{flag}{k}") == 0
            out = F.when(ok, F.col(f"{prefix}_{k}")) if out is None else out.when(ok, F.col(f"{prefix}_{k}"))
        return out

    exact_t = (F.col("_wtA") == 0) | (F.col("_wtP") == 0) | (F.col("_wtN") == 0)
    exact_a = (F.col("_waA") == 0) | (F.col("_waP") == 0) | (F.col("_waN") == 0)
    steps = cand.select(
        "cod_pred", "cod_sfav", "linea_seq", "d", "paso", "n_pasos", "total", "ajuste_actual",
        wide(pick("a_prev", "wa")).alias("a_prev"),
        wide(pick("a", "wa")).alias("a"),
        wide(pick("t_prev", "wt")).alias("t_prev"),
        wide(pick("t", "wt")).alias("t"),
        F.when(~(exact_t & exact_a), F.lit(True)).alias("_redo"),
    )

    # Both branches below read the stored steps, so they are worked out once.
    steps = cut_lineage(steps)
    cols = FOLD_STEP_SCHEMA.names
    exact = steps.where(F.col("_redo").isNull()).select(*cols)
    redo = steps.where(F.col("_redo")).select(
        "cod_pred", "cod_sfav", "linea_seq", "d", "total", "ajuste_actual", "paso", "n_pasos"
    )
    return exact.unionByName(run_in_blocks(redo, FOLD_STEP_SCHEMA))


def fold_adjustments(steps: DataFrame, state: DataFrame) -> DataFrame:
    """Per adjusted property, the values its invoice receives after the last step.

    ``total_concp_3`` is written only where the invoice has a rounding line;
    nothing is written when the property has no active invoice, so all three
    values are NULL then.
    """
    last = steps.where(F.col("paso") == F.col("n_pasos"))
    has_invoice = F.col("nro_seq").isNotNull()
    return state.join(last, "cod_pred", "left").select(
        "cod_pred",
        "nro_seq",
        F.coalesce(F.col("n_pasos"), F.lit(0)).cast("int").alias("n_pasos"),
        wide(F.when(has_invoice & F.col("tiene_ajuste"), F.col("a"))).alias("total_concp_3"),
        wide(F.when(has_invoice, round_half_away(F.col("d"), 2))).alias("vad_conc_77"),
        wide(F.when(has_invoice, F.col("t"))).alias("total"),
        "tiene_ajuste",
    )


def _fold_changes(folded: DataFrame, period: int) -> DataFrame:
    return folded.where(F.col("nro_seq").isNotNull()).select(
        "cod_pred",
        F.lit(period).cast("int").alias("cod_peri"),
        "nro_seq",
        F.col("total_concp_3").alias("_new_3"),
        F.col("vad_conc_77").alias("_new_77"),
        F.col("total").alias("_new_total"),
        F.col("tiene_ajuste").alias("_has_3"),
    )


def adjust_invoice_lines_flagged(
    lines: DataFrame, folded: DataFrame, period: int, broadcast: bool | None = None
) -> DataFrame:
    """Invoice lines after the adjustment, with old values and which cell changed.

    Lines of the chosen invoice get the new rounding-line amount on concept 3
    (only where it exists) and the rounded delta as the credit line's
    adjustment component on concept 77. Repeated lines all change. The change
    set (one row per adjusted property) is broadcast when proven small.
    """
    key = ["cod_pred", "cod_peri", "nro_seq"]
    changes = small_side(_fold_changes(folded, period).withColumn(MATCHED, F.lit(True)), broadcast)
    joined = lines.join(changes, key, "left")
    hit = F.coalesce(F.col(MATCHED), F.lit(False))
    on3 = hit & (F.col("cod_conc") == F.lit(ROUNDING_LINE_CONCEPT)) & F.col("_has_3")
    on77 = hit & (F.col("cod_conc") == F.lit(CREDIT_LINE_CONCEPT))
    return joined.select(
        "cod_pred",
        "cod_peri",
        "nro_seq",
        "cod_conc",
        "descripcion",
        F.when(on3, F.col("_new_3").cast(MONEY)).otherwise(F.col("total_concp")).alias("total_concp"),
        "vsf_conc",
        F.when(on77, F.col("_new_77").cast(MONEY)).otherwise(F.col("vad_conc")).alias("vad_conc"),
        F.col("total_concp").alias("_old_total_concp"),
        F.col("vad_conc").alias("_old_vad_conc"),
        F.coalesce(on3, F.lit(False)).alias("_set_3"),
        F.coalesce(on77, F.lit(False)).alias("_set_77"),
    )


def adjust_invoice_lines(
    lines: DataFrame, folded: DataFrame, period: int, broadcast: bool | None = None
) -> DataFrame:
    """The invoice line table after the adjustment; no line is inserted."""
    return adjust_invoice_lines_flagged(lines, folded, period, broadcast).select(*lines.columns)


def adjust_invoice_headers_flagged(
    headers: DataFrame, folded: DataFrame, period: int, broadcast: bool | None = None
) -> DataFrame:
    """Invoice headers with the new totals of the chosen invoices, flagged."""
    changes = _fold_changes(folded, period).select("cod_pred", "cod_peri", "nro_seq", "_new_total")
    out = keyed_update(
        headers.withColumn("_old_total", F.col("total")),
        changes,
        ["cod_pred", "cod_peri", "nro_seq"],
        {"total": F.col("_new_total")},
        broadcast=broadcast,
    )
    return out


def adjust_invoice_headers(
    headers: DataFrame, folded: DataFrame, period: int, broadcast: bool | None = None
) -> DataFrame:
    """The header table after the adjustment; a second active header keeps its total."""
    return adjust_invoice_headers_flagged(headers, folded, period, broadcast).select(*headers.columns)


def invoice_control_totals(
    adjusted_lines: DataFrame,
    plan: DataFrame,
    period: int,
    exclude_concepts: tuple[int, ...] = (ROUNDING_LINE_CONCEPT,),
) -> DataFrame:
    """Per adjusted property, ``round(sum(total_concp + coalesce(vad_conc, 0)), 2)``.

    Sums every line of the period (active invoice or not) except the excluded
    concepts, after the updates. A property without such lines gets NULL.
    """
    props = adjusted_properties(plan)
    sums = (
        adjusted_lines.where(
            (F.col("cod_peri") == F.lit(period)) & ~F.col("cod_conc").isin(*exclude_concepts)
        )
        .join(props, "cod_pred", "left_semi")
        .groupBy("cod_pred")
        .agg(
            F.sum(F.col("total_concp") + F.coalesce(F.col("vad_conc"), F.lit(0))).alias("_s")
        )
    )
    return props.join(sums, "cod_pred", "left").select(
        "cod_pred", wide(round_half_away(F.col("_s"), 2)).alias("control_total")
    )


AUDIT_COLUMNS = (
    "cod_pred",
    "cod_sfav",
    "accion_realizar",
    "paso",
    "sfv_antes",
    "sfv_despues",
    "ajuste_antes",
    "ajuste_despues",
    "total_antes",
    "total_despues",
)


def adjustment_audit(plan: DataFrame, steps: DataFrame, state: DataFrame) -> DataFrame:
    """One row per acted-on plan row with its values before and after.

    Truncations report the pending amount and its truncated value; adjustments
    report their step, the rounding-line amount (NULL without a rounding line)
    and the invoice total before and after the step.
    """
    null_money = F.lit(None).cast(WIDE_MONEY)
    truncs = plan.where(F.col("accion_realizar") == F.lit(TRUNCATE)).select(
        "cod_pred",
        "cod_sfav",
        "accion_realizar",
        F.lit(None).cast("int").alias("paso"),
        wide(F.col("pend_x_aplicar")).alias("sfv_antes"),
        wide(truncate_toward_zero(F.col("pend_x_aplicar"))).alias("sfv_despues"),
        null_money.alias("ajuste_antes"),
        null_money.alias("ajuste_despues"),
        null_money.alias("total_antes"),
        null_money.alias("total_despues"),
    )
    has_line = F.col("tiene_ajuste")
    adjusts = steps.join(state.select("cod_pred", "tiene_ajuste"), "cod_pred", "left").select(
        "cod_pred",
        "cod_sfav",
        F.lit(ADJUST).alias("accion_realizar"),
        "paso",
        null_money.alias("sfv_antes"),
        null_money.alias("sfv_despues"),
        wide(F.when(has_line, F.col("a_prev"))).alias("ajuste_antes"),
        wide(F.when(has_line, F.col("a"))).alias("ajuste_despues"),
        wide(F.col("t_prev")).alias("total_antes"),
        wide(F.col("t")).alias("total_despues"),
    )
    return truncs.unionByName(adjusts)


CELL_COLUMNS = (
    "tabla",
    "columna",
    "cod_sfav",
    "cod_pred",
    "cod_peri",
    "nro_seq",
    "cod_conc",
    "valor_anterior",
    "valor_nuevo",
)


def _cells(df: DataFrame, table: str, column: str, old: Column, new: Column, **keys: Column) -> DataFrame:
    key_cols = []
    for name, dtype in (
        ("cod_sfav", "bigint"),
        ("cod_pred", "bigint"),
        ("cod_peri", "int"),
        ("nro_seq", "bigint"),
        ("cod_conc", "int"),
    ):
        key_cols.append(keys.get(name, F.lit(None)).cast(dtype).alias(name))
    return df.select(
        F.lit(table).alias("tabla"),
        F.lit(column).alias("columna"),
        *key_cols,
        wide(old).alias("valor_anterior"),
        wide(new.cast(MONEY)).alias("valor_nuevo"),
    )


def billing_cells(
    credits: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    plan: DataFrame,
    folded: DataFrame,
    period: int,
    broadcast: bool | None = None,
) -> DataFrame:
    """One row per table cell a run writes, with the value before and after.

    Built from the small change sets joined to the rows they touch (the period's
    concept 3 and 77 lines, the period's headers), not from a second pass over
    the rewritten tables. Writes that leave a value equal are listed too, and a
    repeated line gives a repeated row. Change sets are broadcast when proven
    small, as in :func:`~tally.operators.updates.small_side`.
    """
    truncs = small_side(credit_truncations(plan), broadcast).join(
        credits.select("cod_sfav", "cod_pred", "valor"), ["cod_sfav", "cod_pred"], "inner"
    )
    credit_cells = _cells(
        truncs,
        "saldo_favor_cab",
        "valor",
        F.col("valor"),
        F.col("valor_nuevo"),
        cod_sfav=F.col("cod_sfav"),
        cod_pred=F.col("cod_pred"),
    )
    changes = small_side(_fold_changes(folded, period), broadcast)
    key = ["cod_pred", "cod_peri", "nro_seq"]
    touched = lines.where(
        (F.col("cod_peri") == F.lit(period))
        & F.col("cod_conc").isin(ROUNDING_LINE_CONCEPT, CREDIT_LINE_CONCEPT)
    ).join(changes, key, "inner")
    line_keys = dict(
        cod_pred=F.col("cod_pred"),
        cod_peri=F.col("cod_peri"),
        nro_seq=F.col("nro_seq"),
        cod_conc=F.col("cod_conc"),
    )
    rounding_cells = _cells(
        touched.where((F.col("cod_conc") == F.lit(ROUNDING_LINE_CONCEPT)) & F.col("_has_3")),
        "factura_det",
        "total_concp",
        F.col("total_concp"),
        F.col("_new_3"),
        **line_keys,
    )
    credit_line_cells = _cells(
        touched.where(F.col("cod_conc") == F.lit(CREDIT_LINE_CONCEPT)),
        "factura_det",
        "vad_conc",
        F.col("vad_conc"),
        F.col("_new_77"),
        **line_keys,
    )
    header_cells = _cells(
        headers.where(F.col("cod_peri") == F.lit(period)).join(
            changes.select(*key, "_new_total"), key, "inner"
        ),
        "factura_cab",
        "total",
        F.col("total"),
        F.col("_new_total"),
        cod_pred=F.col("cod_pred"),
        cod_peri=F.col("cod_peri"),
        nro_seq=F.col("nro_seq"),
    )
    return (
        credit_cells.unionByName(rounding_cells)
        .unionByName(credit_line_cells)
        .unionByName(header_cells)
    )


def invoice_balance(headers: DataFrame, lines: DataFrame, invoices: DataFrame, small: bool | None = None) -> DataFrame:
    """Total, sum of all line amounts (NULL as 0) and their difference for each of ``invoices``.

    ``invoices`` holds distinct ``cod_pred``, ``cod_peri`` and ``nro_seq``. An invoice without lines sums to 0.
    """
    key = ["cod_pred", "cod_peri", "nro_seq"]
    wanted = small_side(invoices, small)
    amount = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("vsf_conc", "vad_conc")), F.coalesce("total_concp", F.lit(0)))
    sums = lines.join(wanted, key, "left_semi").groupBy(*key).agg(F.sum(amount).alias("_sum"))
    totals = headers.join(wanted, key, "left_semi").groupBy(*key).agg(F.min("total").alias("_total"))
    total, summed = wide(F.col("_total")), wide(F.coalesce(F.col("_sum"), F.lit(0)))
    return totals.join(sums, key, "left").select(
        "cod_pred", "nro_seq", total.alias("total"), summed.alias("suma"), wide(total - summed).alias("descuadre")
    )


def order_sensitivity(plan: DataFrame, state: DataFrame, folded: DataFrame) -> DataFrame:
    """How much of each adjusted property's result depends on the order of its adjust rows.

    The original job walked its rows sorted only by action, so among one
    property's adjust rows any order could come first. Per property this reports the credit-line
    value written under this library's fixed order next to every value the last row could
    have left (``round(d, 2)`` of each adjust row, NULL counted as a value).

    ``orden_importa`` is false only when every order writes the same values:

    * the credit line keeps the last row's value, so the rows must agree on it;
    * the total and the rounding line start from a value ``v`` that may hold fractions of a cent. The
      first row turns it into ``round(v + d, 2)``, every later one adds ``d`` rounded to cents. So
      the difference of the two must be the same for every row;
    * a half-cent tie rounds up while the running value is positive and down while it is
      negative. No order can change the sign when ``v`` plus all negative rows stays positive, or ``v``
      plus all positive rows stays negative. Otherwise a tie counts as a dependence, even if
      its effects should cancel out;
    * a NULL row restarts the rounding line and clears the total for good.

    Properties without an active invoice get no value written, so order never matters there. Two
    grouped aggregates with map-side partial results, joined to one row per property.
    """
    d = F.col("nuevo_valod_ajuste")
    r = round_half_away(d, 2)
    start_total = F.col("_v_total")
    start_line = F.coalesce(F.col("_v_line"), F.lit(MISSING_ROUNDING_DEFAULT).cast(WIDE_MONEY))
    cent = F.lit(Decimal("0.01"))
    starts = state.select("cod_pred", F.col("total").alias("_v_total"), F.col("ajuste_actual").alias("_v_line"))

    half = F.lit(Decimal("0.5"))
    to_cents = {"up": wide(F.floor(d * 100 + half) / 100), "down": wide(F.ceil(d * 100 - half) / 100)}

    def shifts(start: Column, name: str) -> list[Column]:
        """Whether the first row's rounding differs between rows, for either direction of ties."""
        first = {k: round_half_away(start + d, 2) - later for k, later in to_cents.items()}
        return [(F.min(c) != F.max(c)).alias(f"_{name}_{k}") for k, c in first.items()]

    per_prop = (
        plan.where(F.col("accion_realizar") == F.lit(ADJUST))
        .join(starts, "cod_pred")
        .groupBy("cod_pred")
        .agg(
            F.countDistinct(r).alias("_distinct"),
            F.count(F.lit(1)).alias("_rows"),
            F.max(d.isNull().cast("int")).alias("_has_null"),
            F.min(r).alias("vad_conc_77_min"),
            F.max(r).alias("vad_conc_77_max"),
            F.max(F.coalesce(is_half_cent_tie(d), F.lit(False))).alias("_tie"),
            # Every row is widened by a cent, more than its rounding can move it.
            F.sum(F.least(d - cent, F.lit(0))).alias("_down"),
            F.sum(F.greatest(d + cent, F.lit(0))).alias("_up"),
            F.first(start_total).alias("_start_total"),
            F.first(start_line).alias("_start_line"),
            *shifts(start_total, "total"),
            *shifts(start_line, "line"),
        )
    )
    has_null = F.col("_has_null") == 1
    candidates = F.col("_distinct") + has_null.cast("bigint")

    def moves(name: str) -> Column:
        start = F.col(f"_start_{name}")
        matters = (
            F.when(start + F.col("_down") > cent, F.col(f"_{name}_up"))
            .when(start + F.col("_up") < -cent, F.col(f"_{name}_down"))
            .otherwise(F.col("_tie") | F.col(f"_{name}_up"))
        )
        return F.coalesce(matters & start.isNotNull(), F.lit(False))

    line_written = F.coalesce(F.col("tiene_ajuste"), F.lit(False))
    matters = (candidates > 1) | (~has_null & (moves("total") | (line_written & moves("line"))))
    return folded.join(per_prop, "cod_pred", "left").select(
        "cod_pred",
        "nro_seq",
        "n_pasos",
        "vad_conc_77",
        candidates.cast("bigint").alias("candidatos_77"),
        wide(F.col("vad_conc_77_min")).alias("vad_conc_77_min"),
        wide(F.col("vad_conc_77_max")).alias("vad_conc_77_max"),
        has_null.alias("puede_ser_nulo"),
        (F.col("nro_seq").isNotNull() & (F.col("_rows") > 1) & matters).alias("orden_importa"),
    )
