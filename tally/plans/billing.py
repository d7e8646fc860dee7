"""Billing jobs over a data folder: each function reads the tables and returns one result.

Every function takes ``(spark, root)`` where ``root`` holds the five billing
tables as ``<name>.parquet``. Parameters of the standard run - the cohort
table, the compensation reason and the billing period - are module constants
that the job functions accept as arguments.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators import billing as ops
from tally.operators import billing_checks as checks
from tally.operators.published_values import reversible_cells, value_history, without_run
from tally.operators.settlement import settle
from tally.operators.updates import fits_broadcast, small_side
from tally.sources.tables import BillingTables, read_table
from tally.sources.workdir import new_work_dir

# Reason text that marks a compensation credit, and the period the run adjusts.
COMPENSATION_REASON = "Solicitud #480117 Carga valores compensación"
BILLING_PERIOD = 202510
# Periods that a run over several periods takes, in this order.
BILLING_PERIODS = (202510, 202511, 202512)


@dataclass(frozen=True)
class BillingPlan:
    """The lazily built stages every billing result starts from."""

    tables: BillingTables
    pending: DataFrame
    gaps: DataFrame
    detail: DataFrame
    period: int

    @property
    def plan(self) -> DataFrame:
        return self.detail.select(*ops.PLAN_COLUMNS)

    def state(self) -> DataFrame:
        return ops.active_invoice_state(self.tables.headers, self.tables.lines, self.detail, self.period)


def build_plan(
    tables: BillingTables,
    reason: str = COMPENSATION_REASON,
    period: int = BILLING_PERIOD,
) -> BillingPlan:
    """Pending credits, rounding gaps and the adjustment plan for a cohort and period."""
    pending = ops.pending_credit(tables.credits, tables.applications, tables.cohort, reason)
    gaps = ops.rounding_gap_lines(tables.headers, tables.lines, tables.cohort, period)
    detail = ops.adjustment_plan_detail(pending, gaps)
    return BillingPlan(tables, pending, gaps, detail, period)


def _plan(spark: SparkSession, root: str, reason: str, period: int) -> BillingPlan:
    return build_plan(BillingTables.load(spark, root), reason, period)


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _stored_plan(
    spark: SparkSession, root: str, job: str, reason: str, period: int
) -> tuple[BillingPlan, str, bool]:
    """The plan written once under a fresh work folder and read back.

    Later stages (the fold, the keyed updates) branch from the plan several
    times; reading the stored copy computes it once. Returns the plan, the
    folder and whether the change sets may be broadcast: each has at most one
    row per plan row, so one count of the stored plan proves it.
    """
    p = _plan(spark, root, reason, period)
    out = new_work_dir(spark, job)
    detail = _write_read(spark, p.detail, f"{out}/_plan")
    return BillingPlan(p.tables, p.pending, p.gaps, detail, p.period), out, fits_broadcast(detail)


# ---------------------------------------------------------------- plan stages


def pending_credit(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Applied and pending amount per selected compensation credit."""
    return _plan(spark, root, reason, period).pending


def credit_settlement(spark: SparkSession, root: str, reason: str = COMPENSATION_REASON) -> DataFrame:
    """What each pending credit pays of each open invoice of its property, oldest invoice first."""
    t = BillingTables.load(spark, root)
    return settle(ops.pending_credit(t.credits, t.applications, t.cohort, reason), t.headers)


def invoice_rounding_gap(spark: SparkSession, root: str, period: int = BILLING_PERIOD) -> DataFrame:
    """Credit lines of cohort properties with an active period invoice, with their gap and line total."""
    t = BillingTables.load(spark, root)
    return ops.invoice_rounding_gap(t.headers, t.lines, t.cohort, period)


def adjustment_plan(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Each pending credit paired with its property's credit lines and its action."""
    return _plan(spark, root, reason, period).plan


def plan_without_action(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Plan rows with no action; a strict run refuses to write when any exist."""
    return ops.plan_without_action(_plan(spark, root, reason, period).detail)


def billing_run_summary(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Counts and sums of the plan per action, for sign-off."""
    return checks.billing_run_summary(_plan(spark, root, reason, period).plan)


def adjustment_anomaly_flags(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Plan rows touched by the known quirks of the billing rules."""
    p, _, _ = _stored_plan(spark, root, "adjustment_anomaly_flags", reason, period)
    return checks.adjustment_anomaly_flags(
        p.detail, p.tables.applications, p.tables.headers, p.state(), p.period
    )


# ---------------------------------------------------------- credit truncation


def truncated_credits(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """The credit table with truncated face values, written as a new table and read back."""
    p, out, small = _stored_plan(spark, root, "truncated_credits", reason, period)
    return _write_read(spark, ops.truncate_credits(p.tables.credits, p.detail, small), f"{out}/saldo_favor_cab")


def truncated_credit_readback(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """The stored value of every credit the truncation changed, read from the written table."""
    p, out, small = _stored_plan(spark, root, "truncated_credits", reason, period)
    written = _write_read(spark, ops.truncate_credits(p.tables.credits, p.detail, small), f"{out}/saldo_favor_cab")
    changed = small_side(ops.credit_truncations(p.detail).select("cod_sfav", "cod_pred"), small)
    return written.join(changed, ["cod_sfav", "cod_pred"], "left_semi").select(
        "cod_sfav", "cod_pred", "valor"
    )


def credit_balance_after_truncation(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Per truncated credit, the pending amount before the run and the one it leaves."""
    p = _plan(spark, root, reason, period)
    return ops.pending_after_truncation(p.tables.applications, p.detail)


# --------------------------------------------------------- invoice adjustment


def active_invoice_state(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Per property to adjust: the chosen active invoice and its rounding line."""
    return _plan(spark, root, reason, period).state()


def fold_adjustments(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Per property, the values its invoice receives after applying every adjustment in turn."""
    p, _, _ = _stored_plan(spark, root, "fold_adjustments", reason, period)
    state = p.state()
    return ops.fold_adjustments(ops.fold_steps(p.detail, state), state).drop("tiene_ajuste")


def _folded(p: BillingPlan) -> DataFrame:
    state = p.state()
    return ops.fold_adjustments(ops.fold_steps(p.detail, state), state)


def adjustment_reference_order(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Per adjusted property, which written values depend on the unfixed row order of the original job."""
    p, _, _ = _stored_plan(spark, root, "adjustment_reference_order", reason, period)
    return ops.order_sensitivity(p.detail, p.state(), _folded(p))


def adjusted_invoice_lines(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """The invoice line table after the adjustment, written as a new table and read back."""
    p, out, small = _stored_plan(spark, root, "adjusted_invoice_lines", reason, period)
    lines = ops.adjust_invoice_lines(p.tables.lines, _folded(p), p.period, small)
    return _write_read(spark, lines, f"{out}/factura_det")


def adjusted_invoice_headers(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """The invoice header table after the adjustment, written as a new table and read back."""
    p, out, small = _stored_plan(spark, root, "adjusted_invoice_headers", reason, period)
    headers = ops.adjust_invoice_headers(p.tables.headers, _folded(p), p.period, small)
    return _write_read(spark, headers, f"{out}/factura_cab")


def invoice_control_totals(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Per adjusted property, the control total of its period lines after the updates."""
    p, _, small = _stored_plan(spark, root, "invoice_control_totals", reason, period)
    lines = ops.adjust_invoice_lines(p.tables.lines, _folded(p), p.period, small)
    return ops.invoice_control_totals(lines, p.detail, p.period)


def adjustment_audit(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Audit trail: one row per acted-on plan row with values before and after, written."""
    p, out, _ = _stored_plan(spark, root, "adjustment_audit", reason, period)
    state = p.state()
    steps = ops.fold_steps(p.detail, state)
    return _write_read(spark, ops.adjustment_audit(p.detail, steps, state), f"{out}/auditoria")


def adjusted_invoice_balance(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """Per adjusted invoice, its total against the sum of its lines before and after the adjustment."""
    p, out, small = _stored_plan(spark, root, "adjusted_invoice_balance", reason, period)
    folded = _write_read(spark, _folded(p), f"{out}/_folded")
    lines = ops.adjust_invoice_lines(p.tables.lines, folded, period, small)
    headers = ops.adjust_invoice_headers(p.tables.headers, folded, period, small)
    invoices = folded.where("nro_seq IS NOT NULL").select("cod_pred", F.lit(period).alias("cod_peri"), "nro_seq")
    before = ops.invoice_balance(p.tables.headers, p.tables.lines, invoices, small)
    after = ops.invoice_balance(headers, lines, invoices, small)
    figures = ("total", "suma", "descuadre")
    return before.withColumnsRenamed({c: f"{c}_antes" for c in figures}).join(
        after.withColumnsRenamed({c: f"{c}_despues" for c in figures}), ["cod_pred", "nro_seq"]
    )


# -------------------------------------------------------------- input checks


def billing_ready_cohort(spark: SparkSession, root: str, reason: str = COMPENSATION_REASON) -> DataFrame:
    """Per property with compensation credits, how many get which action and whether a run can take it whole.

    The properties without any credit lacking an action are also written as a cohort table.
    """
    out = new_work_dir(spark, "billing_ready_cohort")
    credits, applications = read_table(spark, root, "saldo_favor_cab"), read_table(spark, root, "saldo_favor_det")
    ready = _write_read(spark, ops.cohort_readiness(credits, applications, reason), f"{out}/propiedades")
    ready.where("lista").select("cod_pred").write.parquet(f"{out}/predios_cohorte")
    return ready


def cohort_check(spark: SparkSession, root: str) -> DataFrame:
    """Cohort ids listed twice, or unknown to both credits and invoices."""
    t = BillingTables.load(spark, root)
    return checks.cohort_check(t.cohort, t.credits, t.headers)


def orphan_credit_applications(spark: SparkSession, root: str) -> DataFrame:
    """Credit applications whose credit id has no header."""
    t = BillingTables.load(spark, root)
    return checks.orphan_credit_applications(t.applications, t.credits)


def reason_text_variants(spark: SparkSession, root: str, reason: str = COMPENSATION_REASON) -> DataFrame:
    """Credits whose reason only looks like the compensation reason."""
    return checks.reason_text_variants(BillingTables.load(spark, root).credits, reason)


def multiple_active_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Property periods with more than one active header."""
    return checks.multiple_active_invoices(BillingTables.load(spark, root).headers)


def repeated_invoice_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Invoices carrying one concept on several lines."""
    return checks.repeated_invoice_concepts(BillingTables.load(spark, root).lines)


def billing_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Key, orphan and period problems of the billing tables."""
    t = BillingTables.load(spark, root)
    return checks.billing_input_validation(t.credits, t.applications, t.headers, t.lines)


# ------------------------------------------------------------------ full run

CELL_SCHEMA = T.StructType(
    [
        T.StructField("tabla", T.StringType()),
        T.StructField("columna", T.StringType()),
        T.StructField("cod_sfav", T.LongType()),
        T.StructField("cod_pred", T.LongType()),
        T.StructField("cod_peri", T.IntegerType()),
        T.StructField("nro_seq", T.LongType()),
        T.StructField("cod_conc", T.IntegerType()),
        T.StructField("valor_anterior", T.DecimalType(38, 6)),
        T.StructField("valor_nuevo", T.DecimalType(38, 6)),
    ]
)

PUBLISHED_TABLES = ("saldo_favor_cab", "factura_det", "factura_cab")


def _manifest(out_root: str) -> str:
    return f"{out_root}/_published"


def _publish(spark: SparkSession, out_root: str, attempt: str) -> None:
    """Make a complete attempt the published one by appending its manifest row."""
    row = (attempt.rsplit("/", 1)[-1], attempt, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], "intento string, ruta string, publicado timestamp").coalesce(1).write.mode("append").parquet(
        _manifest(out_root)
    )


def published_attempt(spark: SparkSession, out_root: str) -> str | None:
    """Folder of the last published attempt under ``out_root``, or None.

    Publication is one appended manifest row written after every table of an
    attempt is complete, so a reader never sees part of a run.
    """
    try:
        manifest = spark.read.parquet(_manifest(out_root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = manifest.orderBy(F.col("publicado").desc(), F.col("intento").desc()).limit(1).collect()
    return last[0]["ruta"] if last else None


def run_billing_adjustment(
    spark: SparkSession,
    tables: BillingTables,
    out_root: str,
    reason: str = COMPENSATION_REASON,
    period: int = BILLING_PERIOD,
    on_no_action: str = "error",
) -> str:
    """Run the whole billing job and publish its three tables together.

    1. Build the plan and stop before any write if a row has no action (or
       leave such rows out in ``"skip"`` mode).
    2. Write the plan under a fresh attempt folder and continue from the
       stored copy, so later stages and lost executors never replay it.
    3. Fold the adjustments, write the updated credit, line and header
       tables, the audit trail and the cell change log.
    4. Publish by appending one manifest row. Attempts that stop earlier are
       never published, so a rerun simply starts a new attempt; inputs are
       never modified, so a rerun computes the same result.

    Returns the folder of the published attempt.
    """
    bp = build_plan(tables, reason, period)
    ops.require_actionable(bp.detail, on_no_action)
    detail = bp.detail.where(F.col("accion_realizar").isNotNull()) if on_no_action == "skip" else bp.detail

    attempt = f"{out_root}/attempts/{uuid.uuid4().hex}"
    plan = _write_read(spark, detail, f"{attempt}/_plan")
    state = _write_read(
        spark, ops.active_invoice_state(tables.headers, tables.lines, plan, period), f"{attempt}/_state"
    )
    steps = _write_read(spark, ops.fold_steps(plan, state), f"{attempt}/_steps")
    folded = ops.fold_adjustments(steps, state)
    # Every change set has at most one row per stored plan row, so one count
    # of the stored plan decides whether they are broadcast to the table scans.
    small = fits_broadcast(plan)

    ops.truncate_credits(tables.credits, plan, small).write.parquet(f"{attempt}/saldo_favor_cab")
    ops.adjust_invoice_lines(tables.lines, folded, period, small).write.parquet(f"{attempt}/factura_det")
    ops.adjust_invoice_headers(tables.headers, folded, period, small).write.parquet(f"{attempt}/factura_cab")
    ops.adjustment_audit(plan, steps, state).write.parquet(f"{attempt}/auditoria")
    ops.billing_cells(tables.credits, tables.lines, tables.headers, plan, folded, period, small).write.parquet(
        f"{attempt}/celdas"
    )

    _publish(spark, out_root, attempt)
    return attempt


def billing_rounding_adjustment(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """The whole billing job in strict mode; returns the cells it wrote.

    A plan with rows that have no action makes the run refuse before any
    write, and then no cell is written: the result is empty.
    """
    out = new_work_dir(spark, "billing_rounding_adjustment")
    try:
        attempt = run_billing_adjustment(spark, BillingTables.load(spark, root), out, reason, period)
    except ops.NoActionRowsError as refused:
        logging.getLogger(__name__).warning("billing run refused, nothing written: %s", refused)
        return spark.createDataFrame([], CELL_SCHEMA)
    return spark.read.parquet(f"{attempt}/celdas")


def billing_rounding_adjustment_skip(
    spark: SparkSession, root: str, reason: str = COMPENSATION_REASON, period: int = BILLING_PERIOD
) -> DataFrame:
    """The whole billing job with rows lacking an action left out; returns the cells written."""
    out = new_work_dir(spark, "billing_rounding_adjustment")
    attempt = run_billing_adjustment(spark, BillingTables.load(spark, root), out, reason, period, on_no_action="skip")
    return spark.read.parquet(f"{attempt}/celdas")


def run_periods(
    spark: SparkSession,
    tables: BillingTables,
    out_root: str,
    periods: Sequence[int] = BILLING_PERIODS,
    reason: str = COMPENSATION_REASON,
) -> DataFrame:
    """Run the billing job for several periods in turn, each on the tables published before it.

    Plan rows without an action are left out. Each period publishes its three tables together under
    ``out_root/<period>``. A rerun after a stop keeps published periods and goes on with the
    next. Returns the cells written, with their period.
    """
    cells = None
    for period in periods:
        out = f"{out_root}/{period}"
        attempt = published_attempt(spark, out)
        if attempt is None:
            attempt = run_billing_adjustment(spark, tables, out, reason, period, on_no_action="skip")
        tables = replace(
            tables,
            credits=spark.read.parquet(f"{attempt}/saldo_favor_cab"),
            lines=spark.read.parquet(f"{attempt}/factura_det"),
            headers=spark.read.parquet(f"{attempt}/factura_cab"),
        )
        written = spark.read.parquet(f"{attempt}/celdas").select(F.lit(period).cast("int").alias("periodo"), "*")
        cells = written if cells is None else cells.unionByName(written)
    return cells


def billing_multi_period_run(spark: SparkSession, root: str) -> DataFrame:
    """The billing job for the last three periods of the year in turn; returns the cells written."""
    return run_periods(spark, BillingTables.load(spark, root), new_work_dir(spark, "billing_multi_period_run"))


def published_value_history(spark: SparkSession, root: str) -> DataFrame:
    """For how long each credit value and invoice total held while several periods were billed, written as a table."""
    tables, out = BillingTables.load(spark, root), new_work_dir(spark, "published_value_history")
    cells = run_periods(spark, tables, out)
    first = {"saldo_favor_cab": tables.credits, "factura_cab": tables.headers}
    return _write_read(spark, value_history(first, cells, BILLING_PERIODS), f"{out}/historia")


def reverse_run(
    spark: SparkSession, tables: BillingTables, out_root: str, run: int, periods: Sequence[int] = BILLING_PERIODS
) -> str:
    """Take back one of the runs that :func:`run_periods` published under ``out_root``.

    Every value the run wrote becomes what it was before, unless a later run has written it
    again. The three restored tables are published together as a new version under
    ``out_root/sin_<run>``; the versions of the runs stay as they are. ``tables`` are the inputs of the first
    run. Returns the folder of the new version, which also holds the cells.
    """
    attempts = [published_attempt(spark, f"{out_root}/{period}") for period in periods]
    at = list(periods).index(run)
    logs = [spark.read.parquet(f"{a}/celdas").withColumn("periodo", F.lit(p)) for a, p in zip(attempts, periods, strict=True)]
    cells = logs[at]
    for log in logs[at + 1 :]:
        cells = cells.unionByName(log)

    out = f"{out_root}/sin_{run}"
    attempt = f"{out}/attempts/{uuid.uuid4().hex}"
    reversible = _write_read(spark, reversible_cells(cells, run, periods[at + 1 :]), f"{attempt}/celdas")
    first = {"saldo_favor_cab": tables.credits, "factura_det": tables.lines, "factura_cab": tables.headers}
    for table in PUBLISHED_TABLES:
        now = spark.read.parquet(f"{attempts[-1]}/{table}")
        before = spark.read.parquet(f"{attempts[at - 1]}/{table}") if at else first[table]
        without_run(table, now, before, reversible).write.parquet(f"{attempt}/{table}")
    _publish(spark, out, attempt)
    return attempt


def billing_run_reversal(spark: SparkSession, root: str, run: int = BILLING_PERIOD) -> DataFrame:
    """Bill several periods in turn, then take one run back; returns its cells and which were restored."""
    tables, out = BillingTables.load(spark, root), new_work_dir(spark, "billing_run_reversal")
    run_periods(spark, tables, out)
    return spark.read.parquet(f"{reverse_run(spark, tables, out, run)}/celdas")
