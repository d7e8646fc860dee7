"""Rules of the billing adjustment on small tables built in each test."""

from __future__ import annotations

import os

import pytest
from billing_rows import PERIOD, REASON, D, tables
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tally.operators import billing as ops
from tally.plans.billing import (
    PUBLISHED_TABLES,
    build_plan,
    published_attempt,
    run_billing_adjustment,
    run_periods,
)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_pending_counts_face_value_once_per_application(spark):
    t = tables(
        spark,
        credits=[
            (1, 10, "100", REASON),  # used up in two parts
            (2, 10, "50.004", REASON),  # never used
            (3, 10, "30", REASON + " "),  # reason with a trailing space: not selected
            (4, 10, "30", None),  # no reason: not selected
            (5, 99, "30", REASON),  # property outside the cohort
            (6, 10, None, REASON),  # no face value
            (7, 10, "20", REASON),  # one application with no amount
        ],
        applications=[(1, "60"), (1, "40"), (3, "1"), (7, None), (42, "5")],
        cohort=[10, 10, 11],
    )
    pending = by(ops.pending_credit(t.credits, t.applications, t.cohort, REASON).collect(), "cod_sfav")
    assert set(pending) == {1, 2, 6, 7}
    assert pending[1]["valor_apl"] == D("100")
    assert pending[1]["pend_x_aplicar"] == D("100")  # (100 - 60) + (100 - 40)
    assert pending[2]["valor_apl"] is None
    assert pending[2]["pend_x_aplicar"] == D("50.00")
    assert pending[6]["pend_x_aplicar"] is None
    assert pending[7]["valor_apl"] is None
    assert pending[7]["pend_x_aplicar"] == D("20")


def test_rounding_gap_pairs_every_active_header_with_every_credit_line(spark):
    t = tables(
        spark,
        headers=[
            (10, PERIOD, 1, "A", "100"),
            (10, PERIOD, 2, "A", "100"),  # a second active header doubles the lines
            (10, PERIOD, 3, "I", "100"),
            (11, PERIOD, 1, "A ", "100"),  # padded status is not active
            (12, PERIOD, 1, "A", "100"),
        ],
        lines=[
            (10, PERIOD, 3, 77, "credito", "-10.40", "1", "2"),  # line of an inactive invoice
            (10, PERIOD, 1, 1, "consumo", "55", "0", "0"),
            (11, PERIOD, 1, 77, "credito", "-3.5", "0", "0"),
            (12, PERIOD, 1, 77, "credito", "-2.5", None, "0"),
        ],
        cohort=[10, 11, 12],
    )
    gaps = ops.invoice_rounding_gap(t.headers, t.lines, t.cohort, PERIOD).collect()
    assert sorted(r["cod_pred"] for r in gaps) == [10, 10, 12]
    line10 = [r for r in gaps if r["cod_pred"] == 10][0]
    assert line10["nro_seq"] == 3
    assert line10["decimale_ajustar"] == D("0.40")  # round(-10.40) - (-10.40)
    assert line10["valor_total"] == D("-14.80")  # both copies of (-10.40 + 1 + 2)
    line12 = [r for r in gaps if r["cod_pred"] == 12][0]
    assert line12["decimale_ajustar"] == D("-0.5")  # -2.5 rounds away from zero to -3
    assert line12["valor_total"] is None


def test_decision_table_first_match_wins(spark):
    t = tables(
        spark,
        credits=[
            (1, 10, "10", REASON),  # applied in full: adjust
            (2, 10, "-7.25", REASON),  # negative fraction: truncate
            (3, 10, "5", REASON),  # whole and pending: no action
            (4, 10, "0", REASON),  # zero and never applied: no action
            (5, 10, None, REASON),  # unknown value: no action
        ],
        applications=[(1, "10")],
        headers=[(10, PERIOD, 1, "A", "100")],
        lines=[(10, PERIOD, 1, 77, "credito", "-12.30", "0", "0.10")],
        cohort=[10],
    )
    plan = by(build_plan(t, REASON, PERIOD).plan.collect(), "cod_sfav")
    assert plan[1]["accion_realizar"] == ops.ADJUST
    assert plan[1]["factura_det_ajuste"] == D("0.30")
    assert plan[1]["nuevo_valod_ajuste"] == D("0.40")
    assert plan[2]["accion_realizar"] == ops.TRUNCATE
    assert plan[2]["saldo_favor_cab_decimal"] == D("-0.25")
    assert plan[2]["factura_det_ajuste"] == 0
    for k in (3, 4, 5):
        assert plan[k]["accion_realizar"] is None
        assert plan[k]["factura_det_ajuste"] == 0 and plan[k]["saldo_favor_cab_decimal"] == 0


def test_truncation_drops_fraction_toward_zero_and_keeps_every_row(spark):
    t = tables(
        spark,
        credits=[(1, 10, "-7.25", REASON), (2, 10, "3.5", "otro motivo"), (3, 11, "9.75", REASON)],
        headers=[(10, PERIOD, 1, "A", "1"), (10, PERIOD, 2, "A", "1")],
        lines=[(10, PERIOD, 1, 77, "c", "-1", "0", "0"), (10, PERIOD, 2, 77, "c", "-1", "0", "0")],
        cohort=[10],
    )
    plan = build_plan(t, REASON, PERIOD).detail
    # Two gap lines give two truncate rows for credit 1; it is changed once.
    assert plan.where("cod_sfav = 1").count() == 4
    out = by(ops.truncate_credits(t.credits, plan).collect(), "cod_sfav")
    assert len(out) == 3
    assert out[1]["valor"] == D("-7")
    assert out[2]["valor"] == D("3.5")
    assert out[3]["valor"] == D("9.75")


def test_pending_after_truncation_matches_a_direct_recount(spark):
    from decimal import ROUND_HALF_UP, Decimal

    credits = [
        (1, 10, "100.40", REASON),  # two applications: 40.40 + 60.40 pending
        (2, 10, "-7.25", REASON),  # negative, never applied
        (3, 10, "50.5", REASON),  # one application with no amount
        (4, 10, "30", REASON),  # whole pending: no truncation
        (5, 10, "12.345", REASON),  # repeated application rows
    ]
    applications = [(1, "60"), (1, "40"), (3, None), (4, "10"), (5, "2"), (5, "2"), (99, "1")]
    t = tables(
        spark,
        credits=credits,
        applications=applications,
        headers=[(10, PERIOD, 1, "A", "1"), (10, PERIOD, 2, "A", "1")],
        lines=[(10, PERIOD, 1, 77, "c", "-1", "0", "0"), (10, PERIOD, 2, 77, "c", "-1", "0", "0")],
        cohort=[10],
    )
    plan = build_plan(t, REASON, PERIOD).detail
    got = by(ops.pending_after_truncation(t.applications, plan).collect(), "cod_sfav")

    def cents(x):
        return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    def pending(valor, apls):
        return sum((cents(valor - (a or 0)) for a in apls or [None]), Decimal(0))

    expected = {}
    for sfav, _, valor, _ in credits:
        apls = [D(a) for s, a in applications if s == sfav]
        before = pending(D(valor), apls)
        if before != 0 and before % 1 != 0:
            new = before - before % 1
            expected[sfav] = (new, len(apls), before, pending(new, apls))
    assert set(got) == set(expected) == {1, 2, 3, 5}
    for sfav, (new, n, before, after) in expected.items():
        row = got[sfav]
        assert (row["valor_nuevo"], row["n_aplicaciones"], row["pend_antes"], row["pend_despues"]) == (
            new,
            n,
            before,
            after,
        ), sfav
    # The new face value 100 is again counted once per application, and both
    # applications are deducted from it again.
    assert got[1]["valor_nuevo"] == D("100")
    assert got[1]["pend_despues"] == D("100")


def test_active_invoice_state_takes_lowest_active_sequence(spark):
    t = tables(
        spark,
        credits=[(1, 10, "10", REASON), (2, 11, "10", REASON)],
        applications=[(1, "10"), (2, "10")],
        headers=[
            (10, PERIOD, 5, "A", "80"),
            (10, PERIOD, 4, "A", "70"),
            (10, PERIOD, 1, "I", "60"),
            (11, PERIOD, 1, "A", "10"),
        ],
        lines=[
            (10, PERIOD, 4, 3, "ajuste", "0.20", "0", "0"),
            (10, PERIOD, 4, 3, "ajuste", None, "0", "0"),
            (10, PERIOD, 4, 77, "credito", "-9.8", "0", "0"),
            (11, PERIOD, 1, 77, "credito", "-9.8", "0", "0"),
        ],
        cohort=[10, 11],
    )
    bp = build_plan(t, REASON, PERIOD)
    state = by(bp.state().collect(), "cod_pred")
    assert state[10]["nro_seq"] == 4 and state[10]["total"] == D("70")
    assert state[10]["ajuste_actual"] == D("0.20") and state[10]["tiene_ajuste"] is True
    assert state[11]["tiene_ajuste"] is False and state[11]["ajuste_actual"] is None


def _fold_inputs(spark, props):
    """Plan and state frames for the fold from ``{cod_pred: (a0, t0, [d...])}``."""
    plan_rows, state_rows = [], []
    for pred, (a0, t0, ds) in props.items():
        state_rows.append((pred, 1, D(t0), D(a0), True))
        for i, d in enumerate(ds):
            plan_rows.append((pred, i + 1, 7, ops.ADJUST, D(d)))
    plan = spark.createDataFrame(
        plan_rows,
        "cod_pred bigint, cod_sfav bigint, nro_seq bigint, accion_realizar string, "
        "nuevo_valod_ajuste decimal(38,6)",
    )
    state = spark.createDataFrame(
        state_rows,
        "cod_pred bigint, nro_seq bigint, total decimal(20,6), ajuste_actual decimal(20,6), "
        "tiene_ajuste boolean",
    )
    return plan, state


def test_fold_rounds_every_step(spark):
    plan, state = _fold_inputs(
        spark,
        {
            1: ("10", "10", ["0.004", "0.004"]),  # 10.00 with per-step rounding, not 10.01
            2: (None, "5", ["0.1", "0.2"]),  # no rounding amount: starts from 2
            3: ("1", "5", ["0.1", None, "0.3"]),  # a NULL delta restarts the line, voids the total
        },
    )
    steps = ops.fold_steps(plan, state)
    folded = by(ops.fold_adjustments(steps, state).collect(), "cod_pred")
    assert folded[1]["total"] == D("10.00") and folded[1]["total_concp_3"] == D("10.00")
    assert folded[1]["vad_conc_77"] == D("0.00")
    assert folded[2]["total_concp_3"] == D("2.30") and folded[2]["total"] == D("5.30")
    assert folded[3]["total_concp_3"] == D("2.30") and folded[3]["total"] is None
    assert folded[3]["n_pasos"] == 3


def test_strict_run_refuses_before_writing(spark, scratch):
    t = tables(
        spark,
        credits=[(1, 10, "5", REASON)],
        headers=[(10, PERIOD, 1, "A", "1")],
        lines=[(10, PERIOD, 1, 77, "c", "-1", "0", "0")],
        cohort=[10],
    )
    out = f"{scratch}/billing"
    with pytest.raises(ops.NoActionRowsError):
        run_billing_adjustment(spark, t, out)
    assert not os.path.exists(out)


def test_full_run_writes_three_tables_and_keeps_row_counts(spark, scratch):
    t = tables(
        spark,
        credits=[(1, 10, "10", REASON), (2, 10, "-7.25", REASON), (3, 11, "8", "otro")],
        applications=[(1, "10")],
        headers=[(10, PERIOD, 1, "A", "100.00"), (10, 202509, 1, "A", "90")],
        lines=[
            (10, PERIOD, 1, 3, "ajuste", "0.10", "0", "0"),
            (10, PERIOD, 1, 77, "credito", "-12.30", "0", "0.10"),
            (10, PERIOD, 1, 1, "consumo", "112.50", "0", "0"),
        ],
        cohort=[10],
    )
    actions = {r["cod_sfav"]: r["accion_realizar"] for r in build_plan(t, REASON, PERIOD).plan.collect()}
    assert actions == {1: ops.ADJUST, 2: ops.TRUNCATE}
    attempt = run_billing_adjustment(spark, t, f"{scratch}/billing")
    credits = by(spark.read.parquet(f"{attempt}/saldo_favor_cab").collect(), "cod_sfav")
    assert len(credits) == 3
    assert credits[2]["valor"] == D("-7") and credits[1]["valor"] == D("10")
    lines = {r["cod_conc"]: r for r in spark.read.parquet(f"{attempt}/factura_det").collect()}
    assert len(lines) == 3
    assert lines[3]["total_concp"] == D("0.50")  # 0.10 + (0.10 + 0.30)
    assert lines[77]["vad_conc"] == D("0.40") and lines[77]["total_concp"] == D("-12.30")
    assert lines[1]["total_concp"] == D("112.50")
    headers = {r["cod_peri"]: r["total"] for r in spark.read.parquet(f"{attempt}/factura_cab").collect()}
    assert headers == {PERIOD: D("100.40"), 202509: D("90")}
    cells = sorted(
        (c["tabla"], c["columna"], c["valor_anterior"], c["valor_nuevo"])
        for c in spark.read.parquet(f"{attempt}/celdas").collect()
    )
    assert cells == [
        ("factura_cab", "total", D("100.00"), D("100.40")),
        ("factura_det", "total_concp", D("0.10"), D("0.50")),
        ("factura_det", "vad_conc", D("0.10"), D("0.40")),
        ("saldo_favor_cab", "valor", D("-7.25"), D("-7")),
    ]
    audit = spark.read.parquet(f"{attempt}/auditoria").collect()
    assert len(audit) == 2
    bp = build_plan(t, REASON, PERIOD)
    adjusted = ops.adjust_invoice_lines(t.lines, ops.fold_adjustments(ops.fold_steps(bp.detail, bp.state()), bp.state()), PERIOD)
    control = ops.invoice_control_totals(adjusted, bp.detail, PERIOD).collect()
    assert [(r["cod_pred"], r["control_total"]) for r in control] == [(10, D("100.60"))]


def test_change_sets_are_broadcast_only_within_the_row_bound(spark):
    from tally.operators.updates import fits_broadcast, keyed_update

    table = spark.range(20).selectExpr("id AS k", "CAST(id AS INT) AS v")
    changes = spark.range(0, 20, 5).selectExpr("id AS k", "-1 AS nv")
    assert fits_broadcast(changes, 4) and not fits_broadcast(changes, 3)
    for broadcast in (True, False, None):
        out = keyed_update(table, changes, ["k"], {"v": F.col("nv")}, broadcast=broadcast)
        got = {r["k"]: (r["v"], r["_changed"]) for r in out.collect()}
        assert got == {k: ((-1, True) if k % 5 == 0 else (k, False)) for k in range(20)}
        out.write.format("noop").mode("overwrite").save()
        plan = out._jdf.queryExecution().executedPlan().toString()
        if broadcast:
            assert "BroadcastHashJoin" in plan


def test_pending_counts_each_copy_of_a_credit_row(spark):
    # A credit row stored twice pairs each copy with every application.
    t = tables(
        spark,
        credits=[(1, 10, "10.004", REASON), (1, 10, "10.004", REASON), (2, 10, "5.555", REASON), (2, 10, "5.555", REASON)],
        applications=[(1, "3"), (1, None)],
        cohort=[10],
    )
    pending = by(ops.pending_credit(t.credits, t.applications, t.cohort, REASON).collect(), "cod_sfav")
    assert len(pending) == 2
    assert pending[1]["valor_apl"] == D("6")  # 3 + NULL, twice
    assert pending[1]["pend_x_aplicar"] == D("34.00")  # (7.00 + 10.00) twice
    assert pending[2]["valor_apl"] is None
    assert pending[2]["pend_x_aplicar"] == D("11.12")  # round(5.555, 2) = 5.56, twice


def _actionable(spark):
    """Made-up tables in which every credit has an action, in two periods."""
    later = 202511
    return tables(
        spark,
        credits=[(1, 10, "10", REASON), (2, 10, "-7.25", REASON), (3, 11, "8", REASON), (4, 11, "5.5", REASON)],
        applications=[(1, "10"), (3, "8")],
        headers=[(p, q, 1, "A", "100.00") for p in (10, 11) for q in (PERIOD, later)],
        lines=[
            line
            for p in (10, 11)
            for q in (PERIOD, later)
            for line in ((p, q, 1, 3, "ajuste", "0.10", "0", "0"), (p, q, 1, 77, "credito", "-12.30", "0", "0.10"))
        ],
        cohort=[10, 11],
    )


def _published(spark, out):
    attempt = published_attempt(spark, out)
    return {
        t: sorted(map(repr, spark.read.parquet(f"{attempt}/{t}").collect())) for t in (*PUBLISHED_TABLES, "celdas")
    }


def test_run_stopped_at_any_write_and_repeated_equals_one_clean_run(spark, scratch, monkeypatch):
    t = _actionable(spark)
    run_billing_adjustment(spark, t, f"{scratch}/clean")
    clean = _published(spark, f"{scratch}/clean")
    assert len(clean["celdas"]) == 8
    write = DataFrameWriter.parquet
    writes = 9  # plan, state, steps, three tables, audit trail, cells, manifest
    for stop in range(1, writes + 1):
        seen = []

        def stopping(self, path, *args, **kwargs):
            seen.append(path)
            if len(seen) == stop:
                raise InterruptedError(path)
            return write(self, path, *args, **kwargs)

        out = f"{scratch}/stopped{stop}"
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", stopping)
            with pytest.raises(InterruptedError):
                run_billing_adjustment(spark, t, out)
        assert published_attempt(spark, out) is None
        run_billing_adjustment(spark, t, out)
        assert _published(spark, out) == clean


def test_each_period_starts_from_the_tables_published_before(spark, scratch):
    t = _actionable(spark)
    periods = (PERIOD, 202511)
    cells = run_periods(spark, t, scratch, periods).collect()
    total = {(c["periodo"], c["cod_pred"]): (c["valor_anterior"], c["valor_nuevo"]) for c in cells if c["columna"] == "total"}
    assert total == {(q, p): (D("100.00"), D("100.40")) for q in periods for p in (10, 11)}
    # Credits 2 and 4 lose their fraction in the first period, so the second finds nothing to truncate.
    truncated = sorted((c["periodo"], c["cod_sfav"], c["valor_nuevo"]) for c in cells if c["columna"] == "valor")
    assert truncated == [(PERIOD, 2, D("-7")), (PERIOD, 4, D("5"))]
    headers = spark.read.parquet(f"{published_attempt(spark, f'{scratch}/202511')}/factura_cab").collect()
    assert {r["total"] for r in headers} == {D("100.40")} and len(headers) == 4
    # A rerun keeps what is published.
    assert sorted(map(repr, run_periods(spark, t, scratch, periods).collect())) == sorted(map(repr, cells))
