"""The distributed fold against a plain sequential model of the adjustment steps.

For each property, deltas are applied one after another::

    a[i] = round(coalesce(a[i-1], 2) + d[i], 2)
    t[i] = round(t[i-1] + d[i], 2)

with NULL propagating and ties rounded away from zero. Small amounts near
zero and half-cent deltas are generated on purpose: they are where a
shortcut over sums would go wrong.
"""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators import billing as ops
from tally.operators.rounding_chain import run_in_blocks

CENT = Decimal("0.01")


def cents(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def model(a0, t0, ds):
    a, t = a0, t0
    out = []
    for d in ds:
        a_prev, t_prev = a, t
        a = None if d is None else cents((Decimal(2) if a is None else a) + d)
        t = None if (t is None or d is None) else cents(t + d)
        out.append((a_prev, a, t_prev, t))
    return out


amount = st.one_of(
    st.integers(-300, 300).map(lambda n: Decimal(n) / 1000),  # many half-cent ties near zero
    st.integers(-10**7, 10**7).map(lambda n: Decimal(n) / 10**6),
    st.sampled_from([Decimal("0.005"), Decimal("-0.005"), Decimal("0.015"), Decimal("-0.015")]),
)
maybe_amount = st.one_of(st.none(), amount, amount, amount)
prop = st.tuples(maybe_amount, maybe_amount, st.lists(maybe_amount, min_size=1, max_size=8))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(props=st.lists(prop, min_size=1, max_size=25))
def test_fold_steps_match_sequential_model(spark, props):
    plan_rows, state_rows, expected = [], [], {}
    for pred, (a0, t0, ds) in enumerate(props):
        state_rows.append((pred, 1, t0, a0, True))
        for i, d in enumerate(ds):
            plan_rows.append((pred, i + 1, 1, ops.ADJUST, d))
        expected[pred] = model(a0, t0, ds)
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
    got = {}
    for r in ops.fold_steps(plan, state).collect():
        got.setdefault(r["cod_pred"], {})[r["paso"]] = (r["a_prev"], r["a"], r["t_prev"], r["t"])
    for pred, steps in expected.items():
        assert [got[pred][i + 1] for i in range(len(steps))] == steps, pred
    folded = {r["cod_pred"]: r for r in ops.fold_adjustments(ops.fold_steps(plan, state), state).collect()}
    for pred, steps in expected.items():
        last_d = props[pred][2][-1]
        assert folded[pred]["total"] == steps[-1][3]
        assert folded[pred]["total_concp_3"] == steps[-1][1]
        assert folded[pred]["vad_conc_77"] == (None if last_d is None else cents(last_d))


def test_fold_of_one_very_large_property_spread_over_blocks(spark):
    """A property holding most rows is cut into blocks; carried totals must join up exactly."""
    import random

    rng = random.Random(7)
    ds = [None if rng.random() < 0.01 else Decimal(rng.randint(-9000, 9000)) / 1000 for _ in range(3000)]
    props = {0: (Decimal("0.004"), Decimal("100.5"), ds), 1: (None, Decimal("1"), [Decimal("0.2")])}
    plan_rows, state_rows = [], []
    for pred, (a0, t0, deltas) in props.items():
        state_rows.append((pred, 1, t0, a0, True))
        plan_rows += [(pred, i + 1, 1, ops.ADJUST, x) for i, x in enumerate(deltas)]
    plan = spark.createDataFrame(
        plan_rows,
        "cod_pred bigint, cod_sfav bigint, nro_seq bigint, accion_realizar string, "
        "nuevo_valod_ajuste decimal(38,6)",
    ).repartition(8)
    state = spark.createDataFrame(
        state_rows,
        "cod_pred bigint, nro_seq bigint, total decimal(20,6), ajuste_actual decimal(20,6), "
        "tiene_ajuste boolean",
    )
    got = {}
    for r in ops.fold_steps(plan, state).collect():
        got.setdefault(r["cod_pred"], {})[r["paso"]] = (r["a_prev"], r["a"], r["t_prev"], r["t"])
    for pred, (a0, t0, deltas) in props.items():
        steps = model(a0, t0, deltas)
        assert [got[pred][i + 1] for i in range(len(steps))] == steps


def test_blocks_of_ties_around_zero_join_up_exactly(spark):
    """Rows that swing around zero by half cents, many of them equal, lie in several blocks."""
    rng = random.Random(3)
    near = [Decimal(n) / 1000 for n in (5, -5, 15, -15, 4, -6, 1005, -1005)]
    props = {
        1: (Decimal("0.004"), Decimal("-0.013"), [rng.choice(near) for _ in range(4000)]),
        2: (None, Decimal("0.5"), [None if i % 97 == 50 else rng.choice(near) for i in range(900)]),
        3: (Decimal("-3"), None, [rng.choice(near) for _ in range(5)]),
    }
    rows = [(p, i, p, t0, a0, d, i + 1, len(ds)) for p, (a0, t0, ds) in props.items() for i, d in enumerate(ds)]
    steps = spark.createDataFrame(
        rows,
        "cod_pred long, cod_sfav long, linea_seq long, total decimal(38,6), ajuste_actual decimal(38,6), d decimal(38,6), paso int, n_pasos int",
    ).repartition(5)
    got = {(r.cod_pred, r.paso): (r.a_prev, r.a, r.t_prev, r.t) for r in run_in_blocks(steps, ops.FOLD_STEP_SCHEMA).collect()}
    want = {(p, i + 1): step for p, (a0, t0, ds) in props.items() for i, step in enumerate(model(a0, t0, ds))}
    assert got == want


def _outcomes(a0, t0, ds):
    """The values written for every order of ``ds``."""
    return {(*model(a0, t0, order)[-1][1::2], None if order[-1] is None else cents(order[-1])) for order in permutations(ds)}


def test_order_report_against_every_order(spark):
    rng = random.Random(5)
    near = [Decimal(n) / 1000 for n in (0, 1, 4, 5, 6, 9, 10, 14, 15, -1, -4, -5, -6, -15)]
    props = []
    for i in range(1500):
        # Far from zero no order changes the sign of a running value; close to it one may.
        far = i % 3 > 0
        t0, a0 = (Decimal(rng.randint(-9, 9)) / 1000 + (rng.choice((-7, 7)) if far else 0) for _ in range(2))
        few = rng.sample(near, 2) if i % 2 else near[: rng.randint(1, 6)]
        ds = [rng.choice(few) for _ in range(rng.randint(1, 4))]
        if i % 25 == 0:
            ds[0] = None
        props.append((a0, t0, ds, far))
    plan = spark.createDataFrame(
        [(p, i, 1, ops.ADJUST, d) for p, (_, _, ds, _) in enumerate(props) for i, d in enumerate(ds)],
        "cod_pred bigint, cod_sfav bigint, nro_seq bigint, accion_realizar string, nuevo_valod_ajuste decimal(38,6)",
    )
    state = spark.createDataFrame(
        [(p, None if p % 50 == 1 else 1, t0, a0, True) for p, (a0, t0, _, _) in enumerate(props)],
        "cod_pred bigint, nro_seq bigint, total decimal(20,6), ajuste_actual decimal(20,6), tiene_ajuste boolean",
    )
    folded = ops.fold_adjustments(ops.fold_steps(plan, state), state)
    got = {r["cod_pred"]: r["orden_importa"] for r in ops.order_sensitivity(plan, state, folded).collect()}
    flags = set()
    for p, (a0, t0, ds, far) in enumerate(props):
        matters = p % 50 != 1 and len(_outcomes(a0, t0, ds)) > 1
        flags.add((matters, far))
        assert got[p] or not matters, (p, props[p])
        if far:
            assert got[p] == matters, (p, props[p])
    assert len(flags) == 4
