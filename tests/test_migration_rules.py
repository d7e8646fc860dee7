"""Rules of the event migration on small tables built in each test.

Vehicle ids, places and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally.operators import catalog as cat
from tally.operators import constraints as cons
from tally.operators import event_checks as checks
from tally.operators import partitioning as part
from tally.sources.tables import EVENT_COLUMNS, PARTITIONED_EVENTS, RAW_EVENTS

T0 = dt.datetime(2025, 9, 3, 10, 0, 0)


def event(**over):
    base = dict(
        idvehiculo="V1",
        evento="E1",
        fecha=T0,
        velocidad="40",
        direccion="Calle 1",
        latitud="4.6",
        longitud="-74.1",
        xpos=Decimal("1.5"),
        ypos=Decimal("2.5"),
        municipio="Bogotá",
        departamento="Cundinamarca",
        idevento3=1,
        idgeocerca=2,
        idpunto=3,
        indicegeocerca=0,
        fecha_insercion=T0,
        idconductor=4,
        idprogramacion=None,
        idevento=1,
        rumbo=90,
    )
    base.update(over)
    return tuple(base[c] for c in EVENT_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def test_calendar_has_forty_three_months(spark):
    cal = part.month_calendar(spark).orderBy("desde").collect()
    assert len(cal) == 43
    assert cal[0]["particion"] == "eventos_2023_06"
    assert cal[-1]["particion"] == "eventos_2026_12"
    assert cal[-1]["hasta"] == dt.datetime(2027, 1, 1)
    assert part.month_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        part.month_calendar(spark, dt.date(2024, 1, 2), dt.date(2024, 3, 1))


def test_routing_is_half_open_on_arrival_time(spark):
    rows = [
        event(idevento=1, fecha_insercion=dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
        event(idevento=2, fecha_insercion=dt.datetime(2024, 3, 1)),
        event(idevento=3, fecha_insercion=dt.datetime(2023, 5, 31, 23, 59, 59)),
        event(idevento=4, fecha_insercion=dt.datetime(2027, 1, 1)),
        event(idevento=5, fecha_insercion=None),
        # A late event: its event time is in January, it arrived in March.
        event(idevento=6, fecha=dt.datetime(2024, 1, 20), fecha_insercion=dt.datetime(2024, 3, 2, 1)),
    ]
    routed = {r["idevento"]: r for r in part.route_to_partition(frame(spark, rows)).collect()}
    assert routed[1]["particion"] == "eventos_2024_02" and routed[1]["dia"] == dt.date(2024, 2, 29)
    assert routed[2]["particion"] == "eventos_2024_03" and routed[2]["mes"] == dt.date(2024, 3, 1)
    for k in (3, 4, 5):
        assert routed[k]["particion"] is None and routed[k]["mes"] is None and routed[k]["dia"] is None
    assert routed[6]["particion"] == "eventos_2024_03"
    assert sorted(r["idevento"] for r in part.unroutable(frame(spark, rows)).collect()) == [3, 4, 5]


def test_constraint_violations_one_row_per_rule(spark):
    rows = [
        event(idevento=1),
        event(idevento=2, idvehiculo=None, evento="toolong", xpos=Decimal("123456789.5")),
        event(idevento=3, evento=""),  # empty text is not NULL
        event(idevento=4, municipio="á" * 30),  # 30 characters, more than 30 bytes
        event(idevento=5, municipio="a" * 31, velocidad="n/a"),
        event(idevento=6, ypos=Decimal("-100000000")),
    ]
    found = sorted(
        (r["idevento"], r["regla"], r["valor"])
        for r in cons.constraint_violations(frame(spark, rows)).collect()
    )
    assert found == [
        (2, "length:evento", "toolong"),
        (2, "not_null:idvehiculo", None),
        (2, "overflow:xpos", "123456789.50000000"),
        (5, "length:municipio", "a" * 31),
        (6, "overflow:ypos", "-100000000.00000000"),
    ]
    valid = cons.valid_conformed(frame(spark, rows))
    assert sorted(r["idevento"] for r in valid.collect()) == [1, 3, 4]
    assert [f.name for f in valid.schema.fields] == list(EVENT_COLUMNS)
    assert valid.schema["xpos"].dataType.simpleString() == "decimal(16,8)"


def test_conform_matches_by_name_not_position(spark):
    df = frame(spark, [event(idevento=7, rumbo=180)])
    shuffled = df.select(*reversed(df.columns))
    out = cons.conform_schema(shuffled).first()
    assert out["idevento"] == 7 and out["rumbo"] == 180
    assert list(out.asDict()) == list(EVENT_COLUMNS)


def test_defaults_fill_only_absent_columns(spark):
    load = dt.datetime(2026, 1, 2, 3, 4, 5)
    df = frame(spark, [event(idevento=1, indicegeocerca=None), event(idevento=2)])
    present = {r["idevento"]: r for r in cons.apply_defaults(df, load).collect()}
    assert present[1]["indicegeocerca"] is None  # an explicit NULL stays NULL
    absent = cons.apply_defaults(df.drop("indicegeocerca", "fecha_insercion"), load).collect()
    assert {(r["indicegeocerca"], r["fecha_insercion"]) for r in absent} == {(0, load)}


def test_assigned_ids_rise_with_arrival_and_are_unique(spark):
    rows = [event(fecha_insercion=T0 + dt.timedelta(hours=h % 7)) for h in range(40)]
    rows += [event(fecha_insercion=None)] * 3 + [event()] * 3  # identical rows get their own ids
    df = frame(spark, rows).drop("idevento").repartition(5)
    out = cons.assign_ids(df, start=100).collect()
    ids = [r["idevento"] for r in out]
    assert len(ids) == len(set(ids)) == 46 and min(ids) >= 100
    known = [r for r in out if r["fecha_insercion"] is not None]
    nulls = [r["idevento"] for r in out if r["fecha_insercion"] is None]
    assert min(nulls) > max(r["idevento"] for r in known)
    for x in known:
        for y in known:
            if x["fecha_insercion"] < y["fecha_insercion"]:
                assert x["idevento"] < y["idevento"]


def test_schedule_orphans_let_null_ids_pass(spark):
    events = frame(spark, [event(idevento=1, idprogramacion=5), event(idevento=2, idprogramacion=6),
                           event(idevento=3, idprogramacion=None)])
    schedules = spark.createDataFrame([(5,)], "idprogramacion bigint")
    got = [r["idevento"] for r in cons.foreign_key_orphans(events, schedules, "idprogramacion").collect()]
    assert got == [2]


def test_copies_and_id_repeats_treat_nulls_as_equal(spark):
    rows = [event(idevento=1, direccion=None)] * 3 + [event(idevento=1, direccion="x")]
    rows += [event(idevento=None)] * 2 + [event(idevento=2, municipio="bogotá ")]
    df = frame(spark, rows)
    dups = {r["idevento"]: r["copias"] for r in checks.duplicate_event_rows(df).collect()}
    assert dups == {None: 2, 1: 3}
    reps = [(r["idevento"], r["filas"], r["distintas"]) for r in checks.event_id_repeats(df).collect()]
    assert reps == [(1, 4, 2)]


def test_late_events_report_largest_delay(spark):
    rows = [
        event(fecha=dt.datetime(2025, 8, 31, 20), fecha_insercion=dt.datetime(2025, 9, 1, 5, 30)),
        event(fecha=dt.datetime(2025, 8, 25), fecha_insercion=dt.datetime(2025, 9, 2)),
        event(fecha=dt.datetime(2025, 10, 1, 0, 10), fecha_insercion=dt.datetime(2025, 9, 30, 23, 50)),
        event(fecha=T0, fecha_insercion=T0),
    ]
    late = {(r["mes_llegada"], r["mes_evento"]): r for r in checks.late_arriving_events(frame(spark, rows)).collect()}
    assert late[("2025-09", "2025-08")]["cantidad"] == 2
    assert late[("2025-09", "2025-08")]["retraso_max_horas"] == 192
    assert late[("2025-09", "2025-10")]["retraso_max_horas"] == 0  # 20 minutes early, truncated
    assert len(late) == 2


def _days(spark, path):
    return {
        r["dia"]: r["n"]
        for r in part.read_target(spark, path).groupBy("dia").agg(F.count(F.lit(1)).alias("n")).collect()
    }


def test_backfill_replaces_whole_days_and_reruns_give_the_same_target(spark, scratch):
    rows = [
        event(idevento=i, fecha_insercion=dt.datetime(2025, 9, 1 + i % 4, i % 24))
        for i in range(20)
    ]
    rows += [event(idevento=99, fecha_insercion=dt.datetime(2025, 9, 2, 1))] * 2  # a copied row
    rows += [event(idevento=100, evento=None, fecha_insercion=dt.datetime(2025, 9, 2, 2))]  # invalid
    src = frame(spark, rows)
    path = f"{scratch}/target"
    part.backfill(src, path, "2025-09-01", "2025-09-05")
    first = _days(spark, path)
    assert first == {dt.date(2025, 9, 1): 5, dt.date(2025, 9, 2): 7, dt.date(2025, 9, 3): 5, dt.date(2025, 9, 4): 5}
    part.backfill(src, path, "2025-09-01", "2025-09-05")
    assert _days(spark, path) == first
    # Replacing one day from a smaller load leaves the other days as they were.
    part.backfill(src.where("idevento = 1"), path, "2025-09-02", "2025-09-03")
    after = _days(spark, path)
    assert after[dt.date(2025, 9, 2)] == 1 and after[dt.date(2025, 9, 1)] == 5
    part.backfill(src.where("idevento = 2"), path, "2025-09-03", "2025-09-04")
    assert _days(spark, path)[dt.date(2025, 9, 3)] == 1
    assert part.layout_violations(part.read_target(spark, path)).count() == 0
    for bad in (("2025-09-01 10:00:00", "2025-09-02"), ("2025-09-02", "2025-09-02"), ("2023-05-01", "2023-06-02")):
        with pytest.raises(ValueError):
            part.backfill(src, path, *bad)


def test_backfill_empties_days_that_the_source_no_longer_has(spark, scratch):
    src = frame(spark, [event(idevento=i, fecha_insercion=dt.datetime(2025, 9, i)) for i in (2, 3, 4, 5)])
    path = f"{scratch}/target"
    part.backfill(src, path, "2025-09-01", "2025-09-10")
    batches = part.backfill(src.where("idevento <> 4"), path, "2025-09-03", "2025-09-05")
    assert _days(spark, path) == {dt.date(2025, 9, d): 1 for d in (2, 3, 5)}
    log = {r["dia"]: r["filas"] for r in part.load_log(spark, path, batches).collect()}
    assert log == {dt.date(2025, 9, 3): 1, dt.date(2025, 9, 4): 0}
    part.backfill(src, path, "2025-09-03", "2025-09-05")
    assert _days(spark, path) == {dt.date(2025, 9, d): 1 for d in (2, 3, 4, 5)}


def test_range_read_prunes_day_partitions(spark, scratch):
    rows = [event(idevento=i, fecha_insercion=dt.datetime(2025, 9, 1) + dt.timedelta(hours=6 * i)) for i in range(40)]
    path = f"{scratch}/target"
    part.backfill(frame(spark, rows), path, "2025-09-01", "2025-09-11")
    df = part.read_range(spark, path, dt.datetime(2025, 9, 2, 6), dt.datetime(2025, 9, 4))
    assert sorted(r["idevento"] for r in df.collect()) == list(range(5, 12))
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "dia" in filters and ">=" in filters and "<=" in filters
    scans = [
        n for n in _plan_nodes(df._jdf.queryExecution().executedPlan()) if n.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    assert scans and scans[0].metrics().apply("numFiles").value() == 3


def _plan_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _plan_nodes(children.apply(i))


def test_load_log_lists_empty_days(spark, scratch):
    rows = [event(idevento=i, fecha_insercion=dt.datetime(2025, 9, 1 + 2 * i)) for i in range(3)]
    path = f"{scratch}/target"
    batches = part.backfill(frame(spark, rows), path, "2025-09-01", "2025-09-08", days_per_batch=3)
    log = part.load_log(spark, path, batches).orderBy("dia").collect()
    assert [(r["dia"].day, r["filas"]) for r in log] == [(1, 1), (2, 0), (3, 1), (4, 0), (5, 1), (6, 0), (7, 0)]
    assert all(r["inicio"] <= r["fin"] for r in log)
    assert len({r["inicio"] for r in log}) == 3


def test_reconcile_and_row_diff_show_every_difference(spark):
    src = frame(spark, [event(idevento=1), event(idevento=1), event(idevento=2, fecha_insercion=dt.datetime(2025, 10, 1))])
    dst = frame(spark, [event(idevento=1)])
    recon = {r["mes"]: (r["origen"], r["destino"], r["diferencia"]) for r in part.reconcile_counts(src, dst).collect()}
    assert recon == {"2025-09": (2, 1, 1), "2025-10": (1, 0, 1)}
    diff = sorted((r["idevento"], r["en_origen"], r["en_destino"]) for r in checks.row_diff(src, dst).collect())
    assert diff == [(1, 2, 1), (2, 1, 0)]
    assert checks.row_diff(dst, dst).count() == 0


def test_cut_over_refuses_on_difference_and_resumes_a_half_done_swap(spark, scratch):
    rows = [event(idevento=i, fecha_insercion=dt.datetime(2025, 9, 1 + i)) for i in range(5)]
    src = frame(spark, rows)
    live, staged = f"{scratch}/live", f"{scratch}/staged"
    src.write.parquet(live)
    part.backfill(src.where("idevento > 0"), staged, "2025-09-01", "2025-10-01")
    db = "cut_over_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE {db}")
    names = cat.CutOverNames(f"{db}.eventos", f"{db}.eventos_particionado", f"{db}.eventos_old")
    cat.register_external(spark, names.live, live, RAW_EVENTS)
    cat.register_external(spark, names.staged, staged, PARTITIONED_EVENTS, ("mes", "dia"))
    refused = cat.cut_over(spark, names).first()
    assert (refused["hecho"], refused["filas_vivo"], refused["filas_respaldo"], refused["meses_distintos"]) == (False, 5, None, 1)

    part.backfill(src, staged, "2025-09-01", "2025-10-01")
    spark.sql(f"REFRESH TABLE {names.staged}")
    spark.sql(f"MSCK REPAIR TABLE {names.staged}")
    spark.sql(f"ALTER TABLE {names.live} RENAME TO {names.backup}")  # stopped between renames
    resumed = cat.resume_cut_over(spark, names).first()
    assert (resumed["hecho"], resumed["filas_vivo"], resumed["filas_respaldo"]) == (True, 5, 5)
    again = cat.resume_cut_over(spark, names).first()
    assert again["hecho"] is True and again["filas_vivo"] == 5


def test_column_statistics_are_exact_except_distinct_counts(spark):
    rows = [event(idevento=i, velocidad=None if i % 2 else str(i)) for i in range(10)]
    stats = {r["columna"]: r for r in cat.column_statistics(frame(spark, rows)).collect()}
    assert stats["velocidad"]["nulos"] == 5 and stats["velocidad"]["filas"] == 10
    assert stats["idevento"]["minimo"] == "0" and stats["idevento"]["maximo"] == "9"
    assert stats["fecha"]["minimo"] == "2025-09-03 10:00:00.000000"
    assert stats["xpos"]["maximo"] == "1.50000000"
    assert stats["idevento"]["distintos"] == 10


@pytest.mark.parametrize("layout", ["folder", "single_file", "no_path"])
def test_whole_migration_swaps_tables_without_touching_the_source(spark, scratch, layout):
    import glob

    from tally.plans.migration import run_migration

    rows = [
        event(idevento=i, idprogramacion=None, fecha_insercion=T0 + dt.timedelta(days=17 * i))
        for i in range(6)
    ] + [event(idevento=1, idprogramacion=None, fecha_insercion=T0 + dt.timedelta(days=17))]  # a stored copy
    source = f"{scratch}/eventos"
    frame(spark, rows).coalesce(1).write.parquet(source)
    path = {"folder": source, "single_file": glob.glob(f"{source}/part-*.parquet")[0], "no_path": None}[layout]
    events = spark.read.schema(RAW_EVENTS).parquet(source)
    schedules = spark.createDataFrame([], "idprogramacion bigint")
    out = run_migration(spark, events, schedules, f"{scratch}/out", source_path=path).collect()
    assert out and all(r["etapa"] == "conciliacion" and r["diferencia"] == 0 and r["hecho"] for r in out)
    assert sum(r["origen"] for r in out) == len(rows)
    assert spark.read.parquet(source).count() == len(rows)
