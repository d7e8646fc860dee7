"""History of published values and taking a run back, checked against the published tables themselves."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal as D

import pytest

from tally.operators.published_values import CELL_KEY, ROW_KEYS, reversible_cells, value_history
from tally.plans.billing import BILLING_PERIODS, CELL_SCHEMA, published_attempt, reverse_run, run_periods
from tally.sources.tables import BillingTables

WRITTEN = {"saldo_favor_cab": {None: "valor"}, "factura_cab": {None: "total"}, "factura_det": {3: "total_concp", 77: "vad_conc"}}


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    """Three billed periods of the generated tables: inputs, folder and written cells."""
    tables = BillingTables.load(spark, str(data_dir / "sf0.001"))
    out = str(tmp_path_factory.mktemp("periods"))
    return tables, out, run_periods(spark, tables, out)


def test_history_tells_the_values_of_every_version(spark, published):
    tables, out, cells = published
    first = {"saldo_favor_cab": tables.credits, "factura_cab": tables.headers}
    rows = value_history(first, cells, BILLING_PERIODS).collect()
    assert any(r.hasta for r in rows)
    for version in (0, *BILLING_PERIODS):
        folder = version and published_attempt(spark, f"{out}/{version}")
        held = [r for r in rows if r.desde <= version and (r.hasta is None or version < r.hasta)]
        credits = spark.read.parquet(f"{folder}/saldo_favor_cab") if version else tables.credits
        headers = spark.read.parquet(f"{folder}/factura_cab") if version else tables.headers
        assert Counter((r.cod_sfav, r.valor) for r in held if r.tabla == "saldo_favor_cab") == Counter(
            (r.cod_sfav, r.valor) for r in credits.collect()
        )
        assert Counter((r.cod_pred, r.cod_peri, r.nro_seq, r.valor) for r in held if r.tabla == "factura_cab") == Counter(
            (r.cod_pred, r.cod_peri, r.nro_seq, r.total) for r in headers.collect()
        )
    series = {}
    for r in sorted(rows, key=lambda r: r.desde):
        key = r[:5]
        assert key not in series or series[key] != r.valor
        series[key] = r.valor


@pytest.mark.parametrize("run", (BILLING_PERIODS[0], BILLING_PERIODS[-1]))
def test_a_run_is_taken_back_and_nothing_else(spark, published, run):
    tables, out, cells = published
    last = published_attempt(spark, f"{out}/{BILLING_PERIODS[-1]}")
    restored = reverse_run(spark, tables, out, run)
    assert published_attempt(spark, f"{out}/sin_{run}") == restored
    assert published_attempt(spark, f"{out}/{BILLING_PERIODS[-1]}") == last

    logged = cells.collect()
    got = spark.read.parquet(f"{restored}/celdas").collect()
    written = [c for c in logged if c.periodo == run]
    again = {tuple(c[k] for k in CELL_KEY) for c in logged if c.periodo > run}
    assert written and Counter((*(c[k] for k in CELL_KEY), c.valor_anterior, c.revertido) for c in got) == Counter(
        (*(c[k] for k in CELL_KEY), c.valor_anterior, tuple(c[k] for k in CELL_KEY) not in again) for c in written
    )
    for table, key in ROW_KEYS.items():
        now, then = (spark.read.parquet(f"{folder}/{table}").collect() for folder in (last, restored))
        earlier = Counter((*(c[k] for k in key), c.valor_anterior) for c in got if c.tabla == table and c.revertido)
        touched = {k[:-1] for k in earlier}

        def split(rows, key=key, table=table, touched=touched):
            """Rows left alone, written values, and what else stands in their rows."""
            alone, values, others = Counter(), Counter(), Counter()
            for r in rows:
                at = tuple(r[k] for k in key)
                if at not in touched:
                    alone[tuple(r)] += 1
                    continue
                column = WRITTEN[table][r.cod_conc if table == "factura_det" else None]
                values[(*at, r[column])] += 1
                others[tuple(v for name, v in r.asDict().items() if name != column)] += 1
            return alone, values, others

        (alone, current, others), (alone_then, values, others_then) = split(now), split(then)
        assert (alone, others) == (alone_then, others_then)
        assert values == earlier
        assert current == Counter((*(c[k] for k in key), c.valor_actual) for c in got if c.tabla == table and c.revertido)


def test_cells_written_again_stay_as_they_are(spark):
    def cell(period, credit, old, new):
        return (period, "saldo_favor_cab", "valor", credit, 1, None, None, None, D(old), None if new is None else D(new))

    log = [cell(1, 10, 5, 4), cell(1, 11, 5, 4), cell(1, 12, 5, None), cell(2, 11, 4, 4), cell(3, 11, 4, 3), cell(3, 13, 9, 8)]
    cells = spark.createDataFrame(log, "periodo int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CELL_SCHEMA))
    got = {r.cod_sfav: (r.valor_actual, r.revertido) for r in reversible_cells(cells, 1, (2, 3)).collect()}
    assert got == {10: (4, True), 11: (3, False), 12: (None, True)}
    got = {r.cod_sfav: (r.valor_actual, r.revertido) for r in reversible_cells(cells, 3, ()).collect()}
    assert got == {11: (3, True), 13: (8, True)}
