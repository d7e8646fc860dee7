"""Values carried over very large groups, trips of events and payments, against small models."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tally.operators.carry import carry_forward
from tally.operators.settlement import settle
from tally.operators.trips import assign_trips, with_trip_ids
from tally.sources.tables import INVOICE_HEADERS, SCHEDULES


def test_values_are_carried_over_many_blocks_of_one_group(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.choice([None] * 9 + [i]), "x") for g, n in ((1, 900), (2, 3), (None, 5)) for i in range(n)]
    want, last = set(), {}
    for group, i, value, other in rows:
        last[group] = value if value is not None else last.get(group)
        want.add((group, i, last[group] if group else None, other))
    df = spark.createDataFrame(rows, "g int, i int, v int, other string").repartition(5)
    assert {tuple(r) for r in carry_forward(df, "g", [F.col("i")], ["v"]).collect()} == want


def test_latest_departure_counts(spark):
    day = dt.datetime(2025, 1, 1)

    def hours(h):
        return day + dt.timedelta(hours=h)

    trips = [
        (1, "a", hours(1), hours(3), "CERRADA"), (2, "a", hours(1), None, "EN_CURSO"), (3, "a", hours(5), hours(6), "CANCELADA"),
        (4, "a", hours(8), hours(9), "CERRADA"), (5, "A", hours(2), None, "CERRADA"),
    ]
    events = [("a", hours(h), None) for h in (0, 1, 5, 8, 9, 10, 10)] + [(None, hours(5), None), ("a", None, None), ("b", hours(5), None)]
    table = spark.createDataFrame(events, "idvehiculo string, fecha timestamp_ntz, idprogramacion long")
    known = spark.createDataFrame([("a", hours(5), 77)], table.schema)
    found = assign_trips(table, spark.createDataFrame(trips, SCHEDULES))
    got = sorted((str(r.idvehiculo), str(r.fecha), r.viaje and r.viaje.idprogramacion, r.en_viaje) for r in found.collect())
    ids = [(None, False), (2, True), (2, True), (4, True), (4, True), (4, False), (4, False), (None, False), (None, False), (None, False)]
    assert got == sorted((str(v), str(at), *i) for (v, at, _), i in zip(events, ids, strict=True))
    whole = with_trip_ids(table.union(known), found)
    assert sorted(r.idprogramacion or 0 for r in whole.collect()) == [0] * 6 + [2, 2, 4, 4, 77]


def _pay(credits, invoices):
    """Payments made one after the other."""
    rows = []
    for prop in {c[0] for c in credits}:
        owed = [[peri, seq, total] for p, peri, seq, total in sorted(invoices) if p == prop]
        for p, credit, left in sorted(credits):
            while p == prop and left and owed:
                paid = min(left, owed[0][2])
                left, owed[0][2] = left - paid, owed[0][2] - paid
                rows.append((prop, credit, owed[0][0], owed[0][1], paid, left, owed[0][2]))
                if not owed[0][2]:
                    owed.pop(0)
    return rows


def test_credits_pay_the_oldest_invoices_first(spark):
    rng = random.Random(2)

    def amount():
        return Decimal(rng.randrange(1, 500)) / 100

    credits = [(p, 1000 * p + i, amount()) for p, n in ((1, 300), (2, 4), (3, 1)) for i in range(n)]
    invoices = [(p, 202501 + i % 12, i, amount()) for p, n in ((1, 250), (2, 9), (4, 2)) for i in range(n)]
    pending = [(s, p, a) for p, s, a in credits] + [(9001, 1, Decimal(0)), (9002, 2, None), (9003, 2, Decimal(-5)), (9004, None, Decimal(5))]
    headers = [(p, peri, seq, "A", total) for p, peri, seq, total in invoices]
    headers += [(2, 202501, 90, "I", Decimal(5)), (2, 202501, 91, "A", Decimal(-5)), (2, 202501, 92, "A", None)]
    got = settle(
        spark.createDataFrame(pending, "cod_sfav long, cod_pred long, pend_x_aplicar decimal(38,6)"),
        spark.createDataFrame(headers, INVOICE_HEADERS),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(_pay(credits, invoices))
