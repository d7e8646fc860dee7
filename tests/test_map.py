"""Events laid out by their place on the map, and places where vehicles stop, against small models."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally.operators.linked_groups import linked_groups
from tally.operators.map_layout import read_region, region_files, write_map_target
from tally.operators.stop_places import stop_places
from tally.sources.tables import TARGET_EVENTS

NOW = dt.datetime(2025, 1, 1)


def _events(spark, rows):
    """Made-up events from ``(vehicle, kind, x, y)``, with coordinates in units of the eighth decimal."""
    table = spark.createDataFrame(rows, "idvehiculo string, evento string, x long, y long")
    shaped = {c: (F.col(c) * Decimal("0.00000001")).cast("decimal(16,8)") for c in ("x", "y")}
    table = table.withColumns(shaped).withColumnsRenamed({"x": "xpos", "y": "ypos"})
    table = table.withColumns({"fecha": F.lit(NOW).cast("timestamp_ntz"), "fecha_insercion": F.lit(NOW).cast("timestamp_ntz")})
    return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TARGET_EVENTS])


def test_regions_share_no_row_and_open_few_files(spark, scratch):
    rng = random.Random(3)
    rows = [("a", "GPS", rng.randrange(-10**9, 10**9), rng.randrange(-10**9, 10**9)) for _ in range(3000)]
    # Positions on borders, far outside the ordered span, in one spot, and missing.
    rows += [("b", "GPS", x, y) for x in (-10**9, 0, 10**9) for y in (-10**9, 0, 10**9)] + [("c", "GPS", 9 * 10**15, 1)]
    rows += [("d", "GPS", 5, 5)] * 300 + [("e", "GPS", None, 5), ("e", "GPS", 5, None), ("e", "GPS", None, None)] * 50
    write_map_target(_events(spark, rows), scratch, rows_per_file=50)
    files = spark.read.parquet(f"{scratch}/archivos")
    assert files.agg(F.sum("filas")).first()[0] == len(rows)

    bounds = [Decimal(b) for b in (-(10**8), -10, -5, 0, 5, 10, 10**8)]
    found = []
    for x0, x1 in zip(bounds, bounds[1:]):
        for y0, y1 in zip(bounds, bounds[1:]):
            found += [(r.idvehiculo, int(r.xpos.scaleb(8)), int(r.ypos.scaleb(8))) for r in read_region(spark, scratch, x0, x1, y0, y1).collect()]
    assert sorted(found) == sorted((v, x, y) for v, _, x, y in rows if x is not None and y is not None)

    opened = region_files(spark, scratch, Decimal(-6), Decimal(-5), Decimal(-6), Decimal(-5))
    assert 1 <= len(opened) <= files.count() / 8
    with pytest.raises(ValueError):
        read_region(spark, scratch, Decimal(1), Decimal(1), Decimal(0), Decimal(1))


def _places(stops):
    """Places by comparing all pairs."""
    near = [[j for j, q in enumerate(stops) if (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= 10**12] for p in stops]
    dense = {i for i, found in enumerate(near) if len(found) >= 5}
    places = []
    while dense:
        place, reached = set(), [dense.pop()]
        while reached:
            i = reached.pop()
            place.add(i)
            new = dense.intersection(near[i])
            dense -= new
            reached += new
        at = [stops[i] for i in place]
        xs, ys = [x for _, x, _ in at], [y for _, _, y in at]
        places.append((*min((x, y) for _, x, y in at), max(xs), min(ys), max(ys), len(at), len({v for v, _, _ in at})))
    return sorted(places)


@pytest.mark.parametrize("spread", (4_000_000, 9_000_000, 25_000_000))
def test_places_match_comparing_all_stops(spark, spread):
    rng = random.Random(spread)
    stops = [(rng.choice("abc"), rng.randrange(-spread, spread), rng.randrange(-spread, spread)) for _ in range(700)]
    # A line of stops exactly one step apart, a ring around a full square, and repeated rows.
    stops += [("line", 10**9 + i * 10**6, -(10**9)) for i in range(30) for _ in range(2)]
    stops += [("gap", 2 * 10**9 + i * 1_000_001, 0) for i in range(4) for _ in range(5)]
    stops += stops[:40]
    rows = [(v, "STOP", x, y) for v, x, y in stops] + [("a", "GPS", 0, 0)] * 9 + [("a", "STOP", None, 0), (None, "STOP", 0, 0)] * 9
    got = stop_places(_events(spark, rows)).collect()
    columns = ("xpos", "ypos", "xpos_max", "ypos_min", "ypos_max")
    assert sorted((*(int(r[c].scaleb(8)) for c in columns), r.paradas, r.vehiculos) for r in got) == _places(stops)


def test_stops_that_only_meet_inside_their_squares_share_a_place(spark):
    # Each square's outermost stops lie far from the other square; two stops between them are exactly near.
    left = [(0, 0), (0, 699_999), (350_000, 350_000), (699_999, 0), (699_999, 699_999), (0, 350_000)]
    right = [(x + 1_350_000, y) for x, y in ((60_000, 0), (60_000, 699_999), (0, 350_000), (49_999, 349_000))]
    stops = [(f"v{i}", x, y) for i, (x, y) in enumerate(left + right + right)]
    got = stop_places(_events(spark, [(v, "STOP", x, y) for v, x, y in stops])).collect()
    assert sorted((int(r.xpos.scaleb(8)), r.paradas) for r in got) == sorted((p[0], p[5]) for p in _places(stops))


def test_no_stops_give_no_places(spark):
    assert stop_places(_events(spark, [("a", "GPS", 0, 0)])).collect() == []


def test_long_chains_and_hubs_are_grouped(spark):
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(100, 400)]
    hub = [(1000, i) for i in range(1001, 1300)]
    got = {tuple(r) for r in linked_groups(spark.createDataFrame(chain + hub + hub + [(7, 7)], "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(101, 401)} | {(i, 1000) for i in range(1001, 1300)}
