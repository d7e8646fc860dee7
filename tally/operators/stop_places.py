"""Places where vehicles stop often: density clusters of stop positions.

Distances are compared in whole units of the eighth decimal, so results are exact. The map is
cut into squares so small that all stops of one square are near each other. A square with
enough stops is therefore dense as a whole, and a depot with millions of stops needs no
comparison within itself. Only the few stops of thin squares are compared with their surroundings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.constraints import valid_conformed
from tally.operators.linked_groups import linked_groups
from tally.sources.workdir import cut_lineage

#: Stops are near each other up to this distance, in units of 0.00000001.
NEAR = 1_000_000
#: Near stops, itself included, that make a stop dense.
LEAST_STOPS = 5
#: Side of a square; its diagonal is just below NEAR, and near stops are at most two squares apart.
_SIDE = 700_000
_AROUND = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]
#: Directions in which each square's outermost stops are tried first.
_DIRECTIONS = ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1), (1, -1), (-1, 1))


def _square(x: Column, y: Column) -> Column:
    def floor_div(v: Column) -> Column:
        return F.call_function("div", v - F.pmod(v, F.lit(_SIDE)), F.lit(_SIDE))

    return F.struct(floor_div(x).alias("i"), floor_div(y).alias("j"))


def _shifted(offsets: list[tuple[int, int]]) -> Column:
    """The squares at the given offsets from a row's own, one row each."""
    own = F.col("square")
    return F.explode(F.array(*[F.struct((own.i + i).alias("i"), (own.j + j).alias("j")) for i, j in offsets]))


def _near(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return (ax - bx) * (ax - bx) + (ay - by) * (ay - by) <= NEAR * NEAR


def _dense_positions(positions: DataFrame) -> DataFrame:
    """Positions (``x``, ``y``, ``square``, ``n`` stops) near which enough stops lie."""
    full = positions.groupBy("square").agg(F.sum("n").alias("_all"))
    sized = cut_lineage(positions.join(full, "square"))
    thin = sized.where(F.col("_all") < LEAST_STOPS).select(F.col("x").alias("_x"), F.col("y").alias("_y"), _shifted(_AROUND).alias("square"))
    dense = (
        thin.join(sized, "square")
        .where(_near(F.col("_x"), F.col("_y"), F.col("x"), F.col("y")))
        .groupBy("_x", "_y")
        .agg(F.sum("n").alias("_stops"))
        .where(F.col("_stops") >= LEAST_STOPS)
        .select(F.col("_x").alias("x"), F.col("_y").alias("y"))
    )
    thick = sized.where(F.col("_all") >= LEAST_STOPS).select("x", "y")
    return thick.unionByName(dense).withColumn("square", _square(F.col("x"), F.col("y")))


def _square_pairs(dense: DataFrame) -> DataFrame:
    """Pairs of squares with dense stops that could be near, and whether outermost stops already are."""
    x, y, at = F.col("x"), F.col("y"), F.struct("x", "y")
    outermost = [F.max_by(at, F.struct(i * x + j * y, at)).alias(f"_{n}") for n, (i, j) in enumerate(_DIRECTIONS)]
    squares = dense.groupBy("square").agg(*outermost)
    squares = cut_lineage(squares.select("square", F.array_distinct(F.array(*squares.columns[1:])).alias("edge")))
    later = [o for o in _AROUND if o > (0, 0)]
    pairs = squares.select(F.col("square").alias("a"), F.col("edge").alias("edge_a"), _shifted(later).alias("square")).join(squares, "square")
    linked = F.exists("edge_a", lambda p: F.exists("edge", lambda q: _near(p.x, p.y, q.x, q.y)))
    return pairs.select("a", F.col("square").alias("b"), linked.alias("linked"))


def _links_inside(dense: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs of squares of which any two dense stops are near.

    Square ``a`` lies left of ``b``, or below it in the same column. Of stops at one height only
    the one nearest to the other square counts, so each side shrinks before the comparison.
    """

    def side(name: str, nearest) -> DataFrame:
        stops = dense.withColumnRenamed("square", name).join(pairs, name)
        beside = F.col("a.i") != F.col("b.i")
        across, along = F.when(beside, F.col("x")).otherwise(F.col("y")), F.when(beside, F.col("y")).otherwise(F.col("x"))
        return stops.groupBy("a", "b", along.alias(f"along_{name}")).agg(nearest(across).alias(f"across_{name}"))

    met = side("a", F.max).join(side("b", F.min), ["a", "b"])
    near = _near(F.col("across_a"), F.col("along_a"), F.col("across_b"), F.col("along_b"))
    return met.where(near).select("a", "b").distinct()


def _square_groups(dense: DataFrame) -> DataFrame:
    """Squares that share a place, as ``square`` and ``place``; a square alone is missing.

    Pairs of squares whose outermost stops are not near are compared stop by stop only if no chain of
    other squares joins them already.
    """
    pairs = cut_lineage(_square_pairs(dense))
    first = linked_groups(pairs.where("linked").select("a", "b"))

    def group(name: str) -> DataFrame:
        return first.select(F.col("a").alias(name), F.col("b").alias(f"group_{name}"))

    rest = pairs.where("NOT linked").select("a", "b").join(group("a"), "a", "left").join(group("b"), "b", "left")
    apart = rest.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    more = cut_lineage(_links_inside(dense, apart))
    groups = first if more.isEmpty() else linked_groups(first.unionByName(more))
    return groups.select(F.col("a").alias("square"), F.col("b").alias("place"))


def stop_places(events: DataFrame, stop: str = "STOP") -> DataFrame:
    """One row per place where vehicles stop often, with its limits, stops and vehicles.

    Stops are valid events of kind ``stop`` with a position; repeated rows all count. A stop is
    dense if at least :data:`LEAST_STOPS` stops, itself included, lie within 0.01 of it. Dense stops
    share a place if a chain of dense stops joins them, each within 0.01 of the next. ``xpos`` and
    ``ypos`` are the position of the place's dense stop with the lowest ``xpos``, then ``ypos``. No stops give
    no rows.
    """
    found = valid_conformed(events).where((F.col("evento") == stop) & F.col("xpos").isNotNull() & F.col("ypos").isNotNull())
    units = [(F.col(c) * 100_000_000).cast("bigint").alias(n) for c, n in (("xpos", "x"), ("ypos", "y"))]
    per_vehicle = cut_lineage(found.groupBy(*units, "idvehiculo").agg(F.count(F.lit(1)).alias("n")))
    positions = per_vehicle.groupBy("x", "y").agg(F.sum("n").alias("n")).withColumn("square", _square(F.col("x"), F.col("y")))
    dense = cut_lineage(_dense_positions(positions))
    placed = dense.join(_square_groups(dense), "square", "left").select("x", "y", F.coalesce("place", "square").alias("place"))
    stops = per_vehicle.join(placed, ["x", "y"])
    by_vehicle = stops.groupBy("place", "idvehiculo").agg(
        F.sum("n").alias("n"), F.min(F.struct("x", "y")).alias("first"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )
    places = by_vehicle.groupBy("place").agg(
        F.min("first").alias("first"), F.max("x_max").alias("x_max"), F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max"),
        F.sum("n").alias("paradas"), F.count(F.lit(1)).alias("vehiculos"),
    )

    def position(units: Column, name: str) -> Column:
        return (units.cast("decimal(17,0)") * F.lit("0.00000001").cast("decimal(8,8)")).cast("decimal(16,8)").alias(name)

    return places.select(
        position(F.col("first.x"), "xpos"), position(F.col("first.y"), "ypos"), position(F.col("x_max"), "xpos_max"),
        position(F.col("y_min"), "ypos_min"), position(F.col("y_max"), "ypos_max"), "paradas", "vehiculos",
    )
