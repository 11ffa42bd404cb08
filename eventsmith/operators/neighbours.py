"""Nearest cells of each cell, as a starting point for handover planning.

Cells lie on the unit sphere, cut into cubes. Each cell looks at the cubes
around its own, which hold everything within one cube side. Cells that find
too few others there look again among cubes four times as wide, so dense areas
are settled by short looks and only remote cells look far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsmith.operators.lookups import sized_broadcast
from eventsmith.tables import shared_dir

EARTH_KM = 6371.0
# Side of the first cubes on the unit sphere: about 100 metres.
FIRST_SIDE = 2.0**-16


def _positions(cells: DataFrame) -> DataFrame:
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return (
        cells.filter(on_earth)
        .select("cell_id", lat.alias("lat"), lng.alias("lng"))
        .distinct()
        .select("*", F.array(F.cos("lat") * F.cos("lng"), F.cos("lat") * F.sin("lng"), F.sin("lat")).alias("point"))
    )


def _cube(side: float, steps: list[Column] | None = None) -> Column:
    steps = steps or [F.lit(0)] * 3
    return F.struct(*[(F.floor(F.col("point")[i] / side) + step).alias(f"c{i}") for i, step in enumerate(steps)])


def _distance_km() -> Column:
    """Great-circle distance between the positions ``lat, lng`` and ``other_lat, other_lng``."""
    half = F.sin((F.col("other_lat") - F.col("lat")) / 2) ** 2
    half += F.cos("lat") * F.cos("other_lat") * F.sin((F.col("other_lng") - F.col("lng")) / 2) ** 2
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * 2 * EARTH_KM


def nearest_cells(cells: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other cells of each: ``cell_id, rank, neighbour_id, distance_km``.

    A cell with several positions counts by the nearest of them. Cells at equal
    distance are ranked by id. Positions off the globe or NaN are left out.
    """
    shared_dir(cells.sparkSession)
    seekers = positions = _positions(cells).checkpoint()
    # Of the cells at one position, only the first k + 1 ids can be among anyone's k nearest.
    at_position = F.row_number().over(Window.partitionBy("lat", "lng").orderBy("cell_id"))
    others = positions.withColumn("n", at_position).filter(F.col("n") <= k + 1).select(
        F.col("cell_id").alias("neighbour_id"), F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), "point"
    )
    others = others.checkpoint()
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    order = Window.partitionBy("cell_id").orderBy("distance_km", "neighbour_id")
    found, side = [], FIRST_SIDE
    while True:
        whole = side >= 2  # cubes this wide hold the whole sphere
        around = seekers
        for name in ("i", "j", "l"):
            around = around.withColumn(name, F.explode(steps))
        around = around.select("cell_id", "lat", "lng", _cube(side, [F.col(c) for c in ("i", "j", "l")]).alias("cube"))
        near = around.join(sized_broadcast(others.withColumn("cube", _cube(side)).drop("point")), "cube").filter(
            F.col("cell_id") != F.col("neighbour_id")
        )
        pairs = near.groupBy("cell_id", "neighbour_id").agg(F.min(_distance_km()).alias("distance_km"))
        if not whole:
            # An arc is never shorter than its chord, so all within this distance are at hand.
            pairs = pairs.filter(F.col("distance_km") <= side * EARTH_KM)
        ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).checkpoint()
        if whole:
            found.append(ranked)
            break
        settled = ranked.filter(F.col("rank") == k).select("cell_id")
        found.append(ranked.join(settled, "cell_id", "left_semi"))
        seekers = seekers.join(settled, "cell_id", "left_anti").checkpoint()
        if seekers.isEmpty():
            break
        side *= 4
    return reduce(DataFrame.union, found).select("cell_id", "rank", "neighbour_id", "distance_km")
