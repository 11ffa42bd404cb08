"""Storing events so that a query for a time or a place reads few files.

A dataset sorted by time alone makes a query for a place read every file, and the
other way round. Here each column's values are cut into as many slices of equally many rows,
and a tile is what shares its slice of every column. A query then reads the tiles
of one slice, whichever column it asks for. Each tile has files of its own, so the least and greatest
values that Parquet keeps for a file are those of its tile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SLICES = 4
TILE_ROWS = 5_000_000


def write_tiles(rows: DataFrame, columns: list[str], path: str) -> None:
    """Write ``rows`` as a new dataset in tiles by numeric ``columns``, of about ``TILE_ROWS`` rows each.

    There are ``LEAST_SLICES`` of each column at least. A tile that holds much more than others gets
    several files. Nulls are in the first slice and NaN in the last.
    """
    slices = max(LEAST_SLICES, round((rows.count() / TILE_ROWS) ** (1 / len(columns))))
    found = rows.approxQuantile(columns, [i / slices for i in range(1, slices)], 0.1 / slices)
    tile = F.lit(0)
    for name, bounds in zip(columns, found):
        place = reduce(lambda n, bound: n + (F.col(name) > bound).cast("int"), bounds, F.lit(0))
        tile = tile * slices + F.coalesce(place, F.lit(0))
    rows.withColumn("tile", tile).hint("rebalance", "tile").write.partitionBy("tile").parquet(path)
