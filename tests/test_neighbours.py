"""Nearest cells compared with all distances worked out in Python."""

import os
from math import asin, cos, radians, sin, sqrt

import pytest

from eventsmith.operators.neighbours import nearest_cells
from eventsmith.plans import network

SCHEMA = "cell_id INT, latitude DOUBLE, longitude DOUBLE"


def km(a, b):
    (lat, lng), (lat2, lng2) = [tuple(map(radians, p)) for p in (a, b)]
    h = sin((lat2 - lat) / 2) ** 2 + cos(lat) * cos(lat2) * sin((lng2 - lng) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(h, 1)))


def check(cells, got):
    places = {}
    for cell, lat, lng in cells:
        if abs(lat) <= 90 and abs(lng) <= 180:
            places.setdefault(cell, set()).add((lat, lng))
    lists = {cell: [] for cell in places}
    for cell, rank, other, distance in sorted(map(tuple, got)):
        lists[cell].append((rank, other, distance))
    for cell, mine in places.items():
        near = sorted((min(km(a, b) for a in mine for b in theirs), other) for other, theirs in places.items() if other != cell)
        assert [r for r, _, _ in lists[cell]] == list(range(1, min(10, len(near)) + 1))
        assert [d for _, _, d in lists[cell]] == pytest.approx([d for d, _ in near[:10]], abs=1e-6)
        assert [o for _, o, d in lists[cell] if d == 0] == [o for d, o in near[:10] if d == 0]


def test_located_cells(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    cells = [(r["cell_id"], r["latitude"], r["longitude"]) for r in network.cell_dimension(spark, root).collect()]
    check(cells, network.cell_neighbour_list(spark, root).collect())


def test_shared_positions_date_line_and_poles(spark):
    # Cells made up for the test: a mast shared by many, cells across the date line, and odd coordinates.
    cells = [(n, 50.0, 8.0) for n in range(30)] + [(40, 0.0, 179.9999), (41, 0.0, -179.9999), (42, 90.0, 0.0)]
    cells += [(40, 50.0, 8.001), (43, float("nan"), 1.0), (44, 91.0, 0.0)]
    check(cells, nearest_cells(spark.createDataFrame(cells, SCHEMA)).collect())


def test_few_cells(spark):
    check([(1, 0.0, 0.0), (2, 0.0, 180.0)], nearest_cells(spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 180.0)], SCHEMA)).collect())
    assert nearest_cells(spark.createDataFrame([], SCHEMA)).count() == 0
