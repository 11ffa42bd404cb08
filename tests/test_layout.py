"""Events stored in tiles: nothing is lost, and a query for a day or an area reads few files."""

import math
import os
from collections import Counter, defaultdict

import pytest

from eventsmith.operators.layout import write_tiles
from eventsmith.plans import network

DAY_MS = 86_400_000


def share_read(rows, value, request):
    """Mean share of files whose range of each value meets a request, over all requests that have rows."""
    ranges, requests = defaultdict(list), set()
    for r in rows:
        values = value(r)
        if not any(map(math.isnan, values)):
            ranges[r.file].append(values)
            requests.add(tuple(request(v) for v in values))
    spans = [[(request(min(column)), request(max(column))) for column in zip(*found)] for found in ranges.values()]
    read = [sum(all(lo <= want <= hi for want, (lo, hi) in zip(wanted, span)) for span in spans) for wanted in requests]
    return sum(read) / len(read) / len({r.file for r in rows})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_read_few_files(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = network.network_event_layout(spark, root).collect()
    assert len({r.file for r in rows}) >= 16
    assert share_read(rows, lambda r: (r.event_time,), lambda v: v // DAY_MS) <= 0.5
    assert share_read(rows, lambda r: (r.latitude, r.longitude), math.floor) <= 0.5
    stored = Counter(str(tuple(r)[:-1]) for r in rows)
    assert stored == Counter(str(tuple(r)) for r in network.network_enrich_batch(spark, root).collect())


def test_odd_values(spark, scratch):
    rows = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0), (3.0, None), (3.0, 4.0), (3.0, 4.0)], "a DOUBLE, b DOUBLE")
    write_tiles(rows, ["a", "b"], f"{scratch}/tiles")
    assert spark.read.parquet(f"{scratch}/tiles").count() == 5
