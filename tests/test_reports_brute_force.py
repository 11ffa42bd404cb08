"""Reports without reference SQL, checked against small Python versions over the same tables."""

import os
from collections import Counter, defaultdict

import pytest

from eventsmith.plans import deliveries, explore, network, web


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_geo_bin_density(spark, root):
    # A cell may have several positions, so bins are looked up by both.
    key = ("cell_id", "latitude", "longitude")
    bins = {tuple(str(r[k]) for k in key): r["geo_cell"] for r in network.cell_geo_bins(spark, root).collect()}
    events, cells = Counter(), defaultdict(set)
    for r in network.enriched(spark, root).select(*key).collect():
        geo_cell = bins[tuple(str(v) for v in r)]
        events[geo_cell] += 1
        cells[geo_cell].add(r["cell_id"])
    got = {r["geo_cell"]: (r["events"], r["cells"]) for r in network.geo_bin_event_density(spark, root).collect()}
    assert got == {g: (n, len(cells[g])) for g, n in events.items()}


def test_cell_subscribers_within_bounds(spark, root):
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{root}/network_events.parquet").select("cell_id", "user_id_seq").collect():
        if r["cell_id"] is not None:
            exact[r["cell_id"]] |= {r["user_id_seq"]} - {None}
    got = dict(map(tuple, explore.approx_cell_subscribers(spark, root).collect()))
    assert set(got) == set(exact)
    assert all(abs(got[c] - len(users)) <= max(1, 0.1 * len(users)) for c, users in exact.items())


def test_service_areas_hold_every_located_cell(spark, root):
    cells = network.cell_dimension(spark, root).collect()
    located = Counter(
        (r["cell_id"], r["latitude"], r["longitude"])
        for r in cells
        if abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180
    )
    rows = explore.cell_location_clusters(spark, root).collect()
    assert Counter((r["cell_id"], r["latitude"], r["longitude"]) for r in rows) == located
    centres = defaultdict(set)
    for r in rows:
        centres[r["area"]].add((r["area_latitude"], r["area_longitude"]))
    assert all(len(c) == 1 for c in centres.values())


def test_visit_counts(spark, root):
    visits, urls = Counter(), defaultdict(set)
    for site, user, url in deliveries.visit_batch_etl(spark, root).collect():
        visits[site, user] += 1
        urls[site, user].add(url)
    got = {(r[0], r[1]): (r[2], r[3]) for r in deliveries.visit_counts_per_site_user(spark, root).collect()}
    assert got == {key: (n, len(urls[key])) for key, n in visits.items()}


def test_event_store_holds_each_event_once_with_its_copies(spark, root):
    inputs = [
        web.web_feed_batch_etl(spark, root),
        deliveries.drop_folder_ingest(spark, root).drop("file_path"),
        deliveries.visit_web_events(spark, root),
    ]
    expected = defaultdict(lambda: [0, 0, 0])
    for i, events in enumerate(inputs):
        for row in events.collect():
            expected[tuple(row)][i] += 1
    rows = deliveries.web_event_store(spark, root).collect()
    assert len(rows) == len(expected)
    assert {tuple(r)[:10]: list(r)[11:] for r in rows} == dict(expected)
