"""Jobs without reference SQL, checked against small Python brute-force versions."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventsmith.operators import approx, graphs, network, sessions
from eventsmith.plans import explore, web


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def events(spark, root):
    return web.events_of(spark, root)


def python_sessions(rows):
    by_user = defaultdict(list)
    for r in rows:
        if r["user_id"] and r["time_stamp"] is not None:
            by_user[(r["site_id"], r["user_id"])].append((r["time_stamp"], r["url"], r["clicks"]))
    out, moves = Counter(), Counter()
    for (site, user), evs in by_user.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        start = prev = None
        count = clicks = 0
        for i, (ts, url, ck) in enumerate(evs):
            if prev is not None and ts - prev <= 1800:
                moves[(site, evs[i - 1][1], url)] += 1
                count += 1
                clicks += ck
            else:
                if prev is not None:
                    out[(site, user, start, prev, count, clicks)] += 1
                start, count, clicks = ts, 1, ck
            prev = ts
        out[(site, user, start, prev, count, clicks)] += 1
    return out, moves


@pytest.mark.parametrize("bucket_seconds", [3600, 300])
def test_sessions_and_transitions(events, bucket_seconds):
    expected_sessions, expected_moves = python_sessions(events.collect())
    got = Counter(tuple(r) for r in sessions.sessionize(events, bucket_seconds=bucket_seconds).collect())
    assert got == expected_sessions
    moves = Counter()
    for r in sessions.session_transitions(events, bucket_seconds=bucket_seconds).collect():
        moves[(r["site_id"], r["from_url"], r["to_url"])] += r["transitions"]
    assert moves == expected_moves


@pytest.mark.parametrize("bucket_ms", [86_400_000, 600_000])
def test_handover_pairs(spark, root, bucket_ms):
    enriched = network.enrich_events(
        spark.read.parquet(f"{root}/network_events.parquet"),
        spark.read.parquet(f"{root}/reason_codes.parquet"),
        spark.read.parquet(f"{root}/cell_sites.parquet"),
    )
    tuples = {tuple(r) for r in enriched.select("user_id_seq", "event_time", "event_id", "cell_id").collect()}
    by_user = defaultdict(list)
    for u, t, e, c in tuples:
        by_user[u].append((t, e, c))
    expected = Counter()
    for evs in by_user.values():
        evs.sort()
        for a, b in zip(evs, evs[1:]):
            if a[2] != b[2]:
                expected[(a[2], b[2])] += 1
    got = {(r[0], r[1]): r[2] for r in network.cell_handover_pairs(enriched, bucket_ms=bucket_ms).collect()}
    assert got == dict(expected)


def test_ip_components(spark, root, events):
    rows = events.filter(F.col("user_id") != "").select("site_id", "user_id", "ipaddress").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(("u", r["site_id"], r["user_id"])), find(("ip", r["ipaddress"]))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for r in rows:
        groups[find(("u", r["site_id"], r["user_id"]))].append((r["site_id"], r["user_id"]))
    expected = {}
    for members in groups.values():
        members = sorted(set(members), key=lambda m: (m[0].encode(), m[1].encode()))
        for m in members:
            expected[m] = (members[0][0], members[0][1], len(members))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in explore.user_ip_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_dense_solution(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in graphs.pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] else 1.0 / n
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_approximations_within_bounds(spark, root, events):
    exact = {(r[0], r[1]): r[2] for r in web.site_daily_unique_users(spark, root).select("site_id", "day", "users").collect()}
    approx_rows = {(r[0], r[1]): r[2] for r in approx.approx_site_daily_users(events).collect()}
    assert set(approx_rows) == set(exact)
    for key, n in exact.items():
        assert abs(approx_rows[key] - n) <= max(1, 0.1 * n)

    clicks = defaultdict(list)
    for r in events.select("site_id", "clicks").collect():
        clicks[r[0]].append(r[1])
    for r in approx.approx_clicks_quantiles(events).collect():
        values = sorted(clicks[r["site_id"]])
        n = len(values)
        assert r["events"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - q * n) <= max(1, 0.01 * n) for p in positions)

    total = events.count()
    counts = Counter(r[0] for r in events.select("url").collect())
    got = {r[0]: r[1] for r in approx.heavy_hitter_urls(events).collect()}
    for url, c in counts.items():
        if c >= 0.01 * total:
            assert url in got
        if c < 0.005 * total:
            assert url not in got
    for url, c in got.items():
        assert abs(c - counts[url]) <= 0.001 * total


def test_sample_is_bernoulli_subset(spark, root, events):
    rows = Counter(tuple(r) for r in events.collect())
    sample = explore.sampled_web_events(spark, root)
    picked = Counter(tuple(r) for r in sample.collect())
    assert all(picked[k] <= rows[k] for k in picked)
    n = sum(rows.values())
    assert abs(sum(picked.values()) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    lines = events.withColumn("line", F.monotonically_increasing_id()).cache()
    samples = [approx.hashed_sample(lines.repartition(n), ["line"], 0.1) for n in (2, 5)]
    assert samples[0].exceptAll(samples[1]).count() == 0 < samples[0].count() == samples[1].count()


def test_forecast_beats_zero_on_held_out_day(spark, data_root):
    from eventsmith.operators.forecast import forecast_next_day, hourly_counts

    # sf0.01: at the smallest scale most site-hours hold no event at all.
    events = web.events_of(spark, os.path.join(data_root, "sf0.01"))
    counts = hourly_counts(events)
    last = counts.select(F.max("day")).first()[0]
    import datetime as dt

    held_out = last - dt.timedelta(days=1)
    forecast = forecast_next_day(events.filter(F.to_date(F.timestamp_seconds("time_stamp")) <= held_out), as_of=held_out)
    actual = {(r[0], r[2]): r[3] for r in counts.filter(F.col("day") == last).collect()}
    pred = {(r[0], r[1].hour): r[2] for r in forecast.collect()}
    keys = set(actual) | set(pred)
    # Squared error: the seasonal mean targets the expected count, not the median.
    err_model = sum((pred.get(k, 0.0) - actual.get(k, 0)) ** 2 for k in keys)
    err_zero = sum(v**2 for v in actual.values())
    assert err_model <= err_zero


def test_events_local_day(spark, data_root):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from eventsmith.plans import network as network_jobs

    root = os.path.join(data_root, "sf0.01")
    expected = Counter()
    for r in spark.read.parquet(f"{root}/network_events.parquet").select("event_time", "time_zone").collect():
        if r["event_time"] is None:
            continue
        zone = "America/New_York" if r["time_zone"] in ("EDT", "EST") else r["time_zone"]
        try:
            tz = ZoneInfo(zone) if zone else None
        except (ValueError, KeyError):
            tz = None
        instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=r["event_time"])
        expected[(zone, instant.astimezone(tz).date() if tz else None)] += 1
    got = {(r[0], r[1]): r[2] for r in network_jobs.events_local_day(spark, root).collect()}
    assert got == dict(expected)


def test_drop_folder_ingest_and_layouts(spark, data_root):
    import csv
    import gzip
    import io
    import re

    from eventsmith.plans import deliveries as jobs

    root = os.path.join(data_root, "sf0.01")
    names = ["SITE_ID", "USER_ID", "URL", "TIMESTAMP", "WINDOW_SIZE", "USER_AGENT", "LANGUAGE", "IPADDRESS",
             "TOOL_BEHAV_DATA", "CLICKS"]

    def as_int(text):
        if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        value = int(text)
        return value if -(2**31) <= value < 2**31 else None

    expected_rows, expected_layouts = Counter(), {}
    for r in spark.read.parquet(f"{root}/drop_files.parquet").collect():
        path, source = r["file_path"], r["data_source"]
        rest = path[len(source) + 1:] if path.startswith(source + "/") else None
        if not rest or "/" in rest or path.endswith(".") or not path.endswith(".csv.gz"):
            continue
        records = [rec for rec in csv.reader(io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(r["content"])),
                                                            encoding="utf-8", newline="")) if rec]
        header, data = records[0], records[1:]
        if any(n not in header for n in names):
            layout = "missing_columns"
        elif any(h not in names for h in header):
            layout = "extra_columns"
        else:
            layout = "standard" if header == names else "reordered"
        rejected = 0
        for rec in data:
            if layout == "missing_columns":
                rejected += 1
                continue
            value = {n: rec[header.index(n)] for n in names}
            ws, ck = as_int(value["WINDOW_SIZE"]), as_int(value["CLICKS"])
            if ws is None or ck is None:
                rejected += 1
                continue
            expected_rows[(path, value["SITE_ID"], value["USER_ID"], value["URL"], ws, ck)] += 1
        expected_layouts[path] = (",".join(header), layout, len(data), rejected)
    got = Counter(
        (r["file_path"], r["site_id"], r["user_id"], r["url"], r["window_size"], r["clicks"])
        for r in jobs.drop_folder_ingest(spark, root).collect()
    )
    assert got == expected_rows
    layouts = {r[0]: tuple(r[1:]) for r in jobs.drop_file_layouts(spark, root).collect()}
    assert layouts == expected_layouts
