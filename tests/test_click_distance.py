"""Click distances against a plain breadth-first search over sorted sessions."""

import os
import re
from collections import Counter, defaultdict

import pytest

from eventsmith.operators.click_distance import click_distances
from eventsmith.plans import web


def expected(rows):
    users, starts, links, pages = defaultdict(list), defaultdict(Counter), defaultdict(set), set()
    for site, user, at, url in rows:
        if user and at is not None:
            users[site, user].append((at, url))
    for (site, _), events in users.items():
        events.sort()
        last = None
        for at, url in events:
            page = re.match("[^?#]*", url)[0]
            pages.add((site, page))
            if last is None or at - last[0] > 1800:
                starts[site][page] += 1
            else:
                links[site, last[1]].add(page)
            last = at, page
    found = {}
    for site, counts in starts.items():
        todo = [min(counts, key=lambda page: (-counts[page], page))]
        found[site, todo[0]] = 0
        for page in todo:
            for after in links[site, page]:
                if (site, after) not in found:
                    found[site, after] = found[site, page] + 1
                    todo.append(after)
    return {(*page, found.get(page)) for page in pages}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_feed(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = web.events_of(spark, root).select("site_id", "user_id", "time_stamp", "url").collect()
    got = web.url_click_distance(spark, root).collect()
    assert len(got) == len({r[:2] for r in got}) and {tuple(r) for r in got} == expected([tuple(r) for r in rows])


def test_long_chains_loops_and_cut_off_pages(spark):
    # Visits made up for the test: a chain of single clicks, a way back, and a page that only starts sessions.
    rows = [("s", f"u{i}", t, f"/{i + t:02}?x={t}") for i in range(25) for t in range(2)]
    rows += [("s", f"v{i}", 9, "/00#top") for i in range(3)] + [("s", "w", 5, "/24"), ("s", "w", 6, "/00"), ("s", "z", 7, "/alone"), ("t", "u", 1, "")]
    events = spark.createDataFrame([(*r, 1) for r in rows], "site_id STRING, user_id STRING, time_stamp INT, url STRING, clicks INT")
    got = {tuple(r) for r in click_distances(events).collect()}
    assert got == expected(rows) and ("s", "/25", 25) in got and ("s", "/alone", None) in got
