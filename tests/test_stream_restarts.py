"""Restarts of stream jobs on the same checkpoint (feed lines made up for the test)."""

import os
import tempfile

from eventsmith.streaming import feeds

LINE = "s1,u{u},/p{u},2024-03-01 10:0{m}:00,800,agent,en,192.0.2.1,t,{c}\n"


def land(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("".join(lines))


def test_dedup_restart_writes_each_event_once(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    a, b = LINE.format(u=1, m=1, c=1), LINE.format(u=2, m=2, c=2)
    land(feed, "a.txt", [a, a, " " + b])

    def run():
        feeds.start_dedup_web_events(spark, feed, f"{work}/out", f"{work}/chk", available_now=True).awaitTermination()
        return sorted(r["user_id"] for r in spark.read.parquet(f"{work}/out").collect())

    assert run() == ["u1"]
    land(feed, "b.txt", [a, b, b.replace("s1,", " s1 ,")])
    assert run() == ["u1", "u2"]
    assert run() == ["u1", "u2"]


def test_dedup_keeps_no_more_stores_than_cores(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    land(feed, "a.txt", [LINE.format(u=1, m=1, c=1)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run = feeds.start_dedup_web_events(spark, feed, f"{work}/out", f"{work}/chk", available_now=True)
        run.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = run.recentProgress[0]["stateOperators"][0]["numStateStoreInstances"]
    assert 0 < stores <= spark.sparkContext.defaultParallelism


def test_window_counts_resume_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    land(feed, "a.txt", [LINE.format(u=1, m=1, c=3), LINE.format(u=2, m=7, c=4)])

    def run():
        feeds.start_site_window_counts(spark, feed, f"{work}/table", f"{work}/chk", available_now=True).awaitTermination()
        return sorted((str(r["window_start"]), r["events"], r["clicks"]) for r in feeds.site_window_counts(spark, f"{work}/table").collect())

    assert run() == [("2024-03-01 10:00:00", 1, 3), ("2024-03-01 10:05:00", 1, 4)]
    # A late line for the first window arrives in a later file.
    land(feed, "b.txt", [LINE.format(u=3, m=2, c=5)])
    assert run() == [("2024-03-01 10:00:00", 2, 8), ("2024-03-01 10:05:00", 1, 4)]
    assert run() == [("2024-03-01 10:00:00", 2, 8), ("2024-03-01 10:05:00", 1, 4)]
