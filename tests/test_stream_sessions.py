"""Sessions, late lines and compaction of the feed stream (feed lines made up for the test)."""

import os
import tempfile

import pytest

from eventsmith.streaming import feeds

LINE = "s1,{user},/p,2024-03-01 {time}:00,800,agent,en,192.0.2.1,t,1\n"


@pytest.fixture()
def work():
    folder = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(folder, "feed"))
    return folder


def land(work, name, *times, user="u1"):
    with open(os.path.join(work, "feed", name), "w") as f:
        f.write("".join(LINE.format(user=user, time=t) for t in times))


def test_compaction_keeps_every_event_and_takes_new_ones(spark, work):
    def run():
        feeds.start_web_feed(
            spark, f"{work}/feed", f"{work}/events", f"{work}/chk", available_now=True, max_files_per_trigger=1
        ).awaitTermination()
        feeds.start_event_compaction(spark, f"{work}/events", f"{work}/table", f"{work}/chk2").awaitTermination()
        return feeds.compacted_events(spark, f"{work}/table")

    for name in "abc":
        land(work, f"{name}.txt", "10:00", "10:00", "xx:00")
    events = run()
    assert len(events.inputFiles()) == 2 < len(spark.read.parquet(f"{work}/events").inputFiles())
    assert sorted(str(r["day"]) for r in events.collect()) == ["2024-03-01"] * 6 + ["None"] * 3
    assert run().count() == 9
    land(work, "d.txt", "11:00")
    assert run().count() == 10


def test_compaction_gathers_the_events_of_streams_that_share_a_feed(spark, work):
    def run():
        for part in "ab":
            feeds.start_web_feed(
                spark, f"{work}/feed/{part}", f"{work}/events/{part}", f"{work}/chk/{part}", available_now=True
            ).awaitTermination()
        paths = [f"{work}/events/{part}" for part in "ab"]
        feeds.start_event_compaction(spark, paths, f"{work}/table", f"{work}/chk2").awaitTermination()
        return feeds.compacted_events(spark, f"{work}/table")

    for part in "ab":
        os.makedirs(f"{work}/feed/{part}")
        land(work, f"{part}/1.txt", "10:00", "10:00")
    events = run()
    assert events.count() == 4 and len(events.inputFiles()) == 1
    land(work, "b/2.txt", "11:00")
    assert run().count() == 5
