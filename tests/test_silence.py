"""Silent cells against a plain search over each cell's sorted events."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventsmith.operators.silence import HOUR_MS, silences
from eventsmith.streaming import silent_cells

SCHEMA = "event_id BIGINT, cell_id INT, event_time BIGINT"


def expected(rows):
    known = {i: (cell, at) for i, cell, at in rows if cell is not None and at is not None}
    by_cell = defaultdict(list)
    for cell, at in known.values():
        by_cell[cell].append(at)
    latest = max(at for _, at in known.values())
    found = set()
    for cell, times in by_cell.items():
        for at in set(times):
            later = min((t for t in times if t > at), default=None)
            before = sum(at - 24 * HOUR_MS < t <= at for t in times)
            if before >= 10 and (latest if later is None else later) - at > 6 * HOUR_MS:
                found.add((cell, at, later, before))
    return found


def made_up_events(seed):
    """Cells that send in bursts, some of them on full hours, with copies and nulls."""
    pick, rows = random.Random(seed), []
    for cell in range(12):
        at = pick.randrange(0, 30) * HOUR_MS
        for _ in range(pick.randrange(1, 9)):
            for _ in range(pick.randrange(1, 16)):
                at += pick.choice([0, 1, HOUR_MS // 2, HOUR_MS, 3 * HOUR_MS])
                rows.append((len(rows), cell, at))
            at += pick.choice([6 * HOUR_MS, 6 * HOUR_MS + 1, 7 * HOUR_MS, 40 * HOUR_MS])
    rows += pick.sample(rows, 20) + [(-1, None, 5), (-2, 3, None)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_silences_match_a_plain_search(spark, seed):
    rows = made_up_events(seed)
    got = [tuple(r) for r in silences(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows) and got


def test_stream_raises_alerts_and_corrects_them(spark, scratch):
    busy = [(i, 1, i * HOUR_MS // 2) for i in range(20)]
    last = busy[-1][2]
    turns = [busy, [(100, 2, last + 8 * HOUR_MS)], [(101, 1, last + 3 * HOUR_MS)], [(102, 1, last + 8 * HOUR_MS)]]
    raised = []
    for n, rows in enumerate(turns):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/turn={n}")
        events = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        silent_cells.start_silence_alerts(events, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        raised.append(silent_cells.raised_alerts(spark, f"{scratch}/out").select(F.count("*")).first()[0])
        now = {tuple(r) for r in silent_cells.silent_cells(spark, f"{scratch}/out").collect()}
        assert now == expected([row for part in turns[: n + 1] for row in part])
    assert raised == [0, 1, 1, 1]


def test_nothing_written_yet(spark, scratch):
    assert silent_cells.silent_cells(spark, f"{scratch}/none").count() == 0
