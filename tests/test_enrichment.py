"""Lookups read from CSV and JSON Lines, and enrichment edge cases (rows made up for the test)."""

import json
import math
import os

from eventsmith.operators import network
from eventsmith.operators.lookups import flatten_cells, read_cell_json, read_reason_csv
from eventsmith.operators.network import ENRICHED_COLUMNS, enrich_events

EVENTS = "event_id bigint, reason_code int, cell_id int, event_time bigint, user_id_seq bigint, " \
         "subscriber string, srnti int, technology string, time_zone string"


def write_lookups(folder):
    with open(os.path.join(folder, "reasons.csv"), "w") as f:
        f.write("REASON_CODE,REASON_NAME\n1,call\n2,sms\n2,sms_again\n3,\n")
    cells = [
        {"cellId": "10", "rncId": 7, "trueServingCoverageArea": {"longitude": "1.5", "latitude": "2.5", "semimajor": "30"}},
        {"cellId": "11", "rncId": 8, "trueServingCoverageArea": {"longitude": "1.0", "latitude": "NaN"}},
        {"cellId": "12", "rncId": None, "trueServingCoverageArea": {"longitude": "1.0", "latitude": "n/a"}},
        {"cellId": "C-13", "rncId": 9, "trueServingCoverageArea": {"longitude": "1.0", "latitude": "1.0"}},
        {"cellId": "14", "rncId": 9, "trueServingCoverageArea": None},
        {"cellId": "10", "rncId": 70, "trueServingCoverageArea": {"longitude": "-1e1", "latitude": ".5", "semimajor": "x"}},
    ]
    with open(os.path.join(folder, "cells.json"), "w") as f:
        f.write("\n".join(json.dumps(c) for c in cells) + "\n")


def test_enrichment_cases(spark, scratch):
    write_lookups(scratch)
    reasons = read_reason_csv(spark, os.path.join(scratch, "reasons.csv"))
    cells = read_cell_json(spark, os.path.join(scratch, "cells.json"))
    flat = sorted(tuple(r) for r in flatten_cells(cells).collect())
    assert [r[:2] for r in flat] == [(10, 7), (10, 70), (11, 8)]
    events = spark.createDataFrame(
        [
            (1, 1, 10, 1000, 5, "s", 1, "LUCENT_LTE", "UTC"),   # two cells with id 10
            (2, 2, 11, 1000, 5, "s", 1, None, None),            # two causes with code 2
            (3, 99, 11, 1000, 5, "s", 1, None, None),           # unknown cause: kept, null name
            (4, None, 11, 1000, 5, "s", 1, None, None),         # null cause: kept
            (5, 1, 12, 1000, 5, "s", 1, None, None),            # cell without latitude: dropped
            (6, 1, None, 1000, 5, "s", 1, None, None),          # null cell: dropped
            (7, 1, 10, None, 5, "s", 1, None, None),            # no time: dropped
            (8, 1, 10, 1000, None, "s", 1, None, None),         # no subscriber: dropped
            (9, 3, 11, 1000, 5, "s", 1, None, None),            # cause with a null name
        ],
        EVENTS,
    )
    out = enrich_events(events, reasons, cells)
    assert out.columns == ENRICHED_COLUMNS
    rows = out.collect()
    by_event = {}
    for r in rows:
        by_event.setdefault(r["event_id"], []).append(r)
    assert sorted(by_event) == [1, 2, 3, 4, 9]
    assert sorted(r["rncId"] for r in by_event[1]) == [7, 70]
    assert sorted(r["establishcause"] for r in by_event[2]) == ["sms", "sms_again"]
    assert by_event[3][0]["establishcause"] is None and by_event[4][0]["establishcause"] is None
    assert math.isnan(by_event[2][0]["latitude"]) and by_event[2][0]["accuracy"] is None
    accuracy = {r["rncId"]: r["accuracy"] for r in by_event[1]}
    assert accuracy == {7: 30.0, 70: None}


def test_zone_names_with_white_space_have_no_local_day(spark):
    zones = ["UTC", " UTC", "UTC ", "\tUTC", "UTC\n", "", " ", None, "est", "EST"]
    events = spark.createDataFrame([(z, 1_709_251_200_000) for z in zones], "time_zone STRING, event_time BIGINT")
    dated = {r.zone for r in network.events_per_local_day(events).where("local_date IS NOT NULL").collect()}
    assert dated == {"UTC", "America/New_York"}
