"""Admission, typing and rejection of web feed lines (lines are made up for the test)."""

import pytest

from eventsmith.operators.web_events import line_rejects, lenient_lines, web_events

BASE = "s1,u1,https://example.com/a,2017-02-25 12:00:00,1280,agent/1,en,192.0.2.1,scroll,3"


def variant(**change):
    fields = BASE.split(",")
    for i, v in change.items():
        fields[int(i[1:])] = v
    return ",".join(fields)


CASES = [
    (BASE, None),
    (" " + BASE, "indented"),
    ("\t" + BASE, None),
    (BASE + ",,", None),
    (BASE + ",extra", "field_count"),
    (variant(f5='"a (KHTML, like Gecko)"'), "field_count"),
    (variant(f9=""), "field_count"),
    (variant(f6=""), None),
    (variant(f3="junk"), None),
    (variant(f9=" "), "bad_integer"),
    (variant(f4=""), "bad_integer"),
    (variant(f4="1280x720"), "bad_integer"),
    (variant(f4="2147483648"), "bad_integer"),
    (variant(f4="１"), "bad_integer"),
    ("SITE_ID,USER_ID,URL,TIMESTAMP,WINDOW_SIZE,USER_AGENT,LANGUAGE,IPADDRESS,TOOL_BEHAV_DATA,CLICKS", "bad_integer"),
    ("", "empty"),
    (",,,,", "field_count"),
    (BASE + "\r", None),
]


@pytest.fixture()
def lines(spark):
    rows = [("f1", i + 1, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def test_reasons(lines):
    got = {r["line_no"]: r["reason"] for r in line_rejects(lines, keep=["line_no"]).collect()}
    expected = {i + 1: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == expected


def test_accepted_rows_and_types(lines):
    events = web_events(lines, keep=["line_no"]).collect()
    accepted = {i + 1 for i, (_, reason) in enumerate(CASES) if reason is None}
    assert {r["line_no"] for r in events} == accepted
    by_no = {r["line_no"]: r for r in events}
    assert by_no[1]["time_stamp"] == 1488024000 and by_no[1]["clicks"] == 3 and by_no[1]["window_size"] == 1280
    assert by_no[3]["site_id"] == "s1"
    assert by_no[8]["language"] == ""
    assert by_no[9]["time_stamp"] is None


def test_law_accepted_plus_rejected_is_input(lines):
    assert web_events(lines).count() + line_rejects(lines).count() == lines.count()


def test_lenient_keeps_bad_integers_as_null(lines):
    rows = {r["line_no"]: r for r in lenient_lines(lines, keep=["line_no"]).collect()}
    assert rows[12]["WINDOW_SIZE"] is None and rows[12]["CLICKS"] == 3
    assert 15 in rows


def test_strict_mode_fails(lines):
    with pytest.raises(Exception):
        web_events(lines, on_error="fail").collect()


def test_unknown_feed_is_refused(lines):
    with pytest.raises(ValueError):
        web_events(lines, source="site2")
