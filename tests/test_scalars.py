"""Column functions against known vectors, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from eventsmith.functions import scalars as S


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


LOCAL_TO_EPOCH = [
    ("2017-02-25 12:00:00", "UTC", 1488024000),
    ("2017-02-25 12:00:00", "America/New_York", 1488042000),
    ("2017-02-25T12:00:00.999", "UTC", 1488024000),
    ("2017-02-25", "UTC", 1487980800),
    ("2017-02-25T12:00:00+02:00", "America/New_York", 1488034800),
    ("2017-03-12 02:30:00", "America/New_York", 1489303800),
    ("2017-11-05 01:30:00", "America/New_York", 1509859800),
    ("2038-01-19 03:14:08", "UTC", -2147483648),
    ("25/02/2017", "UTC", None),
    ("junk", "UTC", None),
    ("", "UTC", None),
    ("2024", "UTC", None),
]


@pytest.mark.parametrize("text,tz,expected", LOCAL_TO_EPOCH)
def test_local_to_epoch(spark, ansi, text, tz, expected):
    assert one(spark, S.local_to_epoch(F.col("s"), tz), "s string", (text,)) == expected


@pytest.mark.parametrize(
    "ms,expected", [(1488024000999, 1488024000), (-1500, -1), (2147483648000, -2147483648), (None, None)]
)
def test_millis_to_epoch(spark, ansi, ms, expected):
    assert one(spark, S.millis_to_epoch("ms"), "ms bigint", (ms,)) == expected


@pytest.mark.parametrize(
    "zone,expected", [("EDT", "America/New_York"), ("EST", "America/New_York"), ("est", "est"), (None, None)]
)
def test_canonical_timezone(spark, zone, expected):
    assert one(spark, S.canonical_timezone("z"), "z string", (zone,)) == expected


@pytest.mark.parametrize(
    "tech,expected",
    [("LUCENT_LTE", 3), ("LUCENT_3G1X", 4), ("SAMSUNG_3G1X", 4), ("LUCENT_EVDO", 5), ("other", -1),
     ("lucent_lte", -1), (None, -1)],
)
def test_technology_code(spark, tech, expected):
    assert one(spark, S.technology_code("t"), "t string", (tech,)) == expected


@pytest.mark.parametrize(
    "lat,lng,expected",
    [(40.7128, -74.006, 266855192), (-33.8688, 151.2093, -221889776), (0.009, -0.009, 0),
     (0.29, 1.15, 1835122), (200.0, 0.0, 1310720000), (float("nan"), 1.0, 100), (None, 1.0, None)],
)
def test_geo_cell_id(spark, ansi, lat, lng, expected):
    assert one(spark, S.geo_cell_id("a", "b"), "a double, b double", (lat, lng)) == expected


def test_geo_cell_id_out_of_range_fails(spark):
    with pytest.raises(Exception):
        one(spark, S.geo_cell_id("a", "b"), "a double, b double", (327.68, 0.0))
    with pytest.raises(Exception):
        one(spark, S.geo_cell_id("a", "b"), "a double, b double", (float("inf"), 0.0))


@pytest.mark.parametrize(
    "rnc,cell,expected",
    [(1, 2, 65538), (1, 65536, 131072), (1, -1, 65535), (32767, 65536, -2147483648), (None, 1, None),
     (2**40 + 1, 2, 65538)],
)
def test_composite_cell_id(spark, ansi, rnc, cell, expected):
    assert one(spark, S.composite_cell_id("r", "c"), "r bigint, c int", (rnc, cell)) == expected


@pytest.mark.parametrize(
    "sub,srnti,expected",
    [("a", 1, -8463468982740278611), ("1", 23, 2318431741638412123), ("12", 3, 2318431741638412123),
     (None, 7, -7693255507955640856), ("a", None, None)],
)
def test_call_id(spark, sub, srnti, expected):
    assert one(spark, S.call_id("s", "n"), "s string, n int", (sub, srnti)) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("+7", 7), ("007", 7), ("-2147483648", -2147483648), ("", None), (" 1", None), ("1.5", None),
     ("2147483648", None), ("1e3", None), ("１", None), ("12\n", None)],
)
def test_try_parse_int(spark, ansi, text, expected):
    assert one(spark, S.try_parse_int("s"), "s string", (text,)) == expected


@pytest.mark.parametrize(
    "text,expected", [("1.5", 1.5), ("-2e3", -2000.0), (".5", 0.5), ("n/a", None), ("", None), (None, None),
                      ("Infinity", None), (" 1", None)],
)
def test_try_parse_number(spark, text, expected):
    assert one(spark, S.try_parse_number("s"), "s string", (text,)) == expected


def test_split_and_trim(spark):
    row = spark.createDataFrame([("\ta , b,,",)], "s string").select(
        S.split_fields("s").alias("f"), S.trim_field(F.get(S.split_fields("s"), 0)).alias("t")
    ).first()
    assert row["f"] == ["\ta ", " b"]
    assert row["t"] == "a"
