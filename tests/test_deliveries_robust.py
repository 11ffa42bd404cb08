import gzip

from eventsmith.operators import deliveries
from eventsmith.operators.forecast import forecast_next_day
from eventsmith.operators.network import events_per_local_day
from eventsmith.sources.files import CSV_FIELDS

HEADER = ",".join(CSV_FIELDS)


def test_long_fields_stray_bytes_and_cut_files(spark):
    # Deliberately odd deliveries, made up for the test.
    long = f"{HEADER}\r\ns1,u1,/{'x' * 200_000},2024-03-01,800,ag,de,192.0.2.1,t,3\r\n"
    latin = f"{HEADER}\r\ns2,café,/a,2024-03-01,800,ag,de,192.0.2.1,t,3\r\ns2,u,/a,2024-03-01,x,ag,de,192.0.2.1,t,3\r\n"
    files = [
        ("f/long.csv.gz", gzip.compress(long.encode())),
        ("f/latin.csv.gz", gzip.compress(latin.encode("latin-1"))),
        ("f/cut.csv.gz", gzip.compress(long.encode())[:-20]),
    ]
    frame = spark.createDataFrame([(path, bytearray(data)) for path, data in files], "file_path string, content binary")
    events = {r.site_id: r for r in deliveries.csv_events(frame).collect()}
    assert len(events["s1"].url) == 200_001 and events["s2"].user_id == "caf�"
    rejects = {tuple(r) for r in deliveries.csv_rejects(frame).collect()}
    assert rejects == {("f/cut.csv.gz", None, "unreadable"), ("f/latin.csv.gz", 2, "bad_integer")}


def test_local_days_of_odd_zones(spark):
    evening = 1_709_233_200_000  # 2024-02-29 19:00 UTC
    zones = ["+05:07", "+04:30", "+25:00", "UTC+99", "est", "", None, "Asia/Tokyo", "no/where"]
    rows = spark.createDataFrame([(evening, zone) for zone in zones], "event_time long, time_zone string")
    days = {r.zone: r.local_date and r.local_date.isoformat() for r in events_per_local_day(rows).collect()}
    assert days == dict.fromkeys(zones) | {"+05:07": "2024-03-01", "+04:30": "2024-02-29", "Asia/Tokyo": "2024-03-01"}


def test_new_site_is_forecast_at_its_own_level(spark):
    events = spark.createDataFrame([("s", 1_709_233_200)] * 700, "site_id string, time_stamp int")
    got = {r.forecast_hour.hour: r.events_forecast for r in forecast_next_day(events).collect()}
    assert got == dict.fromkeys(range(24), 0.0) | {19: 700.0}
