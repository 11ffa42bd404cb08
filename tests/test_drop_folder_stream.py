"""One-pass drop-folder ingest over real files (deliveries made up for the test)."""

import gzip
import os
import tempfile

from eventsmith.streaming import feeds

HEADER = "SITE_ID,USER_ID,URL,TIMESTAMP,WINDOW_SIZE,USER_AGENT,LANGUAGE,IPADDRESS,TOOL_BEHAV_DATA,CLICKS"


def deliver(folder, name, rows):
    text = HEADER + "\r\n" + "".join(r + "\r\n" for r in rows)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(gzip.compress(text.encode()))


def test_one_pass_then_only_new_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(work, "feed")
    os.makedirs(os.path.join(feed, "archive"))
    row = "s1,u{n},/a,2024-03-01 00:00:00,800,ag,en,192.0.2.1,t,{n}"
    deliver(feed, "a.csv.gz", [row.format(n=1), row.format(n=2), "s1,u3,/a,2024-03-01,8x,ag,en,ip,t,1"])
    deliver(feed, "B.CSV.GZ", [row.format(n=9)])
    deliver(os.path.join(feed, "archive"), "c.csv.gz", [row.format(n=8)])
    with open(os.path.join(feed, "notes."), "w") as f:
        f.write("not a delivery")

    def run():
        feeds.start_drop_folder_ingest(spark, feed, f"{work}/table", f"{work}/chk").awaitTermination()
        events = feeds.ingested_events(spark, f"{work}/table")
        return sorted(r["clicks"] for r in events.collect()), feeds.ingest_rejects(spark, f"{work}/table").count()

    assert run() == ([1, 2], 1)
    deliver(feed, "d.csv.gz", [row.format(n=4)])
    assert run() == ([1, 2, 4], 1)
    assert run() == ([1, 2, 4], 1)


def test_table_of_files_takes_hidden_names_and_reports_cut_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    body = gzip.compress((HEADER + "\r\ns1,u1,/a,2024-03-01 00:00:00,800,ag,en,192.0.2.1,t,1\r\n").encode())

    def run(files):
        rows = [(f"in/{name}", "in", content) for name, content in files]
        spark.createDataFrame(rows, feeds.DELIVERY_SCHEMA).write.mode("append").parquet(f"{work}/files")
        stream = feeds.read_delivery_table(spark, f"{work}/files")
        feeds.start_delivery_ingest(stream, f"{work}/table", f"{work}/chk").awaitTermination()
        events = sorted(r["file_path"] for r in feeds.ingested_events(spark, f"{work}/table").collect())
        return events, [tuple(r) for r in feeds.ingest_rejects(spark, f"{work}/table").collect()]

    cut = ("in/cut.csv.gz", None, "unreadable")
    assert run([(".a.csv.gz", body), ("cut.csv.gz", body[:-9])]) == (["in/.a.csv.gz"], [cut])
    assert run([("_b.csv.gz", body)]) == (["in/.a.csv.gz", "in/_b.csv.gz"], [cut])
