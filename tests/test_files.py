"""Gzip page-visit files and header CSV drop-folder files (contents made up for the test)."""

import gzip


from eventsmith.operators import deliveries


def files(spark, entries):
    return spark.createDataFrame(entries, "path string, content binary")


def test_page_visits(spark):
    text = "s1,u1,/a\ns1,u1,/a,x,y\r\ns1, u1 ,/a\rs1,u1,,x\nsite_id,user_id,url\ns1,u1,\ns1,u1\n"
    data = gzip.compress(text.encode())
    df = files(spark, [("part.dat", bytearray(data)), ("plain.dat", bytearray(b"s1,u1,/a\n")),
                       ("cut.gz", bytearray(data[:-6]))])
    visits = sorted(tuple(r) for r in deliveries.page_visits(df).collect())
    assert visits == sorted([("s1", "u1", "/a"), ("s1", "u1", "/a"), ("s1", " u1 ", "/a"), ("s1", "u1", ""),
                             ("site_id", "user_id", "url")])
    rejects = sorted((r["path"], r["line_no"] or 0, r["reason"]) for r in deliveries.visit_rejects(df).collect())
    assert rejects == [("cut.gz", 0, "unreadable"), ("part.dat", 6, "short_line"), ("part.dat", 7, "short_line"),
                       ("plain.dat", 0, "unreadable")]


HEADER = "SITE_ID,USER_ID,URL,TIMESTAMP,WINDOW_SIZE,USER_AGENT,LANGUAGE,IPADDRESS,TOOL_BEHAV_DATA,CLICKS"


def csv_gz(text):
    return bytearray(gzip.compress(text.encode()))


def test_header_csv_binding(spark):
    standard = HEADER + '\r\ns1,u1,/a,2017-02-25 12:00:00,1280,"a (KHTML, like Gecko)",,192.0.2.1,"say ""hi""\r\nthere",3\r\n\r\n'
    reordered = "CLICKS,SESSION_ID,SITE_ID,USER_ID,URL,TIMESTAMP,WINDOW_SIZE,USER_AGENT,LANGUAGE,IPADDRESS,TOOL_BEHAV_DATA\r\n" \
        "4,x,s2, u2 ,/b,2017-02-25,800,ag,de,192.0.2.2,t\r\n 5,x,s2,u2,/b,2017-02-25,800,ag,de,192.0.2.2,t\r\n"
    missing = HEADER.replace(",CLICKS", "") + "\r\ns3,u3,/c,2017-02-25,800,ag,de,192.0.2.3,t\r\n"
    entries = [("f/a.csv.gz", csv_gz(standard)), ("f/b.csv.gz", csv_gz(reordered)), ("f/c.csv.gz", csv_gz(missing)),
               ("f/d.csv.gz", csv_gz(HEADER + "\r\n"))]
    df = spark.createDataFrame(entries, "file_path string, content binary")
    events = {(r["file_path"], r["site_id"]): r for r in deliveries.csv_events(df).collect()}
    assert len(events) == 2
    a = events[("f/a.csv.gz", "s1")]
    assert a["user_agent"] == "a (KHTML, like Gecko)" and a["language"] == ""
    assert a["tool_behav_data"] == 'say "hi"\r\nthere' and a["clicks"] == 3 and a["time_stamp"] == 1488024000
    b = events[("f/b.csv.gz", "s2")]
    assert b["user_id"] == " u2 " and b["clicks"] == 4 and b["window_size"] == 800
    layouts = {r["file_path"]: (r["layout"], r["records"], r["rejected"]) for r in deliveries.csv_layouts(df).collect()}
    assert layouts == {"f/a.csv.gz": ("standard", 1, 0), "f/b.csv.gz": ("extra_columns", 2, 1),
                       "f/c.csv.gz": ("missing_columns", 1, 1), "f/d.csv.gz": ("standard", 0, 0)}


def test_inventory(spark):
    import datetime as dt

    when = dt.datetime(2024, 3, 1, 12, 0, 0)
    names = ["feed/a.csv.gz", "feed/b.csv", "feed/C.CSV.GZ", "feed/notes.", "feed/sub/d.csv.gz", "feed/.x.csv.gz.part"]
    entries = [(p, "op", "feed", "host", "login", when, bytearray(b"abc")) for p in names]
    df = spark.createDataFrame(
        entries, "file_path string, operator string, data_source string, host string, login string, "
                 "modified_at timestamp, content binary")
    inv = {r["file_path"]: r for r in deliveries.folder_inventory(df).collect()}
    assert set(inv) == {"feed/a.csv.gz", "feed/b.csv", "feed/C.CSV.GZ", "feed/.x.csv.gz.part"}
    row = inv["feed/a.csv.gz"]
    assert (row["user"], row["size"], row["status"], row["rows"], row["mtime"]) == ("login", 3, "New", 0, 1709294400)
    assert [r["file_path"] for r in deliveries.ingestible(df).collect()] == ["feed/a.csv.gz"]


def test_files_to_rows_with_a_callers_parser(spark):
    from eventsmith.sources.files import files_to_rows

    def parse(path, content):
        # Made-up file format for the test: one word per line, with its position.
        for n, word in enumerate(content.decode().split(), start=1):
            yield n, word

    df = files(spark, [("a", bytearray(b"x y\nz")), ("b", bytearray(b""))])
    rows = sorted(tuple(r) for r in files_to_rows(df, parse, "n INT, word STRING", batch_rows=2).collect())
    assert rows == [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z")]


def test_list_folder_reads_metadata_only(spark, scratch):
    import os

    from eventsmith.sources.files import list_folder

    folder = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(folder, "sub"))
    for name in ("a.csv.gz", "notes.", ".hidden.csv.gz.part", "sub/d.csv.gz"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"abc")
    df = list_folder(spark, folder, "op", "feed", "host.example", "login")
    names = sorted(os.path.basename(r["file_path"]) for r in df.collect())
    assert names == ["a.csv.gz"]
    assert "content" not in df._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1].split("\n")[0]
