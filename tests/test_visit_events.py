"""Web events of page-visit files, compared with the feed's reference SQL over lines that Python unpacks."""

import gzip
import os
import zlib
from collections import Counter

import duckdb
import pandas as pd

from eventsmith.plans import deliveries
from eventsmith.plans.web import WEB_FEED_BATCH_ETL_SQL


def _lines(content):
    try:
        return gzip.decompress(content).decode("utf-8", "replace").removesuffix("\n").split("\n")
    except (OSError, EOFError, zlib.error):
        return []


def test_events_of_visit_files_follow_the_feed_rules(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    files = con.execute(f"SELECT path, content FROM '{root}/visit_files.parquet'").fetchall()
    rows = [(path, no, pd.Timestamp(0), line) for path, content in files for no, line in enumerate(_lines(bytes(content)), 1)]
    con.register("web_lines", pd.DataFrame(rows, columns=["file_name", "line_no", "landed_at", "value"]))
    expected = Counter(con.execute(WEB_FEED_BATCH_ETL_SQL).fetchall())
    assert len(expected) > 100
    assert Counter(map(tuple, deliveries.visit_web_events(spark, root).collect())) == expected
