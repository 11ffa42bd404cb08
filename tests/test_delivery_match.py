"""Events that two deliveries bring, matched as files arrive in any order."""

import gzip
from datetime import datetime

from eventsmith.streaming import delivery_match

# Feed lines and deliveries made up for the test.
LINE = "s1,{user},/a,2024-03-01 10:00:00,800,agent,en,192.0.2.1,t,1"
HEADER = "SITE_ID,USER_ID,URL,TIMESTAMP,WINDOW_SIZE,USER_AGENT,LANGUAGE,IPADDRESS,TOOL_BEHAV_DATA,CLICKS"
LINES = "value STRING, landed_at TIMESTAMP"
FILES = "file_path STRING, content BINARY, modified_at TIMESTAMP"


def at(day):
    return datetime(2024, 3, day)


def test_first_arrivals_whatever_the_order(spark, scratch):
    feed_turns = [[("both", 5), ("feed", 5)], [("both", 3), ("both", 9), ("feed", 6)]]
    drop_turns = [[(["drop", "both"], 8)], [(["both"], 2), (["drop"], 9)]]

    def run():
        lines = spark.readStream.schema(LINES).option("recursiveFileLookup", "true").parquet(f"{scratch}/lines")
        files = spark.readStream.schema(FILES).option("recursiveFileLookup", "true").parquet(f"{scratch}/files")
        delivery_match.start_feed_arrivals(lines, f"{scratch}/feed", f"{scratch}/c1", available_now=True).awaitTermination()
        delivery_match.start_drop_arrivals(files, f"{scratch}/drop", f"{scratch}/c2", available_now=True).awaitTermination()
        found = delivery_match.matched_deliveries(spark, f"{scratch}/feed", f"{scratch}/drop").collect()
        return {r.user_id: (r.feed_at and r.feed_at.day, r.drop_at and r.drop_at.day) for r in found}

    assert delivery_match.matched_deliveries(spark, f"{scratch}/feed", f"{scratch}/drop").count() == 0
    seen = []
    for n, (feed, drop) in enumerate(zip(feed_turns, drop_turns)):
        lines = [(LINE.format(user=user), at(day)) for user, day in feed]
        files = [
            (f"d/{n}{i}.csv.gz", bytearray(gzip.compress("\r\n".join([HEADER, *[LINE.format(user=u) for u in users]]).encode())), at(day))
            for i, (users, day) in enumerate(drop)
        ]
        spark.createDataFrame(lines, LINES).write.parquet(f"{scratch}/lines/{n}")
        spark.createDataFrame(files, FILES).write.parquet(f"{scratch}/files/{n}")
        seen.append(run())
    assert seen == [
        {"both": (5, 8), "feed": (5, None), "drop": (None, 8)},
        {"both": (3, 2), "feed": (5, None), "drop": (None, 8)},
    ]
    delivery_match.merge_arrivals(spark, f"{scratch}/feed")
    assert run() == seen[-1]
