"""How many clicks lead from a site's main entry page to each of its pages.

A breadth-first search over the clicks of all sessions. Each round sends only the
pages that the last one reached to the clicks, which stay where they are while
those pages are few enough to broadcast. Every round's pages are written down, so
plans do not grow and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsmith.operators.lookups import sized_broadcast
from eventsmith.operators.sessions import _fragments, sessionizable
from eventsmith.tables import new_output_path

REACHED = "site_id STRING, page STRING"


def _page(url: str) -> Column:
    return F.regexp_extract(url, "^[^?#]*", 0)


def page_clicks(events: DataFrame, gap: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """How often sessions go ``from_page`` to ``page``, per site; ``from_page`` is null where a session begins."""
    marked, fragments = _fragments(sessionizable(events), gap, bucket_seconds)
    inside = marked.filter("new_fragment = 0").select("site_id", _page("prev_url").alias("from_page"), _page("url").alias("page"))
    before = F.when(F.col("continues"), _page("prev_last_url"))
    between = fragments.select("site_id", before.alias("from_page"), _page("first_url").alias("page"))
    return inside.unionByName(between).groupBy("site_id", "from_page", "page").agg(F.count(F.lit(1)).alias("clicks"))


def click_distances(events: DataFrame) -> DataFrame:
    """Fewest clicks from the page on which most sessions of a site begin to each of its pages.

    The clicks may come from different sessions. Of equally frequent entry pages the least name counts.
    ``distance`` is null for a page to which no clicks lead.
    """
    spark = events.sparkSession
    out = new_output_path(spark, "click_distances")
    page_clicks(events).write.parquet(f"{out}/clicks")
    clicks = spark.read.parquet(f"{out}/clicks")
    links = clicks.filter("from_page != page").select("site_id", "from_page", "page")
    most = clicks.filter("from_page IS NULL").groupBy("site_id").agg(F.max("clicks").alias("clicks"))
    starts = clicks.filter("from_page IS NULL").join(most, ["site_id", "clicks"])
    found, distance = starts.groupBy("site_id").agg(F.min("page").alias("page")), 0
    while True:
        found.write.parquet(f"{out}/reached/distance={distance}")
        reached = spark.read.schema(f"{REACHED}, distance INT").parquet(f"{out}/reached")
        last = reached.filter(F.col("distance") == distance).select("site_id", F.col("page").alias("from_page"))
        if last.isEmpty():
            pages = clicks.select("site_id", "page").distinct()
            return pages.join(reached, ["site_id", "page"], "left")
        following = links.join(sized_broadcast(last), ["site_id", "from_page"]).select("site_id", "page").distinct()
        found, distance = following.join(reached, ["site_id", "page"], "left_anti"), distance + 1
