"""Approximate summaries for dashboards, and sampling for exploration.

All of these are single aggregations with fixed-size partial state per
group (HyperLogLog++ sketches, quantile summaries), merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_site_daily_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    timed = events.filter(
        F.col("time_stamp").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    )
    day = F.to_date(F.timestamp_seconds(F.col("time_stamp"))).alias("day")
    return timed.groupBy("site_id", day).agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def approx_clicks_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("clicks"), [0.5, 0.95], accuracy)
    return events.groupBy("site_id").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "site_id", "events", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95")
    )


def heavy_hitter_urls(events: DataFrame, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """URLs holding at least about ``share`` of all events, with approximate counts.

    One frequent-items sketch per task, merged at the end, so URLs are never
    shuffled. A sketch that tracks ``tracked`` URLs is off by about 2.6 events
    in ``tracked`` at most. The default share sits between the 1% that must
    be reported and the 0.5% that must not.
    """
    most = int(1 / share) + 1
    top = F.expr(f"approx_top_k(url, {most}, {tracked})")
    sketch = events.agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (
        sketch.select("total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * share)
        .select(F.col("item").alias("url"), F.col("count").alias("events_approx"))
    )


def approx_cell_subscribers(network_events: DataFrame, log2_slots: int = 12) -> DataFrame:
    """Distinct subscribers per cell, from sketches that stay small for quiet cells (error about 1.6%)."""
    sketch = F.hll_sketch_agg("user_id_seq", log2_slots)
    return (
        network_events.filter(F.col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(F.hll_sketch_estimate(sketch).alias("subscribers_approx"))
    )


def hashed_sample(df: DataFrame, keys: list[str], fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, by a hash of the columns that identify it.

    The sample depends on the seed and the rows only, not on how they are partitioned.
    """
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
    return df.filter(chance < fraction)
