"""Exploration and planning jobs: sketches, samples, graphs, clusters and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.operators import approx, forecast, geo_clusters, graphs, sessions
from eventsmith.operators.lookups import flatten_cells
from eventsmith.plans.web import events_of
from eventsmith.tables import CELL_SITES, NETWORK_EVENTS, load


def approx_site_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_site_daily_users(events_of(spark, root))


def approx_clicks_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_clicks_quantiles(events_of(spark, root))


def approx_top_urls(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_urls(events_of(spark, root))


def approx_cell_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_cell_subscribers(load(spark, root, NETWORK_EVENTS))


def sampled_web_events(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    line = ["file_name", "line_no"]
    return approx.hashed_sample(events_of(spark, root, keep=line), line, 0.01, seed).drop(*line)


def user_ip_components(spark: SparkSession, root: str) -> DataFrame:
    """Site users linked through shared IP addresses, labelled by the least user of each cluster."""
    events = events_of(spark, root).filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    edges = events.select(F.struct("site_id", "user_id").alias("node"), F.col("ipaddress").alias("via"))
    labels = graphs.bipartite_components(edges)
    return graphs.join_by_key(labels, "label", size=F.count(F.lit(1))).select(
        F.col("node.site_id").alias("site_id"),
        F.col("node.user_id").alias("user_id"),
        F.col("label.site_id").alias("comp_site_id"),
        F.col("label.user_id").alias("comp_user_id"),
        "size",
    )


def url_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of URLs over in-session moves between different URLs, summed over sites."""
    moves = sessions.session_transitions(events_of(spark, root)).filter(F.col("from_url") != F.col("to_url"))
    edges = moves.select(F.col("from_url").alias("src"), F.col("to_url").alias("dst"), F.col("transitions").alias("w"))
    return graphs.pagerank(edges).select(F.col("node").alias("url"), "rank")


def cell_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return geo_clusters.cluster_cells(flatten_cells(load(spark, root, CELL_SITES)))


def site_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_next_day(events_of(spark, root))
