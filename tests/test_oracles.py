"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from eventsmith.plans import deliveries, network, web

CASES = [
    (web.web_feed_batch_etl, web.WEB_FEED_BATCH_ETL_SQL),
    (web.web_feed_local_zone, web.WEB_FEED_LOCAL_ZONE_SQL),
    (web.web_feed_rejects, web.WEB_FEED_REJECTS_SQL),
    (web.site_hourly_activity, web.SITE_HOURLY_ACTIVITY_SQL),
    (web.top_urls_per_site, web.TOP_URLS_PER_SITE_SQL),
    (web.user_sessions, web.USER_SESSIONS_SQL),
    (network.cell_dimension, network.CELL_DIMENSION_SQL),
    (network.network_enrich_batch, network.NETWORK_ENRICH_BATCH_SQL),
    (network.cell_hourly_load, network.CELL_HOURLY_LOAD_SQL),
    (network.cause_technology_cube, network.CAUSE_TECHNOLOGY_CUBE_SQL),
    (network.unknown_cell_events, network.UNKNOWN_CELL_EVENTS_SQL),
    (web.web_fields_lenient, web.WEB_FIELDS_LENIENT_SQL),
    (web.site_daily_unique_users, web.SITE_DAILY_UNIQUE_USERS_SQL),
    (web.new_vs_returning_users, web.NEW_VS_RETURNING_USERS_SQL),
    (web.language_share_per_site, web.LANGUAGE_SHARE_PER_SITE_SQL),
    (web.ip_user_fanout, web.IP_USER_FANOUT_SQL),
    (web.user_first_last_seen, web.USER_FIRST_LAST_SEEN_SQL),
    (web.site_day_hour_rollup, web.SITE_DAY_HOUR_ROLLUP_SQL),
    (web.dedup_web_events, web.DEDUP_WEB_EVENTS_SQL),
    (web.duplicate_line_report, web.DUPLICATE_LINE_REPORT_SQL),
    (web.feed_file_quality, web.FEED_FILE_QUALITY_SQL),
    (web.late_line_report, web.LATE_LINE_REPORT_SQL),
    (network.event_epoch_seconds, network.EVENT_EPOCH_SECONDS_SQL),
    (network.event_technology_codes, network.EVENT_TECHNOLOGY_CODES_SQL),
    (network.event_zone_names, network.EVENT_ZONE_NAMES_SQL),
    (network.events_by_cause, network.EVENTS_BY_CAUSE_SQL),
    (network.technology_mix_per_cell, network.TECHNOLOGY_MIX_PER_CELL_SQL),
    (network.subscriber_daily_activity, network.SUBSCRIBER_DAILY_ACTIVITY_SQL),
    (network.network_event_dedup, network.NETWORK_EVENT_DEDUP_SQL),
    (network.unmatched_reason_codes, network.UNMATCHED_REASON_CODES_SQL),
    (network.duplicate_lookup_keys, network.DUPLICATE_LOOKUP_KEYS_SQL),
    (network.cell_composite_ids, network.CELL_COMPOSITE_IDS_SQL),
    (network.call_summaries, network.CALL_SUMMARIES_SQL),
    (web.session_summary_per_site, web.SESSION_SUMMARY_PER_SITE_SQL),
    (web.page_transitions, web.PAGE_TRANSITIONS_SQL),
    (network.cell_geo_bins, network.CELL_GEO_BINS_SQL),
    (network.cell_reference_rejects, network.CELL_REFERENCE_REJECTS_SQL),
    (deliveries.drop_folder_inventory, deliveries.DROP_FOLDER_INVENTORY_SQL),
    (deliveries.drop_folder_daily_volume, deliveries.DROP_FOLDER_DAILY_VOLUME_SQL),
    (web.campaign_conversions, web.CAMPAIGN_CONVERSIONS_SQL),
    (web.weekly_user_retention, web.WEEKLY_USER_RETENTION_SQL),
    (web.site_report_refresh, web.SITE_REPORT_REFRESH_SQL),
    (network.cell_day_kpis, network.CELL_DAY_KPIS_SQL),
    (web.checkout_last_touch, web.CHECKOUT_LAST_TOUCH_SQL),
    (web.site_peak_visitors, web.SITE_PEAK_VISITORS_SQL),
    (web.site_traffic_anomalies, web.SITE_TRAFFIC_ANOMALIES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{root}/{name}'")
    return root, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    root, con = tables
    got = Counter(tuple(_norm(x) for x in row) for row in job(spark, root).collect())
    expected = Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())
    assert got == expected
