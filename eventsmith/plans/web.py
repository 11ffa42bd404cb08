"""Web feed jobs over the table of delivered feed lines.

Each public function with the signature ``(spark, root)`` is a complete job:
it reads the tables under the folder ``root`` and returns a DataFrame. Jobs
that must leave a dataset behind write it under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.

The feed table ``web_lines`` holds one row per delivered line:
``file_name, line_no, landed_at, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.operators import attribution, click_distance, sessions, web_reports
from eventsmith.operators.web_events import EVENT_SCHEMA, judged_lines, lenient_lines, line_rejects, normalize_web_events, web_events
from eventsmith.session import require_utc, require_zone
from eventsmith.streaming import site_report
from eventsmith.tables import KEPT, REJECTED, WEB_LINES, load_feed, new_output_path, read_outcome, write_by_outcome

LINE_KEY = ["file_name", "line_no"]
REJECT_SCHEMA = "file_name STRING, line_no INT, value STRING, reason STRING"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_feed(spark, root, WEB_LINES)


def events_of(spark: SparkSession, root: str, tz: str = "UTC", keep: list[str] | None = None) -> DataFrame:
    """Normalized web events of the feed table, as the backfill outputs them."""
    return web_events(read_lines(spark, root), tz=tz, keep=keep)


def backfill(spark: SparkSession, lines: DataFrame, output_path: str, tz: str = "UTC", source: str = "site1") -> None:
    """Write all feed lines at once as normalized web events, and the rejected ones beside them.

    The dataset must not exist yet: a backfill gets a folder of its own, never
    the streaming job's, whose readers trust only the stream's own log. Each
    line is read and judged once. ``backfilled_events`` and
    ``backfilled_rejects`` read the two parts.
    """
    require_utc(spark)
    require_zone(spark, tz)
    judged = judged_lines(lines, tz, source, keep=LINE_KEY)
    write_by_outcome(judged, output_path)


def backfilled_events(spark: SparkSession, output_path: str) -> DataFrame:
    return read_outcome(spark, output_path, KEPT, EVENT_SCHEMA)


def backfilled_rejects(spark: SparkSession, output_path: str) -> DataFrame:
    """Lines that the backfill set aside: ``file_name, line_no, value, reason``."""
    return read_outcome(spark, output_path, REJECTED, REJECT_SCHEMA)


def _run_backfill(spark: SparkSession, root: str, tz: str, job: str) -> DataFrame:
    out = new_output_path(spark, job)
    backfill(spark, read_lines(spark, root), out, tz=tz)
    return backfilled_events(spark, out)


def web_feed_batch_etl(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the web feed with UTC wall-clock times, written as Parquet."""
    return _run_backfill(spark, root, "UTC", "web_feed_batch_etl")


def web_feed_local_zone(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of a feed whose wall-clock times are New York local time."""
    return _run_backfill(spark, root, "America/New_York", "web_feed_local_zone")


def web_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line the web jobs do not output, with its reason."""
    return line_rejects(read_lines(spark, root), keep=LINE_KEY).select(*LINE_KEY, "value", "reason")


def web_fields_lenient(spark: SparkSession, root: str) -> DataFrame:
    """All admitted lines typed, with unreadable integers as null instead of rejected."""
    raw = lenient_lines(read_lines(spark, root), keep=LINE_KEY)
    return normalize_web_events(raw, "UTC", extra=LINE_KEY)


def site_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.site_hourly_activity(events_of(spark, root))


def site_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily report per site after one update for each day on which feed files landed."""
    table = new_output_path(spark, "site_report_refresh")
    lines = read_lines(spark, root)
    landed_on = F.to_date("landed_at")
    # One small value for each day of deliveries.
    for (day,) in lines.select(landed_on.alias("day")).distinct().dropna().orderBy("day").collect():
        landed = F.col("landed_at").between(F.lit(day), F.lit(day) + F.expr("INTERVAL '86399.999999' SECOND"))
        site_report.refresh(web_events(lines.filter(landed)), table, day)
    return site_report.current(spark, table)


def checkout_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """Each checkout with the campaign that last brought its user."""
    return attribution.checkout_last_touch(events_of(spark, root))


def site_peak_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Most visitor sessions open at once, per site and day."""
    return sessions.peak_sessions(sessions.sessionize(events_of(spark, root)))


def site_traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours with far more or fewer events than a site usually has."""
    return web_reports.traffic_anomalies(events_of(spark, root))


def url_click_distance(spark: SparkSession, root: str) -> DataFrame:
    """Fewest clicks from each site's main entry page to its other pages."""
    return click_distance.click_distances(events_of(spark, root))


def site_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.site_daily_unique_users(events_of(spark, root))


def top_urls_per_site(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.top_urls_per_site(events_of(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize(events_of(spark, root))


def session_summary_per_site(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(sessions.sessionize(events_of(spark, root)))


def campaign_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and checkouts credited to the marketing campaigns that brought them."""
    return sessions.campaign_conversions(events_of(spark, root))


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week."""
    return web_reports.weekly_user_retention(events_of(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_transitions(events_of(spark, root))


def new_vs_returning_users(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.new_vs_returning_users(events_of(spark, root))


def language_share_per_site(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.language_share_per_site(events_of(spark, root))


def ip_user_fanout(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.ip_user_fanout(events_of(spark, root))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.user_first_last_seen(events_of(spark, root))


def site_day_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.site_day_hour_rollup(events_of(spark, root))


def dedup_web_events(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.dedup_web_events(events_of(spark, root))


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.duplicate_lines(read_lines(spark, root))


def feed_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.feed_file_quality(read_lines(spark, root))


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    return web_reports.late_lines(events_of(spark, root, keep=["file_name", "landed_at"]))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return. Tests compare each job with it. ``{tz}`` is the feed zone.
WEB_LINE_FIELDS_SQL = r"""
SELECT file_name, line_no, landed_at, value,
       string_split(regexp_replace(value, ',+$', ''), ',') AS f
FROM web_lines
"""

WEB_LINE_CLASSES_SQL = (
    r"""
WITH split AS ("""
    + WEB_LINE_FIELDS_SQL
    + r"""),
trimmed AS (
  SELECT *, list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
  FROM split
),
typed AS (
  SELECT *,
    CASE WHEN len(f) = 10 AND regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS ws,
    CASE WHEN len(f) = 10 AND regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS INTEGER) END AS ck
  FROM trimmed
)
SELECT *,
  CASE WHEN length(value) = 0 THEN 'empty'
       WHEN starts_with(value, ' ') THEN 'indented'
       WHEN len(f) <> 10 THEN 'field_count'
       WHEN ws IS NULL OR ck IS NULL THEN 'bad_integer'
  END AS reason
FROM typed
"""
)

WEB_EVENTS_SQL = (
    r"""
WITH classes AS ("""
    + WEB_LINE_CLASSES_SQL
    + r"""),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
         THEN TRY_CAST(t[4] AS TIMESTAMPTZ) END AS instant
  FROM classes WHERE reason IS NULL
)
SELECT file_name, line_no, landed_at,
       t[1] AS site_id, t[2] AS user_id, t[3] AS url,
       CAST(floor(epoch(timezone('{tz}', timezone('UTC', instant)))) AS INTEGER) AS time_stamp,
       ws AS window_size, t[6] AS user_agent, t[7] AS language, t[8] AS ipaddress,
       t[9] AS tool_behav_data, ck AS clicks
FROM timed
"""
)

EVENT_COLUMNS_SQL = "site_id, user_id, url, time_stamp, window_size, user_agent, language, ipaddress, tool_behav_data, clicks"

WEB_FEED_BATCH_ETL_SQL = f"SELECT {EVENT_COLUMNS_SQL} FROM (" + WEB_EVENTS_SQL.replace("{tz}", "UTC") + ")"

WEB_FEED_LOCAL_ZONE_SQL = (
    f"SELECT {EVENT_COLUMNS_SQL} FROM (" + WEB_EVENTS_SQL.replace("{tz}", "America/New_York") + ")"
)

WEB_FEED_REJECTS_SQL = (
    "SELECT file_name, line_no, value, reason FROM (" + WEB_LINE_CLASSES_SQL + ") WHERE reason IS NOT NULL"
)

_UTC_EVENTS = "(" + WEB_EVENTS_SQL.replace("{tz}", "UTC") + ")"

SITE_HOURLY_ACTIVITY_SQL = f"""
SELECT site_id, date_trunc('hour', make_timestamp(CAST(time_stamp AS BIGINT) * 1000000)) AS hour,
       count(*) AS events,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users,
       CAST(sum(clicks) AS BIGINT) AS clicks
FROM {_UTC_EVENTS} WHERE time_stamp IS NOT NULL GROUP BY ALL
"""

TOP_URLS_PER_SITE_SQL = f"""
SELECT site_id, CAST(rank AS INTEGER) AS rank, url, events FROM (
  SELECT site_id, url, events,
         row_number() OVER (PARTITION BY site_id ORDER BY events DESC, url COLLATE "binary") AS rank
  FROM (SELECT site_id, url, count(*) AS events FROM {_UTC_EVENTS} GROUP BY ALL)
) WHERE rank <= 10
"""

USER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT site_id, user_id, time_stamp, clicks FROM {_UTC_EVENTS}
  WHERE user_id <> '' AND time_stamp IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN CAST(time_stamp AS BIGINT) - lag(time_stamp) OVER w <= 1800 THEN 0 ELSE 1 END AS new_session
  FROM e WINDOW w AS (PARTITION BY site_id, user_id ORDER BY time_stamp)
),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY site_id, user_id ORDER BY time_stamp
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT site_id, user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
       count(*) AS events, CAST(sum(clicks) AS BIGINT) AS clicks
FROM s GROUP BY site_id, user_id, session
"""

_EVENT_ROWS = "(" + WEB_EVENTS_SQL.replace("{tz}", "UTC") + ")"

WEB_FIELDS_LENIENT_SQL = (
    "WITH c AS ("
    + WEB_LINE_CLASSES_SQL
    + r""")
SELECT file_name, line_no, t[1] AS site_id, t[2] AS user_id, t[3] AS url,
       CAST(floor(epoch(CASE WHEN regexp_full_match(t[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                        THEN TRY_CAST(t[4] AS TIMESTAMPTZ) END)) AS INTEGER) AS time_stamp,
       ws AS window_size, t[6] AS user_agent, t[7] AS language, t[8] AS ipaddress, t[9] AS tool_behav_data,
       ck AS clicks
FROM c WHERE reason IS NULL OR reason = 'bad_integer'
"""
)

SITE_DAILY_UNIQUE_USERS_SQL = f"""
SELECT site_id, CAST(make_timestamp(CAST(time_stamp AS BIGINT) * 1000000) AS DATE) AS day,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM {_EVENT_ROWS} WHERE time_stamp IS NOT NULL AND user_id <> '' GROUP BY ALL
"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT site_id, user_id, CAST(make_timestamp(CAST(time_stamp AS BIGINT) * 1000000) AS DATE) AS day
  FROM {_EVENT_ROWS} WHERE time_stamp IS NOT NULL AND user_id <> ''
), f AS (SELECT *, min(day) OVER (PARTITION BY site_id, user_id) AS first_day FROM d)
SELECT site_id, day, CAST(sum(CASE WHEN day = first_day THEN 1 ELSE 0 END) AS BIGINT) AS new_users,
       CAST(sum(CASE WHEN day = first_day THEN 0 ELSE 1 END) AS BIGINT) AS returning_users
FROM f GROUP BY ALL
"""

LANGUAGE_SHARE_PER_SITE_SQL = f"""
SELECT site_id, language, events, events / sum(events) OVER (PARTITION BY site_id) AS share
FROM (SELECT site_id, language, count(*) AS events FROM {_EVENT_ROWS} GROUP BY ALL)
"""

IP_USER_FANOUT_SQL = f"""
SELECT ipaddress, count(*) AS events,
       count(DISTINCT CASE WHEN user_id <> '' THEN (site_id, user_id) END) AS users,
       count(DISTINCT site_id) AS sites
FROM {_EVENT_ROWS} GROUP BY ALL
"""

USER_FIRST_LAST_SEEN_SQL = f"""
SELECT site_id, user_id, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen,
       count(*) AS events, count(DISTINCT url) AS urls
FROM {_EVENT_ROWS} WHERE user_id <> '' GROUP BY ALL
"""

SITE_DAY_HOUR_ROLLUP_SQL = f"""
WITH e AS (
  SELECT site_id, make_timestamp(CAST(time_stamp AS BIGINT) * 1000000) AS ts, clicks
  FROM {_EVENT_ROWS} WHERE time_stamp IS NOT NULL
)
SELECT site_id, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       count(*) AS events, CAST(sum(clicks) AS BIGINT) AS clicks
FROM e GROUP BY ROLLUP (site_id, CAST(ts AS DATE), CAST(hour(ts) AS INTEGER))
"""

DEDUP_WEB_EVENTS_SQL = f"SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM {_EVENT_ROWS}"

DUPLICATE_LINE_REPORT_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM web_lines WHERE length(value) > 0 GROUP BY value HAVING count(*) >= 2
"""

FEED_FILE_QUALITY_SQL = (
    "WITH c AS ("
    + WEB_LINE_CLASSES_SQL
    + r"""), e AS ("""
    + WEB_EVENTS_SQL.replace("{tz}", "UTC")
    + r"""), per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason = 'empty') AS empty,
         count(*) FILTER (WHERE reason = 'indented') AS indented,
         count(*) FILTER (WHERE reason = 'field_count') AS field_count,
         count(*) FILTER (WHERE reason = 'bad_integer') AS bad_integer
  FROM c GROUP BY file_name
), nt AS (SELECT file_name, count(*) FILTER (WHERE time_stamp IS NULL) AS null_time FROM e GROUP BY file_name)
SELECT p.*, coalesce(nt.null_time, 0) AS null_time FROM per_file p LEFT JOIN nt USING (file_name)
"""
)

LATE_LINE_REPORT_SQL = f"""
SELECT file_name, max(landed_at) AS landed_at, count(*) AS accepted,
       count(*) FILTER (WHERE epoch(landed_at) - time_stamp > 3600) AS late,
       CAST(max(CAST(epoch(landed_at) AS BIGINT) - time_stamp) AS BIGINT) AS max_lateness_s
FROM {_EVENT_ROWS} WHERE time_stamp IS NOT NULL GROUP BY file_name
"""

_SESSION_EVENTS_SQL = f"""
WITH e AS (
  SELECT site_id, user_id, time_stamp, url, clicks FROM {_EVENT_ROWS}
  WHERE user_id <> '' AND time_stamp IS NOT NULL
), g AS (
  SELECT *, CASE WHEN CAST(time_stamp AS BIGINT) - lag(time_stamp) OVER w <= 1800 THEN 0 ELSE 1 END AS new_session,
         lag(url) OVER w AS prev_url
  FROM e WINDOW w AS (PARTITION BY site_id, user_id ORDER BY time_stamp, url COLLATE "binary")
)
SELECT *, sum(new_session) OVER (PARTITION BY site_id, user_id ORDER BY time_stamp, url COLLATE "binary"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
FROM g
"""

SESSION_SUMMARY_PER_SITE_SQL = f"""
WITH s AS (
  SELECT site_id, user_id, session, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
         count(*) AS events
  FROM ({_SESSION_EVENTS_SQL}) GROUP BY site_id, user_id, session
)
SELECT site_id, count(*) AS sessions, avg(events) AS avg_events,
       avg(CAST(session_end AS DOUBLE) - session_start) AS avg_duration_s,
       avg(CASE WHEN events = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate
FROM s GROUP BY site_id
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT site_id, prev_url AS from_url, url AS to_url, count(*) AS transitions
FROM ({_SESSION_EVENTS_SQL}) WHERE new_session = 0 GROUP BY ALL
"""

CAMPAIGN_CONVERSIONS_SQL = f"""
WITH e AS (
  SELECT *, regexp_extract(url, '^[^?#]*') AS page,
         nullif(regexp_extract('&' || regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&utm_campaign=([^&]*)', 1), '') AS named
  FROM ({_SESSION_EVENTS_SQL})
),
s AS (
  SELECT site_id, user_id, session,
         arg_min(named, (time_stamp, named)) FILTER (WHERE named IS NOT NULL) AS campaign,
         max(CAST(contains(page, '/checkout/') AS INTEGER)) AS converted
  FROM e GROUP BY site_id, user_id, session
)
SELECT site_id, campaign, count(*) AS sessions, count(DISTINCT user_id) AS users, CAST(sum(converted) AS BIGINT) AS converted
FROM s GROUP BY site_id, campaign
"""

WEEKLY_USER_RETENTION_SQL = f"""
WITH w AS (
  SELECT DISTINCT site_id, user_id, CAST(date_trunc('week', make_timestamp(CAST(time_stamp AS BIGINT) * 1000000)) AS DATE) AS week
  FROM {_UTC_EVENTS} WHERE user_id <> '' AND time_stamp IS NOT NULL
),
f AS (SELECT site_id, user_id, min(week) AS cohort_week FROM w GROUP BY site_id, user_id),
c AS (SELECT site_id, cohort_week, count(*) AS cohort_size FROM f GROUP BY site_id, cohort_week)
SELECT site_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM w JOIN f USING (site_id, user_id) JOIN c USING (site_id, cohort_week)
GROUP BY site_id, cohort_week, weeks_later
"""

SITE_REPORT_REFRESH_SQL = f"""
SELECT site_id, CAST(make_timestamp(CAST(time_stamp AS BIGINT) * 1000000) AS DATE) AS day, count(*) AS events,
       count(DISTINCT nullif(user_id, '')) AS users, CAST(sum(clicks) AS BIGINT) AS clicks,
       count(DISTINCT CAST(landed_at AS DATE)) AS revisions, max(CAST(landed_at AS DATE)) AS last_batch
FROM {_UTC_EVENTS} WHERE time_stamp IS NOT NULL GROUP BY site_id, day
"""

CHECKOUT_LAST_TOUCH_SQL = f"""
WITH e AS (
  SELECT DISTINCT {EVENT_COLUMNS_SQL}, contains(regexp_extract(url, '^[^?#]*'), '/checkout/') AS paid,
         nullif(regexp_extract('&' || regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&utm_campaign=([^&]*)', 1), '') AS campaign
  FROM {_UTC_EVENTS} WHERE user_id <> '' AND time_stamp IS NOT NULL
),
t AS (
  SELECT site_id, user_id, time_stamp AS touch_time, min(campaign) AS campaign
  FROM e WHERE campaign IS NOT NULL GROUP BY ALL
)
SELECT e.site_id, e.user_id, url, time_stamp, touch_time, t.campaign
FROM (SELECT * FROM e WHERE paid) AS e
ASOF LEFT JOIN t ON e.site_id = t.site_id AND e.user_id = t.user_id AND e.time_stamp > t.touch_time
"""

SITE_PEAK_VISITORS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
-- The most sessions of a day are open at its first second or when one begins.
seconds AS (
  SELECT DISTINCT site_id, unnest(list_append(list_transform(range(session_start // 86400, session_end // 86400 + 1),
                                                             lambda d: d * 86400), session_start)) AS second
  FROM s
),
counted AS (
  SELECT k.site_id, second, count(*) AS sessions
  FROM seconds k JOIN s ON k.site_id = s.site_id AND second BETWEEN session_start AND session_end GROUP BY ALL
)
SELECT site_id, CAST(make_timestamp(second // 86400 * 86400000000) AS DATE) AS day, max(sessions) AS sessions,
       CAST(arg_max(second, (sessions, -second)) AS INTEGER) AS peak_time
FROM counted GROUP BY site_id, day
"""

SITE_TRAFFIC_ANOMALIES_SQL = f"""
WITH b AS (
  SELECT site_id, CAST(time_stamp // 3600 AS BIGINT) AS h, count(*) AS events
  FROM {_UTC_EVENTS} WHERE time_stamp IS NOT NULL GROUP BY ALL
),
a AS (SELECT site_id, unnest(range(min(h), max(h) + 1)) AS h FROM b GROUP BY site_id),
c AS (SELECT site_id, h, coalesce(events, 0) AS events FROM a LEFT JOIN b USING (site_id, h)),
u AS (SELECT site_id, h % 24 AS hod, median(events) AS usual FROM c GROUP BY ALL),
s AS (
  SELECT c.site_id, hod, any_value(usual) AS usual, median(abs(events - usual)) AS spread
  FROM c JOIN u ON c.site_id = u.site_id AND c.h % 24 = u.hod GROUP BY ALL
)
SELECT c.site_id, make_timestamp(h * 3600000000) AS hour, events, usual, spread
FROM c JOIN s ON c.site_id = s.site_id AND c.h % 24 = s.hod WHERE abs(events - usual) > 5 * greatest(spread, 1)
"""
