"""Physical plans of the main jobs: no needless shuffle, broadcast lookups, early top-k."""

import os

import pytest

from eventsmith.operators.web_events import web_events
from eventsmith.plans import network, web
from eventsmith.tables import WEB_LINES, load


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_events_run_in_one_stage_without_python(spark, root):
    text = plan(web_events(load(spark, root, WEB_LINES)))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "FileScan parquet [value#" in text


def test_feed_spreading_is_round_robin_only(spark, root):
    text = plan(web.events_of(spark, root))
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)


def test_enrichment_broadcasts_both_lookups_and_pushes_filters(spark, root):
    text = plan(network.enriched(spark, root))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    assert "isnotnull(event_time" in text and "isnotnull(user_id_seq" in text


def test_top_urls_limit_before_shuffle(spark, root):
    text = plan(web.top_urls_per_site(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_sessions_order_per_user_bucket(spark, root):
    text = plan(web.user_sessions(spark, root))
    assert "hashpartitioning(site_id" in text and "bucket" in text
