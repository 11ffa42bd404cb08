"""The Cassandra sink's option mapping (the connector itself is not installed here)."""

import pytest

from eventsmith.sinks.cassandra import cassandra_options, write_cassandra


def test_options():
    opts = cassandra_options("feeds", "web_events", "cassandra.example", 9043)
    assert opts == {
        "keyspace": "feeds",
        "table": "web_events",
        "spark.cassandra.connection.host": "cassandra.example",
        "spark.cassandra.connection.port": "9043",
        "spark.cassandra.output.concurrent.writes": "40",
        "spark.cassandra.output.throughputMBPerSec": "256",
    }


def test_write_needs_the_connector(spark):
    df = spark.createDataFrame([("s1", 1)], "site_id string, clicks int")
    with pytest.raises(Exception, match="cassandra"):
        write_cassandra(df, cassandra_options("feeds", "web_events", "127.0.0.1"))
