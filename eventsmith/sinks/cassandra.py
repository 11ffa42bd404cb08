"""Writing events to Cassandra through the public Spark Cassandra connector.

The connector jar (``com.datastax.spark:spark-cassandra-connector``) must be
on the cluster's classpath; it is not bundled. The sink is a plain
DataFrame write, so batch jobs call ``write_cassandra`` and streams use
``cassandra_batch_writer`` with ``foreachBatch``. Writes are parallel per
partition; the defaults cap each executor at 40 concurrent writes and
256 MB/s.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def cassandra_options(
    keyspace: str,
    table: str,
    host: str,
    port: int = 9042,
    concurrent_writes: int = 40,
    throughput_mb_per_sec: int = 256,
) -> dict[str, str]:
    """Connector options for one target table."""
    return {
        "keyspace": keyspace,
        "table": table,
        "spark.cassandra.connection.host": host,
        "spark.cassandra.connection.port": str(port),
        "spark.cassandra.output.concurrent.writes": str(concurrent_writes),
        "spark.cassandra.output.throughputMBPerSec": str(throughput_mb_per_sec),
    }


def write_cassandra(df: DataFrame, options: dict[str, str]) -> None:
    """Append ``df`` to the table named in ``options``; columns map by name."""
    df.write.format(CASSANDRA_FORMAT).options(**options).mode("append").save()


def cassandra_batch_writer(options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch; a replay rewrites the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_cassandra(batch, options)

    return write
