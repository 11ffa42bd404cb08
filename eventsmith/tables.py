"""Loading the feed tables and finding a shared folder for job output.

Jobs take the folder that holds the tables as an argument; each table is a
Parquet dataset named ``<table>.parquet`` in it. Only the columns a job
selects are read, because Spark prunes the Parquet scan to them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEB_LINES = "web_lines"
VISIT_FILES = "visit_files"
DROP_FILES = "drop_files"
REASON_CODES = "reason_codes"
CELL_SITES = "cell_sites"
NETWORK_EVENTS = "network_events"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def load_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a feed table whose rows need CPU-heavy parsing, spread over all cores.

    A feed read from few large row groups or files gives fewer scan tasks
    than cores, and one task would parse most of it. Only then are the rows
    dealt round-robin over ``defaultParallelism`` partitions. A large feed
    already scans as many more splits than cores and is left as it is, so no
    shuffle is added where the data is big.
    """
    df = load(spark, root, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the session names it. A local session
    without one gets a fresh folder of its own; a cluster session without one
    is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="eventsmith-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, under the shared folder, for one job run."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


KEPT, REJECTED = "kept", "rejected"


def write_by_outcome(rows: DataFrame, path: str) -> None:
    """Write a new dataset that parts rows with a ``reason`` to reject them from the others."""
    outcome = F.when(F.col("reason").isNull(), KEPT).otherwise(REJECTED)
    rows.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_outcome(spark: SparkSession, path: str, outcome: str, schema: str) -> DataFrame:
    """The kept or the rejected rows of ``write_by_outcome``, with the columns of ``schema``."""
    rows = spark.read.schema(f"{schema}, outcome STRING").parquet(path)
    return rows.filter(F.col("outcome") == outcome).drop("outcome")


def write_by_day(events: DataFrame, path: str) -> None:
    """Write events as a new dataset partitioned by ``day``, the UTC date of ``time_stamp``.

    Rebalancing gathers each day into few files and splits a day that is too large for one.
    """
    day = F.to_date(F.timestamp_seconds("time_stamp"))
    events.withColumn("day", day).hint("rebalance", "day").write.partitionBy("day").parquet(path)
