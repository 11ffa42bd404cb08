import random

from pyspark.sql import functions as F

from eventsmith.operators import graphs
from eventsmith.operators.graphs import connected_components


def test_long_chain_in_few_rounds(spark, monkeypatch):
    rounds = []
    frame = type(spark.range(1))
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: rounds.append(1) or plain(self, *a, **k))
    edges = spark.createDataFrame([(i, i + 1) for i in range(999)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(1000), 0)
    assert len(rounds) <= 20


def test_random_graph_with_loops_nulls_and_copies(spark):
    pick = random.Random(7)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] * 2 + [(5, 5), (None, 7), (900, 900)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_rows_of_a_hub_stay_in_their_tasks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_ROWS", 100)
    rows = spark.range(0, 1000, 1, 8).selectExpr("if(id < 900, 'hub', concat('k', id % 50)) k", "id")
    # The rows are too many to broadcast, as in a large graph.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = graphs.join_by_key(rows, "k", least=F.min("id"), n=F.count("id")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.id, r.least, r.n) for r in got) == [(i, 0, 900) if i < 900 else (i, 900 + i % 50, 2) for i in range(1000)]
    assert len({r.task for r in got if r.k == "hub"}) == 8


def test_stars_and_their_links_with_hubs(spark, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_ROWS", 10)
    edges = [(i, 1000 + i % 3) for i in range(90)] + [(1000, 2000), (1001, 2000), (3000, 3001)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    third = {i for i in range(90) if i % 3 == 2} | {1002}
    assert got == {x: 3000 if x >= 3000 else 2 if x in third else 0 for edge in edges for x in edge}
