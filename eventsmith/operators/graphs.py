"""Iterative graph algorithms as rounds of DataFrame joins and aggregations.

The driver only loops over rounds and reads one number per round (how much
changed); vertices and edges stay distributed. Rounds are cached and the
lineage is cut by ``checkpoint()`` into the session's shared folder every
``CUT_EVERY`` rounds, so a lost executor recomputes at most that many rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsmith.tables import shared_dir

# Rounds between lineage cuts. Rounds in between are cached; every
# CUT_EVERY-th is written to the shared folder, which bounds recomputation
# after a lost executor. Measured: a write every round is the fastest, as
# each round is small and a longer cached lineage costs more to plan.
CUT_EVERY = 1
# Keys with more rows than this are joined by broadcast. There is at most one for so many rows.
HUB_ROWS = 100_000


class _Rounds:
    """Caches each round's result, cutting the lineage every ``CUT_EVERY`` rounds."""

    def __init__(self) -> None:
        self.round_no = 0
        self.previous: DataFrame | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        self.round_no += 1
        if self.round_no % CUT_EVERY == 0:
            shared_dir(df.sparkSession)
            kept = df.checkpoint(eager=True)
        else:
            kept = df.persist()
        if self.previous is not None:
            self.previous.unpersist()
        self.previous = kept
        return kept


def join_by_key(rows: DataFrame, key: str, **found: Column) -> DataFrame:
    """``rows`` with the aggregates ``found`` of all rows that share their ``key``; null keys are left out.

    A join by shuffle would bring all rows of a key into one task. The keys with more than
    ``HUB_ROWS`` rows are few, so their aggregates go to every task and their rows stay where they are.
    """
    rows = rows.where(F.col(key).isNotNull())
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows"), *[value.alias(name) for name, value in found.items()])
    hubs = per_key.where(F.col("key_rows") > HUB_ROWS).select(key, F.struct(*found).alias("hub"))
    marked = rows.join(F.broadcast(hubs), key, "left")
    of_hubs = marked.where("hub IS NOT NULL").select(*rows.columns, "hub.*")
    others = marked.where("hub IS NULL").drop("hub").join(per_key.where(F.col("key_rows") <= HUB_ROWS), key)
    return of_hubs.unionByName(others.select(*rows.columns, *found))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``(a, b)`` with the least node it can reach.

    Returns ``(node, component)``. Nodes may be of any sortable type; edges
    with a null end are ignored, and a node that occurs only in an edge to
    itself is its own component. Each round first hooks the larger neighbours
    of every node to its least neighbour, then the smaller ones (large-star and
    small-star). That shortens paths by halves, so the rounds grow with the
    logarithm of the longest path. A hub is reduced to one minimum before the
    shuffle, and its edges meet that minimum where they are (see ``join_by_key``).
    """
    shared_dir(edges.sparkSession)
    ends = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    alone = links.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    links = links.where("high != low")
    summary = F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))
    before = links.agg(*summary).first()
    while before[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        hooked = join_by_key(both, "node", least=F.min("other")).where("other > node")
        hooked = hooked.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        lower = join_by_key(hooked, "high", least=F.min("low"))
        # The least neighbour itself keeps its link to the node.
        links = lower.select(F.when(F.col("low") != F.col("least"), F.col("low")).otherwise(F.col("high")), "least")
        links = links.toDF("high", "low").distinct().checkpoint()
        after = links.agg(*summary).first()
        if after == before:
            break
        before = after
    found = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as ``(node, via)`` edges.

    ``node`` is a sortable key (for example a struct or a number); ``via`` the
    other side (for example an address). Every node is labelled with the least
    node of its component, as ``(node, label)``. All nodes of a ``via`` are
    linked to its least one, so a ``via`` shared by very many nodes adds one
    link for each of them.
    """
    edges = edges.select("node", "via").distinct()
    links = join_by_key(edges, "via", b=F.min("node")).select(F.col("node").alias("a"), "b")
    return connected_components(links).withColumnRenamed("component", "label")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, w)``; ranks sum to 1.

    Nodes without out-edges spread their rank evenly over all nodes. Power
    iteration stops once no rank changes by more than ``tol`` of itself in a
    round; the error left is then at most about ``tol * damping / (1 - damping)``
    of each rank. Every node has a zero-weight edge to itself that carries
    its previous rank and whether it has out-edges through the round.
    """
    shared_dir(edges.sparkSession)
    edges = edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w")).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p"), F.lit(False).alias("own"), F.lit(None).cast("boolean").alias("has_out")
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    own = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("own"),
        F.coalesce("has_out", F.lit(False)).alias("has_out"),
    )
    links = moves.union(own).checkpoint(eager=True)
    n = links.filter(F.col("own")).count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
    dangling = nodes.filter(F.col("has_out").isNull()).count() / n
    rounds = _Rounds()
    while True:
        flows = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.col("rank") * F.col("p")).alias("contrib"),
                F.max(F.when(F.col("own"), F.col("rank"))).alias("previous"),
                F.max(F.when(F.col("own"), F.col("has_out"))).alias("has_out"),
            )
        )
        new_rank = F.lit(base) + F.lit(damping) * (F.col("contrib") + F.lit(dangling / n))
        updated = rounds.keep(
            flows.select(
                "node", "has_out", new_rank.alias("rank"), (F.abs(new_rank - F.col("previous")) / new_rank).alias("rel")
            )
        )
        # One pass gives both the largest relative change and the next dangling mass.
        change, dangling = updated.select(
            F.max("rel"), F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = updated.select("node", "has_out", "rank")
        if change < tol:
            return ranks.select("node", "rank")
