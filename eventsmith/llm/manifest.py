"""A Merkle manifest of a dataset: one digest for the whole, and for each row a proof that it belongs.

Each source has a tree over its rows in the order of their ids, and one more
tree joins the sources. A node is the digest of up to three nodes below it. To
build a tree, every row's place in it is written in digits of base three. Rows
that differ only in the last digit are siblings: grouping that digit away nests
them in their parent, and so on upwards.

A tree of any size is built in blocks of a few levels. A block nests all that
it holds in one row, so its rows' proofs are read off that row without a join.
The roots of the blocks are the leaves of the next layer of blocks. Only they
are joined, to give each block the path that leads on from its root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsmith.operators.lookups import sized_broadcast
from eventsmith.tables import new_output_path

FANOUT = 3
#: Levels of a tree in one block, which then holds up to 729 rows.
BLOCK_LEVELS = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The steps from a row to the root: at each, the digests of the siblings before and after, joined.
PATH = "array<struct<before string, after string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record in hex. Each value is preceded by its length, so that none runs into the next."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, from the row upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path; another than the manifest's if the row has changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _saved(rows: DataFrame) -> DataFrame:
    path = new_output_path(rows.sparkSession, "manifest")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``rank`` in its ``tree``, by ``order``, and the tree's ``size``.

    All trees are sorted together over all tasks, so a large one takes many.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits number the partitions, the lower 33 the rows of each.
    ordered = _saved(ordered.withColumn("place", F.monotonically_increasing_id())).withColumn("part", F.shiftright("place", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    ranked = ordered.join(sized_broadcast(parts), ["tree", "part"])
    return ranked.withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda child: child["node"]["digest"]), "")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nest nodes (``tree, size, rank, digest, row``) into blocks: ``tree, size, rank`` and the root ``node``.

    A parent is made at each level on which the tree still has several nodes.
    """
    digits = [f"digit_{level}" for level in reversed(range(levels))]
    place = {f"digit_{level}": F.expr(f"rank DIV {FANOUT**level} % {FANOUT}") for level in range(levels)}
    nested = nodes.select(
        "tree", "size", F.expr(f"rank DIV {FANOUT**levels}").alias("block"),
        *[place[digit].alias(digit) for digit in digits], F.struct("digest", "row").alias("node"),
    ).repartition("tree", "block")  # every grouping below finds its rows together
    for level in range(levels):
        digit = digits.pop()
        grouped = nested.groupBy("tree", "size", "block", *digits).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("children"))
        single = F.col("children")[0]["node"]["digest"]
        digest = F.when(F.col("size") > FANOUT**level, F.sha2(_joined(F.col("children")), 256)).otherwise(single)
        nested = grouped.select("tree", "size", "block", *digits, F.struct(digest.alias("digest"), "children").alias("node"))
    return nested.withColumnRenamed("block", "rank")


def _leaves(node: Column, size: Column, path: Column, levels: int) -> Column:
    """All rows below ``node`` with their paths, given the path that leads on from ``node``."""
    if levels == 0:
        return F.array(F.struct(node["row"].alias("row"), node["digest"].alias("digest"), path.alias("path")))
    children = node["children"]

    def below(child: Column, at: Column) -> Column:
        before = _joined(F.filter(children, lambda _, i: i < at))
        after = _joined(F.filter(children, lambda _, i: i > at))
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        on = F.when(size > FANOUT ** (levels - 1), F.concat(step, path)).otherwise(path)
        return _leaves(child["node"], size, on, levels - 1)

    return F.flatten(F.transform(children, below))


def _build(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The layers of blocks over ranked ``nodes``, lowest first, and the ``tree`` and ``digest`` of each root."""
    layers = []
    while True:
        layers.append(_saved(_blocks(nodes, levels)))
        nodes = layers[-1].select(
            "tree", F.ceil(F.col("size") / FANOUT**levels).alias("size"), "rank", "node.digest", F.lit(None).cast("string").alias("row")
        )
        if nodes.where("size > 1").isEmpty():
            return layers, nodes.select("tree", "digest")


def _paths(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The rows of the lowest layer with their ``digest`` and ``path``; other columns of ``above`` are handed down.

    ``above`` has the ``tree`` and the ``path`` that leads on from its root.
    """
    handed = [name for name in above.columns if name not in ("tree", "path")]
    above = above.withColumn("rank", F.lit(0).cast("long"))
    for i, blocks in reversed(list(enumerate(layers))):
        met = blocks.join(sized_broadcast(above), ["tree", "rank"])
        leaves = met.select("tree", "rank", "size", *handed, F.posexplode(_leaves(F.col("node"), F.col("size"), F.col("path"), levels)).alias("at", "leaf"))
        place = F.col("rank") * FANOUT**levels + F.col("at")
        above = leaves.select("tree", place.alias("rank"), "leaf.path", *handed, *(["leaf.row", "leaf.digest"] if i == 0 else []))
    return above


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, carry: Sequence[str] = (), block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """One row per document: its digest ``leaf``, its source's ``subroot``, the ``root``, and the ``path`` to it.

    ``columns`` are covered by the digests; the first orders the rows of a
    source, and the second is the source. Nulls count as values, and come first.
    Rows that share an id are ordered by their digests. Columns named in ``carry``
    are passed through without being covered. ``folded_root`` checks a row's
    digest against the root. An empty table has no rows and no root.
    """
    key, source = columns[:2]
    # A null source is '' and any other starts with a letter, so nulls are first and equal one another.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit(""))
    row = F.struct(key, source, *[name for name in carry if name not in (key, source)])
    leaves = _saved(docs.select(tree.alias("tree"), F.col(key).alias("key"), record_digest(*map(F.col, columns)).alias("digest"), row.alias("row")))
    layers, subroots = _build(_ranked(leaves, ["key", "digest"]), block_levels)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    top_layers, root = _build(_ranked(sources, ["row"]), block_levels)
    start = root.select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = _paths(top_layers, start, block_levels).select(F.col("row").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    found = _paths(layers, above, block_levels)
    return found.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
