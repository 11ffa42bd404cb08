"""A uniform random shuffle of a table into shards of exact size.

Rows are dealt in blocks. How many rows go from each block to each shard is
drawn beforehand, from the distribution that a full random permutation would
give (multivariate hypergeometric), so the shard sizes are exact and no task
needs to see more than its own block. Rows are permuted within their block,
sent to the shards in those numbers, and permuted again there.

All draws depend on the row's id and the seed only, never on how Spark split
the table, so a task that runs again after a lost executor does the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsmith.tables import load

#: log2 of the most blocks; with the counts for each shard this bounds what the driver holds.
MAX_BLOCK_BITS = 16
BLOCK_ROWS = 512


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls are good, without replacement, for urns of any size."""
    low, high = max(0, draws - bad), min(draws, good)
    mean = draws * good / max(1, good + bad)
    reach = 12 * (mean**0.5 + 1)
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    if low >= high:
        return min(low, high)
    k = np.arange(low, high, dtype=np.float64)
    odds = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(odds)))
    total = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows to send from each block to each shard, as a random permutation of all rows would.

    Row ``i`` sums to ``block_rows[i]`` and column ``j`` to ``shard_rows[j]``.
    """
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = []
    for rows in block_rows:
        sent, others = [], sum(room)
        for shard, free in enumerate(room):
            others -= free
            n = _hypergeometric(rng, free, others, rows)
            sent.append(n)
            room[shard] -= n
            rows -= n
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` in uniformly random order, in shards whose sizes differ by one at most.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in its
    shard, from 0 without gaps), replacing columns of those names. ``key``
    should tell rows apart: rows that share it, or lack it, are still placed one
    by one, but stay in one block.
    """
    spark = docs.sparkSession

    def random(step: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(step), F.col(key))

    fine = F.pmod(random(0), F.lit(1 << MAX_BLOCK_BITS))
    counts = {row.block: row["count"] for row in docs.groupBy(fine.alias("block")).count().collect()}
    rows = sum(counts.values())
    bits = min(MAX_BLOCK_BITS, max(0, (rows // BLOCK_ROWS).bit_length() - 1))
    block_rows = [0] * (1 << bits)
    for block, n in counts.items():
        block_rows[block % len(block_rows)] += n
    shard_rows = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    ends = np.cumsum(communication_matrix(block_rows, shard_rows, seed), axis=1).tolist()
    matrix = F.broadcast(spark.createDataFrame(list(enumerate(ends)), "block long, ends array<long>"))
    cell_bits = max(0, bits - (shards - 1).bit_length())

    def sent(rows: DataFrame, ties: list[Column]) -> DataFrame:
        """Each row's shard, by its random place in its block, and its cell within the shard."""
        in_block = Window.partitionBy("block").orderBy(random(1), *ties)
        cell = F.shiftrightunsigned(random(2), 64 - cell_bits) if cell_bits else F.lit(0).cast("long")
        placed = rows.withColumn("block", F.pmod(random(0), F.lit(len(block_rows))))
        placed = placed.withColumn("place", F.row_number().over(in_block)).join(matrix, "block")
        shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
        return placed.withColumn("shard", shard).withColumn("cell", cell).drop("block", "place", "ends")

    # Rows that share a key share their cell, so the counts do not depend on how ties are broken.
    cells = sent(docs.select(key), []).groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    plain = [F.col(name) for name, kind in docs.dtypes if name in kept and "map<" not in kind and kind != "variant"]
    packed = docs.select(F.col(key), F.struct(*kept).alias("row"), F.xxhash64(*plain).alias("tie"))
    in_cell = Window.partitionBy("shard", "cell").orderBy(random(2), "tie")
    placed = sent(packed, [F.col("tie")]).withColumn("place", F.row_number().over(in_cell) - 1)
    placed = placed.join(F.broadcast(offsets), ["shard", "cell"])
    return placed.select("row.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: where it went in a shuffle into eight shards, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(load(spark, root, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
