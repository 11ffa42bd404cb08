"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
shingles, so similar texts differ in few bits. To find all pairs within a
number of bits, the fingerprints are dealt out by some of their bit blocks:
two that differ in at most ``d`` bits agree wholly in ``k`` of ``d + k`` blocks.
Fingerprints that agree in such a key form a binary trie, which is joined
with itself by walking pairs of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsmith.operators.graphs import connected_components
from eventsmith.tables import load, shared_dir
from eventsmith.workers import ship_package

BITS = 64
SEED = 42
#: Hashes whose bits are counted at a time.
HASH_BLOCK = 1 << 16
#: Node pairs that a trie join expands at a time.
PAIR_BLOCK = 1 << 15
#: Fingerprints wanted for each key at most, on average, when the number of key blocks is chosen.
KEY_ROWS = 64


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()  # for bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    width = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a : b - 1], SEED) for a, b in zip(ends, ends[width:])], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The 64-bit SimHash of a text's lower-cased word shingles, as a signed long.

    Repeated shingles count each time. A text shorter than a shingle is one
    shingle; a text without words, or a null, has fingerprint 0.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


class _Components:
    """Which positions of an array have been linked, directly or not."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)
        self._note_changes()

    def _note_changes(self) -> None:
        self.changes = np.concatenate(([0], np.cumsum(self.root[1:] != self.root[:-1])))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up
        self._note_changes()

    def joined(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Whether all of ``[a, a_end)`` and ``[b, b_end)`` are in one component."""
        whole = (self.changes[a_end - 1] == self.changes[a]) & (self.changes[b_end - 1] == self.changes[b])
        return whole & (self.root[a] == self.root[b])


def _join_trie(values: np.ndarray, key_bits: int, max_bits: int) -> np.ndarray:
    """Link sorted distinct 64-bit ``values`` with equal first ``key_bits`` that differ in ``max_bits`` at most.

    Returns for each position the least position linked with it. A node of
    the binary trie is a range of ``values`` with a common prefix. Pairs of
    nodes are walked together, adding up the bits in which they differ; a pair
    is left when it exceeds ``max_bits``, or when links found so far already
    connect all that is below it, so a dense group does not cost all its pairs.
    """
    found = _Components(len(values))
    if len(values) < 2:
        return found.root
    keys = values >> np.uint64(BITS - key_bits)
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    end = np.append(start[1:], len(values))
    many = end - start > 1
    start, end = start[many], end[many]
    # Rows: start and end of the first node, start and end of the second, depth, differing bits.
    todo = [np.stack((start, end, start, end, np.full(len(start), key_bits), np.zeros(len(start), np.int64)))]
    while todo:
        block = todo.pop()
        while todo and block.shape[1] + todo[-1].shape[1] <= PAIR_BLOCK:
            block = np.concatenate((todo.pop(), block), axis=1)
        if block.shape[1] > PAIR_BLOCK:
            todo.append(block[:, :-PAIR_BLOCK])
            block = block[:, -PAIR_BLOCK:]
        block = block[:, ~found.joined(*block[:4])]
        a, a_end, b, b_end, depth, differing = block
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        if near.any():
            found.link(left[near], right[near])
        a, a_end, b, b_end, depth, differing = block[:, ~single]
        if not len(a):
            continue
        bit = np.uint64(1) << (BITS - 1 - depth).astype(np.uint64)
        middle = [
            np.clip(np.searchsorted(values, (values[lo] & ~(bit | (bit - np.uint64(1)))) | bit), lo, hi)
            for lo, hi in ((a, a_end), (b, b_end))
        ]
        same = a == b
        apart = [
            np.stack((a, middle[0], middle[1], b_end, depth + 1, differing + 1)),
            np.stack((middle[0], a_end, b, middle[1], depth + 1, differing + 1))[:, ~same],
        ]
        alike = [
            np.stack((a, middle[0], b, middle[1], depth + 1, differing)),
            np.stack((middle[0], a_end, middle[1], b_end, depth + 1, differing)),
        ]
        for below in (apart, alike):  # pairs alike so far come first, as they link most
            pairs = np.concatenate(below, axis=1)
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[5] <= max_bits)]
            if pairs.shape[1]:
                todo.append(pairs)
    return found.root


def _blocks(rows: int, max_bits: int) -> tuple[list[tuple[int, int]], int]:
    """Bit blocks as (first bit, width), and how many of them make a key."""
    for agreeing in range(1, 4):
        n = max_bits + agreeing
        if rows / 2 ** (BITS * agreeing // n) <= KEY_ROWS:
            break
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], agreeing


def _reordered(value: Column, blocks: list[tuple[int, int]]) -> Column:
    """The bits of ``value`` with its blocks put one after another, the first on top."""
    out, top = F.lit(0).cast("long"), BITS
    for first, width in blocks:
        top -= width
        part = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(part, top))
    return out


def near_fingerprint_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints are within ``max_bits`` bits.

    ``nodes`` has a long ``node`` and a distinct long ``fingerprint`` in each row.
    Not every near pair is a link, but each is connected through links.
    """
    ship_package(nodes.sparkSession)
    blocks, agreeing = _blocks(nodes.count(), max_bits)
    orders = []
    for chosen in combinations(range(len(blocks)), agreeing):
        rest = [i for i in range(len(blocks)) if i not in chosen]
        orders.append([blocks[i] for i in (*chosen, *rest)])
    key_bits = [sum(width for _, width in order[:agreeing]) for order in orders]
    dealt = nodes.select(
        "node",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("trie"),
                        _reordered(F.col("fingerprint"), order).alias("value"),
                        F.shiftrightunsigned(_reordered(F.col("fingerprint"), order), BITS - key_bits[i]).alias("key"),
                    )
                    for i, order in enumerate(orders)
                ]
            )
        ).alias("at"),
    ).select("node", "at.*")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches if batch.num_rows]
        if not rows:
            return
        node, trie, value = (np.concatenate(column) for column in zip(*rows))
        for i in np.unique(trie):
            own = trie == i
            values, nodes_here = value[own].view(np.uint64), node[own]
            order = np.argsort(values)
            values, nodes_here = values[order], nodes_here[order]
            root = _join_trie(values, key_bits[i], max_bits)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes_here[moved]), pa.array(nodes_here[root[moved]])], ["a", "b"])

    return dealt.repartition("trie", "key").select("node", "trie", "value").mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are within ``max_bits`` bits, directly or through others.

    Takes ``doc_id`` (long) and ``text``; returns for each row ``doc_id``, the
    signed long ``fingerprint`` and ``component_id``, the least ``doc_id`` of the
    group. Texts without words have fingerprint 0 and are linked like any
    other. A row without an id belongs to the group of its fingerprint.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash(docs["text"], shingle_words).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_fingerprint_links(nodes.where("node IS NOT NULL"), max_bits))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without those that are near a kept one: each group keeps its least ``doc_id``.

    All columns stay. Rows without an id are kept, as nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its fingerprint in hex and the least id of its near-duplicate group."""
    groups = near_duplicate_groups(load(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
