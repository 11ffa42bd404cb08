import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventsmith.llm.manifest import COLUMNS, dataset_manifest, folded_root, proof_digest, record_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def rise(level):
    """The root over some digests, and the siblings of each from below."""
    if len(level) == 1:
        return level[0], [""]
    runs = [level[i : i + 3] for i in range(0, len(level), 3)]
    root, above = rise([digest("".join(run)) for run in runs])
    return root, ["".join(run[:i] + run[i + 1 :]) + above[at] for at, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    """Plain construction of all trees: (doc_id, leaf, subroot, root, digest of the proof) for each row."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r))) for s in sources}
    trees = {s: rise([leaf(r) for r in own[s]]) for s in sources}
    root, above = rise([trees[s][0] for s in sources])
    return [
        (r[0], leaf(r), trees[s][0], root, digest(path + on))
        for s, on in zip(sources, above)
        for r, path in zip(own[s], trees[s][1])
    ]


def make_rows(n, seed=1):
    pick = random.Random(seed)
    sources = ["hot"] * 6 + ["é", "z", "", "Z", None, "a", "b", "c", "d", "e", "f"]
    return [(i, pick.choice(sources), pick.choice(["en", None]), pick.randrange(99), pick.choice([None, "", "x\ny", "é" * i])) for i in range(n)]


@pytest.mark.parametrize(("n", "block_levels"), [(1, 2), (2, 1), (10, 1), (200, 2), (300, 6)])
def test_matches_plain_trees(spark, n, block_levels):
    rows = make_rows(n)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = dataset_manifest(docs, block_levels=block_levels)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")))
    assert sorted(tuple(r) for r in got.collect()) == sorted((*r, r[3]) for r in expected(rows))


def test_changed_rows_lead_to_another_root(spark):
    docs = spark.createDataFrame(make_rows(60), SCHEMA)
    received = docs.withColumn("path", record_digest(*map(F.col, COLUMNS[:-1]), F.translate("text", "\n", "")))
    found = dataset_manifest(received.withColumnRenamed("path", "received"), carry=["received"])
    fits = found.select("doc_id", (folded_root(F.col("received"), F.col("path")) == F.col("root")).alias("fits"))
    changed = {r.doc_id for r in docs.collect() if "\n" in (r.text or "")}
    assert {r.doc_id for r in fits.where("NOT fits").collect()} == changed


def test_odd_rows(spark):
    twice = [(None, None, None, None, None)] * 2 + [(5, "a", "x", 1, "t")] * 3 + [(5, "a", "x", 2, "t")]
    docs = spark.createDataFrame([(*r, 0) for r in twice], SCHEMA + ", tree int")
    rows = dataset_manifest(docs, block_levels=1).collect()
    assert len(rows) == 6 and len({r.root for r in rows}) == 1 and len({r.leaf for r in rows}) == 3
    assert dataset_manifest(docs.limit(0)).count() == 0
