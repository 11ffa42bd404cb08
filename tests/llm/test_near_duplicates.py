import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventsmith.llm import near_duplicates
from eventsmith.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups_of(prints, max_bits):
    """Least id reachable from each id, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            near = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
            if near < label[i]:
                label[i], changed = near, True
    return label


def test_fingerprints_and_groups_match_all_pairs(spark):
    pick = random.Random(5)
    words = [f"wörd{i}" for i in range(300)]
    texts = [None, "", "  ", "One", "one", "Two words", "two  WORDS\n", "É", "é"]
    for _ in range(25):
        base = pick.choices(words, k=pick.choice([5, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(3):
            base[pick.randrange(len(base))] = "changed"
            texts.append("  ".join(base).upper())
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i * 3: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    expected = groups_of(prints, 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("key_rows", [64, 0.01, 0.0001])
def test_links_over_clustered_fingerprints(spark, monkeypatch, key_rows):
    monkeypatch.setattr(near_duplicates, "KEY_ROWS", key_rows)
    pick = random.Random(9)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        center = pick.getrandbits(64)
        for _ in range(40):
            prints.add(center)
            if pick.random() < 0.3:
                center = pick.choice([*prints])
            for _ in range(pick.randint(1, 5)):
                center ^= 1 << pick.randrange(64)
    prints = dict(enumerate(sorted(prints)))
    signed = [(i, int(np.array(p, np.uint64).view(np.int64))) for i, p in prints.items()]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    links = [(r.a, r.b) for r in near_duplicates.near_fingerprint_links(nodes, 3).collect()]
    label = dict(zip(prints, prints))
    for _ in prints:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert label == groups_of(prints, 3)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d")], empty.schema)
    assert near_duplicate_groups(rows).where(F.col("component_id") == 4).count() == 4
    assert drop_near_duplicates(rows).count() == 4


def test_trie_join_in_small_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIR_BLOCK", 40)
    pick = random.Random(2)
    values = sorted({pick.getrandbits(12) << 30 | 7 for _ in range(500)} | {pick.getrandbits(64) >> 4 for _ in range(200)})
    found = near_duplicates._join_trie(np.array(values, np.uint64), 4, 2)
    label = groups_of({i: value for i, value in enumerate(values)}, 2)
    assert found.tolist() == [label[i] for i in range(len(values))]
