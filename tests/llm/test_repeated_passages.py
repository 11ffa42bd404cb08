import os
import random

import numpy as np
import pytest

from eventsmith.llm import repeated_passages as rp


def expected(docs):
    """Remaining bytes, removed bytes and stretches for each id, by looking at every window in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), left, int(gone.sum()), int((gone[1:] < gone[:-1]).sum()))
    return out


def cut(spark, docs, chunk_bytes=1 << 24):
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_spans int").repartition(7)
    return {r.doc_id: (r.n_bytes, bytes(r.text), r.n_removed, r.n_spans) for r in rp.cut_repeated_passages(frame, chunk_bytes).collect()}


@pytest.mark.parametrize("chunk", [1, 3000, 1 << 24])
def test_matches_a_search_of_every_window(spark, chunk):
    pick = random.Random(chunk)
    words = ["on", "the", "rée", "ting", "a", "stle", "ou", "ß"]
    passages = [" ".join(pick.choices(words, k=k)) for k in (20, 28, 30, 60, 200)]
    texts = [None, "", "a" * 99, "a" * 100, "b" * 350, "ab" * 300, passages[4], passages[4], passages[4][:-1]]
    for _ in range(60):
        parts = [" ".join(pick.choices(words, k=pick.randint(0, 40)))]
        for _ in range(pick.randint(0, 4)):
            passage = pick.choice(passages)
            parts += [passage[pick.randint(0, 30) :], " ".join(pick.choices(words, k=pick.randint(0, 40)))]
        texts.append("".join(parts))
    docs = [(i * 7 % 101, text, 0) for i, text in enumerate(texts)]
    assert cut(spark, docs, chunk) == expected([d[:2] for d in docs])


def test_sample_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet")).select("doc_id", "text")
        got = {r.doc_id: (r.n_bytes, bytes(r.text), r.n_removed, r.n_spans) for r in rp.cut_repeated_passages(docs).collect()}
        assert got == expected([tuple(r) for r in docs.collect()])


def test_no_rows_and_no_ids(spark):
    assert cut(spark, []) == {}
    assert cut(spark, [(None, "x" * 500, 0)]) == {None: (500, b"x" * 500, 0, 0)}
    assert cut(spark, [(1, "same text " * 5, 0), (1, "same text " * 5, 0)]) == {1: (50, b"same text " * 5, 0, 0)}


def test_multikey_groups():
    rows = np.random.default_rng(1).integers(0, 2, (500, 19), dtype=np.uint8)
    rows[:, :12] = 7
    groups = rp.multikey_groups(rows)
    texts = [row.tobytes() for row in rows]
    assert len(set(groups)) == len(set(texts)) == len(set(zip(groups.tolist(), texts)))


def test_runs_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(rp, "BLOCK", 300)
    texts = [np.random.default_rng(i).integers(97, 100, size, dtype=np.uint8).tobytes() for i, size in enumerate([700, 0, 50, 100, 101, 950])]
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    anchor, first, last, position = rp._runs(np.frombuffer(b"".join(texts), np.uint8), starts)
    windows = [w for a, b in zip(first, last) for w in range(a, b)]
    assert windows == [s + i for s, n in zip(starts, sizes) for i in range(n - 99)]
    assert ((last - 1 <= position) & (position + rp.ANCHOR <= first + 100)).all()
