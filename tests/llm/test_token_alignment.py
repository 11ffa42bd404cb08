import hashlib
import os
import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventsmith.llm import token_alignment as ta


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.FIRST, ta.SECOND)]


@pytest.fixture(scope="module")
def aligner(paths):
    return ta.Aligner(*paths)


@pytest.fixture(scope="module")
def plain(paths, aligner):
    """Aligns whole texts by comparing all token ranges: ids of both, the groups and the links."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True

    def ranges(ids, texts):
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(texts[i]))
        return list(zip(ids, ends, ends[1:]))

    def align(text):
        if not text:
            return [], [], "", Counter()
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if any(b"".join(t[i] for i in ids) != (" " + text).encode() for ids, t in ((a, aligner.first_bytes), (b, aligner.second_bytes))):
            return [], [], "", Counter()
        a, b = ranges(a, aligner.first_bytes), ranges(b, aligner.second_bytes)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)] for lo, hi in zip([0, *cuts], cuts)]
        links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
        return a, b, ";".join("|".join(g) for g in groups), links

    return align


ODD_CHARACTERS = "aBe é\u0301'st1 \n\t\r\x1c\x85\u3000\u2003.<|>x0"


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.sampled_from(ODD_CHARACTERS), max_size=12) | st.text(st.characters(exclude_categories=["Cs"])))
@example("tail ")
def test_words_align_like_the_whole_text(aligner, plain, text):
    a, b, groups, links = plain(text)
    n_a, n_b, n_groups, n_links, got, same, other = aligner.align(text)
    assert (n_a, n_b, got, n_links) == (len(a), len(b), groups, links.total())
    assert n_groups == (groups.count(";") + 1 if groups else 0)
    assert Counter({(i, aligner.alike[i]): n for i, n in same}) + Counter({(i, j): n for i, j, n in other}) == links


def test_documents(spark, paths, plain, monkeypatch):
    monkeypatch.setattr(ta, "MAX_KNOWN_CHARS", 50)
    pick = random.Random(2)
    texts = [None, "", " ", "a▁b", "<|endoftext|> <s>", "tail ", "x\n\n  y\tz", "unbelievable " * 700, "日本語のテキスト" * 9]
    texts += [" ".join(pick.choices(["the", "internationalisation", "größer", "Ünïcode", "42,7", "xylophon"], k=9)) for _ in range(60)]
    texts += texts[:12]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    aligned = docs.select("doc_id", ta.aligned_tokens(docs.text, *paths).alias("found")).select("doc_id", "found.*")
    got = sorted(tuple(r) for r in ta.score_links(aligned).collect())
    all_links = [plain(t)[3] for t in texts]
    held = Counter(pair for links in all_links for pair in links)
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = []
    for i, (t, links) in enumerate(zip(texts, all_links)):
        a, b, groups, _ = plain(t)
        n_best = sum(n for (x, y), n in links.items() if held[x, y] == most[x])
        n_groups = groups.count(";") + 1 if groups else 0
        expected.append((i // 2, len(a), len(b), n_groups, links.total(), groups, n_best, sum(n * held[pair] for pair, n in links.items())))
    assert got == sorted(expected)
    assert ta.score_links(aligned.limit(0)).count() == 0


def test_query_digests(spark, data_root, plain):
    root = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(root, "documents.parquet")).limit(20).collect()}
    found = ta.document_alignment(spark, root)
    for r in found.where(F.col("doc_id").isin(list(texts))).collect():
        groups = plain(texts[r.doc_id])[2]
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
