import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from eventsmith.llm import token_counts as tc


@pytest.fixture(scope="module")
def pieces():
    return tc.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], tc.VOCABULARY))


def plain_count(word, pieces):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[s][0] + pieces[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
        best.append(max(options))
    return -best[-1][1]


def test_trie_matches_plain_search(pieces):
    trie = tc.PieceTrie(pieces)
    pick = random.Random(4)
    words = ["", "a", " the", "thé", "the" * 60, "=" * 300, "日本語"]
    words += ["".join(pick.choices(["th", "e", "ing", "ou", "é", "x", "re"], k=pick.randint(1, 9))) for _ in range(500)]
    for word in words:
        assert trie.count(word.encode()) == plain_count(word.encode(), pieces), word


def test_agrees_with_a_unigram_tokenizer(pieces):
    ascii_pieces = [(p.decode(), s) for p, s in pieces.items() if p.isascii()]
    model = Tokenizer(Unigram([("<unk>", -99.0), *ascii_pieces], 0))
    trie = tc.PieceTrie(pieces)
    words = "internationalization of restlessness thingoreble xylophonic unbelievable 12345 hello".split()
    assert [trie.count(w.encode()) for w in words] == [len(model.encode(w).ids) for w in words]


def test_texts(spark, pieces, monkeypatch):
    monkeypatch.setattr(tc, "MAX_NODES", 5)
    texts = [None, "", " ", "Don't stop, 42 times!", "the the the", "é\n\n  é", "a" * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id int, text string, n_tokens int")
    rows = docs.select("doc_id", tc.token_counts(docs.text, pieces).alias("n")).collect()
    for r in rows:
        words = tc.PATTERN.findall(texts[r.doc_id] or "")
        assert (r.n.n_pretokens, r.n.n_tokens) == (len(words), sum(plain_count(w.encode(), pieces) for w in words))
    assert docs.limit(0).select(tc.token_counts(docs.text, pieces)).count() == 0
