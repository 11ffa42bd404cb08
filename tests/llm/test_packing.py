import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventsmith.llm import packing
from eventsmith.llm.packing import Packer, Part, WordEncoder, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return WordEncoder(path)


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aB é\u0301İΣ'st1 \n\t\x1c\x85\u3000\u2003.<|>"), max_size=12) | st.text(st.characters(exclude_categories=["Cs"])))
def test_words_encode_like_the_whole_text(tokenizer, encoder, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(tokenizer, text)


def test_long_texts(tokenizer, encoder, monkeypatch):
    text = "It's 42 <|endoftext|> " * 300 + "x" * 3000 + " end"
    monkeypatch.setattr(packing, "BLOCK_CHARS", 17)
    monkeypatch.setattr(packing, "MAX_KNOWN_CHARS", 9)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(tokenizer, text)


def test_the_next_task_of_a_worker_knows_the_words_of_the_last_one(spark, path):
    def known_before(batches):
        encoder = packing.word_encoder(path)
        for batch in batches:
            for text in batch["text"]:
                yield pa.RecordBatch.from_pydict({"known": [text.as_py() in encoder.known]})
                encoder.encode(text.as_py())

    word = f"word{random.getrandbits(60)}"
    texts = spark.createDataFrame([(word,)] * 40, "text string").repartition(40)
    known = [row.known for row in texts.mapInArrow(known_before, "known boolean").collect()]
    # Each Python worker learns the word once, and there are fewer workers than tasks.
    assert known.count(False) <= spark.sparkContext.defaultParallelism < len(known)


@given(st.lists(st.integers(1, 50)))
def test_sequences_hold_everything_and_need_no_padding(sizes):
    packer, sequences = Packer(16), []
    for i, size in enumerate(sizes):
        sequences += packer.add(Part(i, 0, np.arange(size, dtype="<u4").tobytes(), size))
    closed = len(sequences)
    sequences += packer.finish()
    lengths = [sum(map(len, sequence)) for sequence in sequences]
    assert all(n == 16 for n in lengths[:closed]) and all(n in (1, 2, 4, 8, 16) for n in lengths[closed:])
    assert sum(n < 16 for n in lengths) <= 4
    found = sorted((part.doc, part.start, *np.frombuffer(part.ids, "<u4").tolist()) for sequence in sequences for part in sequence)
    assert all(ids[0] == start for _, start, *ids in found)
    assert [(doc, i) for doc, _, *ids in found for i in ids] == [(i, n) for i, size in enumerate(sizes) for n in range(size)]


def test_documents(spark, path, tokenizer):
    pick = random.Random(1)
    texts = [None, "", " ", "the same", "the same", "very long " * 5000]
    texts += [" ".join(pick.choices(["one", "Two", "três", "4,5"], k=pick.randint(1, 900))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, start int").repartition(3)
    pieces = pack_documents(docs, path).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and len(p.ids) == 4 * p.length
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert all(ids[i] == [*plain_ids(tokenizer, t), 1] for i, t in enumerate(texts))
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(sequences[p.sequence_id])
        sequences[p.sequence_id].append(p.length)
    lengths = [sum(parts) for parts in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= 2048 for n in lengths) and sum(n < 2048 for n in lengths) <= 3 * 11
    assert pack_documents(docs.limit(0), path).count() == 0


def test_capacity_must_be_a_power_of_two(spark, path):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), path, capacity=1000)
