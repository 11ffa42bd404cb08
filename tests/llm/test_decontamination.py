import random
import re

from eventsmith.llm.decontamination import contamination, drop_contaminated


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item_words = words_of(item)
        width = min(13, len(item_words))
        windows = {tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)} if width else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_counts_match_a_plain_search(spark):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "ß1"]
    items = [(i, " ".join(pick.choices(vocabulary, k=k))) for i, k in enumerate([13, 14, 30, 60, 12, 7, 5, 2])]
    items += [(20, items[2][1]), (21, None), (22, " ,;")]
    texts = [None, "", "-", "w1", items[7][1], items[4][1].upper(), items[2][1].replace(" ", " ,\n")]
    for _ in range(60):
        parts = [pick.choices(vocabulary, k=pick.choice([0, 3, 20, 200]))]
        for _ in range(pick.randint(0, 3)):
            passage = words_of(pick.choice(items)[1])
            start = pick.randint(0, max(0, len(passage) - 13))
            parts += [passage[start : start + pick.randint(5, 20)], pick.choices(vocabulary, k=pick.randint(0, 9))]
        texts.append(" ".join(word for part in parts for word in part))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, bench).collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(texts)}
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, row in got.items() if not row[3]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert contamination(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c")], none.schema)
    assert sorted(r.n_words for r in contamination(one, items).collect()) == [1, 2]
    assert drop_contaminated(one, items).count() == 3
