import random
import re

from eventsmith.llm.quality import keep_good_documents, quality_report


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(text):
    words = words_in(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words_in(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(marked),
        len(words) < 50 or 100 * len(marked) > 50 * len(words),
    )


def prose(seed, n):
    """Made-up words for the test, drawn from a vocabulary large enough to look like prose."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices(["ta", "re", "mi", "on", "the", "ga"], k=pick.randint(1, 4))) for _ in range(900)]
    return " ".join(pick.choices(vocabulary, k=n))


def test_statistics_match_a_plain_count(spark):
    texts = [
        None, "", " \t\n", "one", "a b c a b c", "x y z q", "é é é é", "l 1\nl 1\n\n \nl 1 ", "#*$ %&| <>",
        "a b a b a b a", prose(1, 70), prose(2, 30) + "\n" + prose(2, 30), "\x00 \x1c \x85",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.q for r in rows.select("id", quality_report(rows.text).alias("q")).collect()}
    for i, text in enumerate(texts):
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == expected(text), text


def test_prose_stays_and_repetition_and_noise_go(spark):
    pick = random.Random(3)
    noise = " ".join("".join(chr(pick.randrange(33, 127)) for _ in range(60)) for _ in range(60))
    half = prose(4, 800) + " " + " ".join(f"{i % 10}aaaa" * 40 for i in range(100))
    docs = [(1, prose(5, 300), "a"), (2, prose(6, 9000), None), (3, "spam and eggs " * 400, "a"), (4, noise, "a"), (5, None, "a"), (6, half, "a")]
    kept = keep_good_documents(spark.createDataFrame(docs, "doc_id long, text string, kept string"))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_no_documents(spark):
    assert keep_good_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
