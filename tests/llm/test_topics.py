import random

from pyspark.ml.feature import RegexTokenizer

from eventsmith.llm.topics import frequent_words, learn_topics

SUBJECTS = {
    "sport": ["goal", "match", "team", "league", "coach", "player"],
    "food": ["bread", "oven", "flour", "butter", "salt", "recipe"],
    "law": ["court", "judge", "claim", "appeal", "statute", "ruling"],
}


def _texts(spark, first, last):
    """Texts made up for the test: words of one subject each, between words that all share."""
    rows = []
    for i in range(first, last):
        subject = sorted(SUBJECTS)[i % 3]
        rows.append((i, subject, " and the ".join(random.Random(i).choices(SUBJECTS[subject], k=12))))
    return spark.createDataFrame(rows, "id long, subject string, text string")


def test_unseen_texts_take_the_topic_of_their_subject(spark):
    model = learn_topics(_texts(spark, 0, 300), topics=3)
    found = model.assign(_texts(spark, 300, 600)).select("subject", "topic").distinct().collect()
    assert len(found) == 3 and len({row.topic for row in found}) == 3
    assert all(set(row.topic.split()) <= set(SUBJECTS[row.subject]) for row in found)


def test_a_large_corpus_is_learned_from_a_sample(spark):
    model = learn_topics(_texts(spark, 0, 3000), topics=3, sample_texts=300)
    assert model.assign(_texts(spark, 0, 3000)).select("subject", "topic").distinct().count() == 3


def test_every_text_of_a_large_corpus_is_learned_from(spark):
    rare = [(f"zebra giraffe savanna number {chr(97 + i)}{chr(97 + i)}{chr(97 + i)}",) for i in range(3)]
    common = spark.range(30_000).selectExpr("concat('goal match team ', translate(id, '0123456789', 'abcdefghij')) text")
    model = learn_topics(common.union(spark.createDataFrame(rare, "text string")), topics=2)
    assert model.words.stages[2].numDocs == 30_003


def test_frequent_words_are_counted_over_all_texts(spark):
    texts = spark.createDataFrame([("Bread,bread\nsalt  oven",), ("(bread) SALT an an an",), ("salt;oven bread",), ("flour",)], "text string")
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\P{L}+", minTokenLength=3)
    assert frequent_words(texts, tokenizer) == ["bread", "salt", "oven", "flour"]
    assert frequent_words(texts.repartition(3), tokenizer, most=2) == ["bread", "salt"]


def test_odd_texts(spark):
    nothing = spark.createDataFrame([(None,), ("",), ("12 :-)",)], "text string")
    assert learn_topics(nothing) is None and learn_topics(nothing.limit(0)) is None
    texts = nothing.union(spark.createDataFrame([("word",), ("word",), ("other words " * 50_000,)], "text string"))
    model = learn_topics(texts)
    assert sorted(row.topic is None for row in model.assign(texts).collect()) == [False] * 3 + [True] * 3
