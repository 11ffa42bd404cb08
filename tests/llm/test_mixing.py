import numpy as np
from pyspark.sql import functions as F

from eventsmith.llm import mixing
from eventsmith.llm.mixing import MARGINS, drawing_probabilities, mix, rake
from eventsmith.llm.topics import learn_topics


def test_raking_meets_all_margins():
    table = np.random.default_rng(1).random((4, 3, 2))
    table[0, 1] = 0
    targets = [np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25]), np.array([0.9, 0.1])]
    fitted = rake(table, targets)
    for axis, target in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple({0, 1, 2} - {axis})), target, atol=1e-7)
    assert (fitted[0, 1] == 0).all()


def test_sample_has_the_target_shares(spark):
    n = 12000
    docs = spark.range(n).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "books").alias("source"),
        F.when(F.col("id") % 4 < 3, "en").otherwise("de").alias("lang"),
        F.when(F.col("id") % 3 == 0, "goal match goal").otherwise("bread oven bread").alias("text"),
        F.lit(1).alias("topic"),
    )
    topics = learn_topics(docs, topics=2)
    sport, food = sorted(topics.names, key=lambda name: "goal" not in name)
    targets = {"source": {"web": 0.5, "books": 0.3}, "lang": {"en": 0.5, "de": 0.5}, "topic": {sport: 0.4, food: 0.6, "none": 0.2}}
    rows = drawing_probabilities(docs, targets, topics=topics).where("drawn").select(*MARGINS, "tokens").toPandas()
    shares = {m: (rows.groupby(m, dropna=False).tokens.sum() / rows.tokens.sum()).to_dict() for m in MARGINS}
    assert abs(shares["source"]["web"] - 0.5) < 0.03 and abs(shares["source"]["books"] - 0.3) < 0.03
    assert abs(shares["lang"]["de"] - 0.5) < 0.03
    assert abs(shares["topic"][sport] - 0.4) < 0.03
    assert len(rows) > n / 4
    assert mix(docs, targets).columns == docs.columns


def test_a_rare_cell_lowers_no_other(spark):
    many = spark.range(20000).selectExpr(
        "id AS doc_id", "repeat('some words ', 40) AS text", "if(id % 5 = 0, 'de', 'en') AS lang", "concat('s', id % 3) AS source"
    )
    one = spark.createDataFrame([(-1, "a few words", "fo", "rare")], many.schema)
    rows = drawing_probabilities(many.union(one))
    drawn = rows.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0]
    assert abs(drawn - 0.5) < 0.001
    assert rows.where("source = 'rare'").first().probability > 0.999


def test_every_source_has_its_own_target(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'some words' AS text", "'en' AS lang", "if(id < 3000, concat('site', id % 300), 'large') AS source"
    )
    rates = drawing_probabilities(docs).groupBy(F.col("source") == "large").agg(F.min("probability"), F.max("probability")).collect()
    (_, small, most), (_, large, _) = sorted(rates)
    assert most - small < 1e-6 and small > 2 * large


def test_large_tables_are_raked_alike(spark, monkeypatch):
    rows = [("a", "en", "t", 900), ("a", None, "t", 300), ("b", "en", "t", 90), ("b", None, "t", 30), (None, "en", "t", 1)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    weights = {m: mixing.target_weights(cells, m, None, 0.7) for m in MARGINS}
    here = {r[:3]: r.rate for r in mixing.sampling_rates(cells, weights, 0.5).collect()}
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    spread = {r[:3]: r.rate for r in mixing.sampling_rates(cells, weights, 0.5).collect()}
    assert here.keys() == spread.keys() and all(abs(here[cell] - spread[cell]) < 1e-6 for cell in here)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    assert mix(spark.createDataFrame([(1, None, None, None), (None, "", "x", "(rest)")], schema)).count() == 2
    odd = spark.createDataFrame([(None, None, None, None), (1, "a", None, "s"), (1, "a", None, "s"), (2, "b" * 99, "en", None)], schema)
    assert drawing_probabilities(odd).where("probability BETWEEN 0 AND 1").count() == 4
