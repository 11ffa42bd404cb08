import os

from pyspark.sql import functions as F

from eventsmith.llm import languages
from eventsmith.llm.languages import document_languages, guess_languages, learn_languages


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    rows = document_languages(spark, root).join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    right, n = rows.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_mixed_and_odd_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    langs, model = learn_languages(docs, 100)
    pure = {r.lang: r.text for r in docs.where("length(text) BETWEEN 1500 AND 2500").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    rows = [("en", pure["en"]), ("mix", pure["de"][:1500] + pure["es"][:800]), ("und", None), ("und", ""), ("und", "12 ?\n"), ("any", "é")]
    frame = spark.createDataFrame(rows, "want string, text string")
    for r in frame.select("want", guess_languages(frame.text, langs, model).alias("g")).collect():
        assert 0 <= r.g.score <= 1
        if r.want == "mix":
            assert r.g.langs == ["de", "es"] and abs(r.g.shares[0] - 0.65) < 0.08
        elif r.want == "any":
            assert r.g.lang in langs
        else:
            assert (r.g.lang, len(r.g.langs)) == (r.want, int(r.want != "und"))


def test_a_text_in_four_languages_keeps_them_all(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    langs, model = learn_languages(docs, 100)
    pure = docs.where("length(text) > 1500").groupBy("lang").agg(F.min("text").alias("text")).where("lang IS NOT NULL").orderBy("lang").limit(4).collect()
    frame = spark.createDataFrame([("\n".join(r.text[:1500] for r in pure),)], "text string")
    guess = frame.select(guess_languages(frame.text, langs, model).alias("g")).first().g
    assert len(pure) == 4 and sorted(guess.langs) == [r.lang for r in pure]
    assert all(abs(share - 0.25) < 0.05 for share in guess.shares)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    langs, model = learn_languages(empty)
    assert langs == []
    one = spark.createDataFrame([("abc",)], "text string")
    assert one.select(guess_languages(one.text, langs, model).alias("g")).first().g.lang == "und"


def test_a_sample_of_any_size_takes_rows(spark):
    ids = spark.range(200_000)
    assert 0 < ids.where(languages.sampled("id", F.lit(1e-4))).count() < 60
    assert ids.where(languages.sampled("id", F.lit(1.5))).count() == 200_000
    # Of three billion documents a sample of two thousand is a part far below a millionth.
    assert spark.range(1).select(F.lit(2000 / 3e12) * float(1 << 53) > 1).first()[0]
