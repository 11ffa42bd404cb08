"""Topics of texts, learned from the corpus itself.

The words of all texts are weighted by how telling they are, and k-means groups
the texts by them. Every text of the corpus then takes the topic whose centre is
nearest. A topic is named by the words that weigh most in it, so
that targets can be set for it. Texts of different languages share few words, so
a topic mostly stays within one language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsmith.tables import new_output_path
from eventsmith.workers import ship_package

TOPICS = 16
VOCABULARY = 8192
NAME_WORDS = 3
NO_LETTERS = string.punctuation + string.digits + string.whitespace


@dataclass
class TopicModel:
    words: PipelineModel
    clusters: KMeansModel
    names: list[str]

    def assign(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``topic`` in place of ``text``; null for a null text or one without words of three letters."""
        kept = [name for name in rows.columns if name != "text"]
        found = self.clusters.transform(self.words.transform(rows.fillna("", "text")))
        name = F.array(*map(F.lit, self.names))[F.col("topic_no")]
        return found.select(*kept, F.when(F.size("topic_words") > 0, name).alias("topic"))


def frequent_words(texts: DataFrame, tokenizer: RegexTokenizer, most: int = VOCABULARY) -> list[str]:
    """The ``most`` frequent words that ``tokenizer`` finds in the column ``text``, the most frequent first.

    What stands between spaces is counted first, without the case and the marks around it, so that each different
    piece is split into words only once.
    """
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pc.split_pattern(pc.ascii_lower(batch.column(0)), " ").flatten()
            counted = pc.value_counts(pc.ascii_trim(pieces, characters=NO_LETTERS))
            yield pa.RecordBatch.from_arrays(counted.flatten(), ["text", "n"])

    pieces = texts.select("text").mapInArrow(count, "text string, n long").groupBy("text").agg(F.sum("n").alias("n"))
    words = tokenizer.transform(pieces).select(F.explode(tokenizer.getOutputCol()).alias("word"), "n")
    counts = words.groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def learn_topics(texts: DataFrame, topics: int = TOPICS, sample_texts: int | None = None, seed: int = 1) -> TopicModel | None:
    """Learn at most ``topics`` topics from the column ``text``; None if no text has a word of three letters.

    Every text is learned from, and copies count once. A caller who wants a quick look
    can give ``sample_texts``: about so many are then drawn by a hash of the text, so that
    the same corpus gives the same sample.
    """
    spark = texts.sparkSession
    learned = texts.select("text").where(F.col("text").rlike(r"\p{L}{3}"))
    if sample_texts is not None:
        # The top 53 bits of a hash as a number in [0, 1).
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(1 << 53))
        learned = learned.where(chance < sample_texts / max(1, texts.count()))
    path = new_output_path(spark, "topics")
    learned.distinct().write.parquet(path)
    learned = spark.read.schema("text string").parquet(path)
    tokenizer = RegexTokenizer(inputCol="text", outputCol="topic_words", pattern=r"\p{L}+", gaps=False, minTokenLength=3)
    vocabulary = frequent_words(learned, tokenizer)
    if not vocabulary:
        return None
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="topic_words", outputCol="topic_counts")
    # Splitting texts into words costs most, so the counts are kept for both of the steps that learn from them.
    counts = counter.transform(tokenizer.transform(learned)).select("topic_counts").persist()
    try:
        weights = IDF(inputCol="topic_counts", outputCol="topic_weights").fit(counts)
        normalizer = Normalizer(inputCol="topic_weights", outputCol="topic_vector")
        vectors = normalizer.transform(weights.transform(counts)).select("topic_vector")
        # The block solver fails when there are fewer different texts than topics.
        clusters = KMeans(featuresCol="topic_vector", predictionCol="topic_no", k=max(2, topics), seed=seed, solver="row").fit(vectors)
    finally:
        counts.unpersist()
    words = PipelineModel(stages=[tokenizer, counter, weights, normalizer])
    leading = [(centre, (-centre).argsort(kind="stable")[:NAME_WORDS]) for centre in clusters.clusterCenters()]
    names = [" ".join(vocabulary[i] for i in first if centre[i] > 0) for centre, first in leading]
    return TopicModel(words, clusters, names)
