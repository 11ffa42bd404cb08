import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_their_promises(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert out.join(docs, docs.columns, "left_semi").count() == out.count() > 200
    assert out.select("shard").distinct().count() == corpus_pipeline.SHARDS


def test_stages_take_odd_rows(spark, data_root):
    root = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).withColumn("kept", F.lit(1))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() > 0
        assert stage(spark, docs.limit(0), root).count() == 0
