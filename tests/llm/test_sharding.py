from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventsmith.llm import sharding
from eventsmith.llm.sharding import communication_matrix, shuffle_into_shards


def test_matrix_has_exact_sums_and_the_right_spread():
    draws = []
    for seed in range(2000):
        matrix = np.array(communication_matrix([30, 0, 50, 20], [40, 35, 25], seed))
        assert matrix.min() >= 0
        assert matrix.sum(axis=1).tolist() == [30, 0, 50, 20]
        assert matrix.sum(axis=0).tolist() == [40, 35, 25]
        draws.append(matrix[2, 1])
    # 50 of 100 rows, 35 of them for the shard: mean 17.5, variance 50 * .35 * .65 * 50 / 99.
    assert abs(np.mean(draws) - 17.5) < 0.25
    assert abs(np.var(draws) - 5.745) < 0.6
    large = communication_matrix([4 * 10**9, 6 * 10**9], [5 * 10**9, 5 * 10**9], 1)
    assert np.sum(large) == 10**10


@pytest.mark.parametrize("rows", [0, 1, 7, 3001])
def test_every_row_once_in_exact_shards(spark, monkeypatch, rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), (F.col("id") % 3).alias("row"))
    out = shuffle_into_shards(docs, 8)
    assert out.columns == ["doc_id", "row", "shard", "slot"]
    got = out.collect()
    assert sorted((r.doc_id, r.row) for r in got) == [(i, i % 3) for i in range(rows)]
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values(), default=0) - min((sizes[s] for s in range(8)), default=0) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    if rows > 1000:
        again = shuffle_into_shards(docs.repartition(5), 8).collect()
        assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}
        places = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
        assert abs(np.corrcoef(places, range(rows))[0, 1]) < 0.08


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a")] * 5 + [(3, "b")] * 6 + [(3, "c"), (4, None)], "doc_id long, text string")
    got = shuffle_into_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s, n in enumerate([4, 3, 3, 3]) for i in range(n)]
