"""The languages that a document is written in, and their shares.

Each language has a model of character trigrams. A document is taken as a
mixture: every short stretch of it comes from one language, and expectation
maximisation estimates the shares from how likely each stretch is in each
language. More languages always fit better, so each one added must raise the
likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsmith.tables import load
from eventsmith.workers import ship_package

BUCKETS = 1 << 16
#: Trigrams that are taken to be in one language.
STRETCH = 24
ROUNDS = 8
#: Documents of each language that a model is fitted on, about.
SAMPLE_DOCS = 2000
#: Log-probabilities held at a time.
MAX_CELLS = 4_000_000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
GUESS = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("langs", T.ArrayType(T.StringType())),
        T.StructField("shares", T.ArrayType(T.DoubleType())),
    ]
)


def _trigrams(text: str) -> np.ndarray:
    """Bucket of each character trigram, in lower case and with all ASCII but letters as spaces."""
    codes = np.frombuffer(f"  {text.lower()}".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ mixed >> 15) % BUCKETS


def sampled(key: str, part: Column) -> Column:
    """Whether a row is in a sample of the given part of all rows, however small, by the top 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) < part * float(1 << 53)


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages of ``text, lang, doc_id`` rows, and the log-probability of each trigram bucket in each.

    Rows without a text or language are left out. Of a language with more than
    ``sample_docs`` documents about that many are used, chosen by a hash of
    ``doc_id``, so what reaches the driver is bounded by the number of languages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").count().collect()
    if not sizes:
        return [], np.zeros((0, BUCKETS), np.float32)
    parts = spark.createDataFrame([(r.lang, sample_docs / r["count"]) for r in sizes], "lang string, part double")
    sample = docs.join(F.broadcast(parts), "lang").where(sampled("doc_id", F.col("part")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                sums[lang] += np.bincount(_trigrams(text), minlength=BUCKETS)
        for lang, found in sums.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])], ["lang", "bucket", "n"]
            )

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    counts = np.full((len(langs), BUCKETS), 0.1)
    rows = np.searchsorted(np.array(langs, dtype=object), np.array(table["lang"].to_pylist(), dtype=object))
    counts[rows, table["bucket"].to_numpy()] += table["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _fit(likely: np.ndarray, top: np.ndarray, first: np.ndarray, doc: np.ndarray, allowed: np.ndarray) -> tuple:
    """Language shares of each document by expectation maximisation, and its log-likelihood.

    ``likely`` has each stretch's likelihood over the best language's, whose
    logarithm is ``top``; ``first`` is each document's first stretch.
    """
    size = np.bincount(doc, minlength=len(first))[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weighted = likely * shares[doc]
        weighted /= weighted.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(weighted, first, axis=0) / size
        shares = (shares + 1e-12) * allowed
        shares /= shares.sum(axis=1, keepdims=True)
    return shares, np.add.reduceat(np.log((likely * shares[doc]).sum(axis=1) + 1e-300) + top, first)


def language_shares(texts: list[str], model: np.ndarray) -> np.ndarray:
    """One row per non-empty text: the share of each language, 0 for those not selected."""
    logs, first = [], [0]
    for text in texts:
        grams = _trigrams(text)
        for start in range(0, len(grams), step := max(1, MAX_CELLS // len(model) // STRETCH) * STRETCH):
            part = model[:, grams[start : start + step]]
            logs.append(np.add.reduceat(part, np.arange(0, part.shape[1], STRETCH), axis=1).T.astype(np.float64))
        first.append(first[-1] + -(-len(grams) // STRETCH))
    logs = np.concatenate(logs)
    first, sizes = np.array(first[:-1]), np.diff(first)
    doc = np.repeat(np.arange(len(texts)), sizes)
    top = logs.max(axis=1)
    likely = np.exp(logs - top[:, None])
    shares, _ = _fit(likely, top, first, doc, np.ones((len(texts), len(model))))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_score = np.zeros_like(shares), np.full(len(texts), -np.inf)
    # Two more parameters for each language: which it is, and its share.
    penalty = np.log(sizes + 1) + np.log(len(model)) + 3
    # No mixture is likelier than each stretch in its best language.
    most = np.add.reduceat(top, first)
    for n in range(1, len(model) + 1):
        left = most - (n - 1) * penalty > best_score
        if not left.any():
            break
        part, size = left[doc], sizes[left]
        fitted, fit = _fit(likely[part], top[part], np.cumsum(size) - size, np.repeat(np.arange(len(size)), size), (rank[left] < n).astype(float))
        score = fit - (n - 1) * penalty[left]
        better = score > best_score[left]
        at = np.flatnonzero(left)[better]
        best[at], best_score[at] = fitted[better], score[better]
    return best


def guess_languages(text: Column, langs: list[str], model: np.ndarray) -> Column:
    """The main language of a text with its share as ``score``, and all its languages with their shares.

    The language is ``und``, with score 0, for null, a text without letters, or
    when no language has been learned. Whole texts are read, equal ones give equal
    results, and no other column is looked at.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        rows: list[tuple] = [(UNKNOWN, 0.0, [], [])] * len(texts)
        waiting: list[tuple[int, str]] = []
        chars = 0

        def settle() -> None:
            for (at, _), shares in zip(waiting, language_shares([t for _, t in waiting], model) if waiting else ()):
                order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0.001]
                rows[at] = (langs[order[0]], min(1.0, float(shares[order[0]])), [langs[i] for i in order], shares[order].tolist())
            waiting.clear()

        for at, text in enumerate(texts):
            text = text.as_py()
            if langs and text and LETTER.search(text):
                waiting.append((at, text))
                chars += len(text)
                if chars * len(langs) > MAX_CELLS:
                    settle()
                    chars = 0
        settle()
        kinds = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)], GUESS.names)

    return guess(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: the language predicted from its text, by models learned on four fifths of the documents.

    ``held_out`` marks the fifth that the models have not seen.
    """
    docs = load(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    langs, model = learn_languages(docs.where(~held_out))
    guessed = docs.select("doc_id", held_out.alias("held_out"), guess_languages(docs["text"], langs, model).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.langs", "guess.shares")
