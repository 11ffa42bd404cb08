"""Quality rules for documents: word statistics and compression bands.

Natural prose compresses by a factor that depends mostly on its length.
Text that repeats itself compresses far better, and encoded or random text
hardly at all. Each document, and each fixed chunk of it, is compressed with
zstandard, and its ratio must lie within the limits for its length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventsmith.tables import load
from eventsmith.workers import ship_package

#: Longest text in bytes that a band holds, with the least and greatest ratio of raw to compressed size.
BANDS = (
    (128, 0.0, 2.0),
    (256, 0.95, 2.5),
    (512, 1.1, 3.0),
    (1024, 1.2, 3.3),
    (4096, 1.35, 3.6),
    (1 << 62, 1.45, 4.5),
)
CHUNK_BYTES = 4096
#: A document fails when more than this share of its chunks is outside the limits.
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
REPORT = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("ratio", T.DoubleType())]
    + [T.StructField(name, T.LongType()) for name in ("n_chunks", "n_bad_chunks")]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
)


def _repeat_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    found, end = 0, 0  # end: first word not yet counted
    for start, window in enumerate(windows):
        if counts[window] > 1:
            found += start + 3 - max(start, end)
            end = start + 3
    return found


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _outside(size: int, ratio: float) -> bool:
    _, least, most = BANDS[bisect_left(BANDS, (size,))]
    return not least <= ratio <= most


def _report(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    words = text.split()  # for bytes: at space and \t to \r only
    n_words = len(words)
    continuation = len(text) - len(text.decode("utf-8", "replace"))
    repeated = _repeat_words(words)
    base_failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n_words
    size = len(text)
    ratio = size / len(compressor.compress(text)) if size else 0.0
    chunks = bad = 0
    for start in range(0, size, CHUNK_BYTES):
        chunk = text[start : start + CHUNK_BYTES]
        chunks += 1
        bad += _outside(len(chunk), len(chunk) / len(compressor.compress(chunk)))
    kept = not base_failed and not _outside(size, ratio) and bad <= MAX_BAD_CHUNKS * chunks
    return (
        n_words,
        sum(map(len, words)) - continuation,
        sum(text.count(symbol) for symbol in SYMBOLS),
        _duplicate_lines(text),
        repeated,
        ratio,
        chunks,
        bad,
        base_failed,
        kept,
    )


@F.arrow_udf(REPORT)
def _reports(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=3)
    rows = [_report(text.as_py() or b"", compressor) for text in texts]
    kinds = to_arrow_schema(REPORT)
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], kinds.names)


def quality_report(text: Column) -> Column:
    """The quality of a text as a struct: word statistics, compression ratios and the verdict.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in three-word windows found twice or more. ``base_failed`` marks texts
    with too few words or too many repeated ones; ``kept`` also needs
    compression ratios within the limits. A null text counts as empty, has
    zeros throughout and is not kept.
    """
    ship_package(SparkSession.active())
    return _reports(text.cast("binary"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents whose ``text`` passes the quality rules, with all their columns."""
    return docs.where(quality_report(docs["text"])["kept"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its id, word statistics, compression ratios and verdict."""
    docs = load(spark, root, "documents")
    return docs.select("doc_id", quality_report(docs["text"]).alias("report")).select("doc_id", "report.*")
