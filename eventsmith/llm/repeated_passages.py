"""Removing passages that repeat an earlier one, byte by byte, from whole documents.

A byte goes when it lies in a string of 100 bytes that also starts earlier in
the corpus. Finding those by sorting suffixes would need one for every byte,
so suffixes that cannot matter are left out first, without loss:

1. Every window of 100 bytes has an anchor, the substring in it with the least
   hash. Equal windows have equal anchors, so only suffixes that start at an
   anchor are looked at, about one for every 35 bytes. Neighbouring windows with the
   same anchor form a run.
2. A run whose text equals an earlier run's is repeated as a whole. An anchor
   that occurs once means that its windows are unique.
3. What is left are runs that share their anchor but not all of their text,
   as at the ends of a copied passage. Their suffixes are range-partitioned by the leading
   bytes with sampled splitters, so that no equal ones are split, and each
   partition sorts its windows by multikey quicksort and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsmith.tables import load, new_output_path
from eventsmith.workers import ship_package

WINDOW = 100
ANCHOR = 32
#: Windows that can hold an anchor, by where it starts in them.
PLACES = WINDOW - ANCHOR + 1
#: Bytes of text whose runs a task compares by itself before it sends them on.
CHUNK_BYTES = 16 << 20
BLOCK = 1 << 18
LOW_BITS = np.uint64((1 << 20) - 1)
FIRST_BASE = 0x9E3779B97F4A7C15

# What a row says of a run: its anchor must still be looked for elsewhere; it is a repeat; it needs a
# comparison window by window; or only that its anchor has runs with different texts.
OPEN, REPEAT, COMPARE, SEEN = range(4)
RUNS = "anchor long, digest long, doc_id long, start long, windows long, place long, state int, context binary"
COLUMNS = [column.split()[0] for column in RUNS.split(", ")]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every substring of ``length``, a power of two, from those of half the length."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(FIRST_BASE)
    hashes ^= hashes >> np.uint64(29)
    size, base = 1, 0xD6E8FEB86659FD93
    while size < length:
        hashes = hashes[:-size] * np.uint64(base) + hashes[size:]
        size, base = size * 2, base * base % 2**64
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(FIRST_BASE)


def _runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, first window, end of windows and anchor position of each run of the texts in ``data``."""
    found = []
    ends = np.append(starts[1:], len(data))
    for begin in range(0, len(data) - WINDOW + 1, BLOCK):
        hashes = _substring_hashes(data[begin : begin + BLOCK + WINDOW - 1], ANCHOR)
        # The position in the low bits finds the place of the least hash, the first one of equals.
        least = (hashes & ~LOW_BITS) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while size * 2 <= PLACES:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        n = len(hashes) - PLACES + 1
        anchors = (np.minimum(least[:n], least[PLACES - size : PLACES - size + n]) & LOW_BITS).astype(np.int64)
        new = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        inside = starts[np.searchsorted(starts, begin) : np.searchsorted(starts, begin + n)]
        new[inside - begin] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], n)
        text_end = ends[np.searchsorted(starts, begin + first, side="right") - 1]
        last = np.minimum(last, text_end - begin - WINDOW + 1)
        whole = last > first
        first, last = first[whole], last[whole]
        found.append((hashes[anchors[first]].view(np.int64), begin + first, begin + last, begin + anchors[first]))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _settle(anchor: np.ndarray, digest: np.ndarray, doc_id: np.ndarray, start: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """The state of each run among those given; ``mixed`` ones stand for an anchor known to have several texts."""
    order = np.lexsort((start, doc_id, digest, anchor))
    a, d, doc, at = anchor[order], digest[order], doc_id[order], start[order]
    new_anchor = np.concatenate(([True], a[1:] != a[:-1]))
    new_text = new_anchor | np.concatenate(([True], d[1:] != d[:-1]))
    lead = np.maximum.accumulate(np.where(new_text, np.arange(len(a)), 0))
    repeat = (doc != doc[lead]) | (at != at[lead])
    group = np.cumsum(new_anchor) - 1
    several = (np.bincount(group, new_text) > 1) | (np.bincount(group, mixed[order]) > 0)
    state = np.empty(len(a), np.int32)
    state[order] = np.where(repeat, REPEAT, np.where(several[group], COMPARE, OPEN))
    return state


def _batch(anchor, digest, doc_id, start, windows, place, state, context) -> pa.RecordBatch:
    whole = [pa.array(np.asarray(column, np.int64)) for column in (anchor, digest, doc_id, start, windows, place)]
    return pa.RecordBatch.from_arrays([*whole, pa.array(np.asarray(state, np.int32)), pa.array(context, pa.binary())], COLUMNS)


def _text_runs(doc_ids: list[int], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The runs of some documents, after comparing them with one another."""
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes) - sizes
    anchor, first, last, position = _runs(np.frombuffer(data, np.uint8), starts)
    if not len(anchor):
        return
    digest = np.array([xxhash.xxh64_intdigest(data[a : b + WINDOW - 1]) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    digest = digest.view(np.int64)
    owner = np.searchsorted(starts, first, side="right") - 1
    doc_id, start = np.array(doc_ids)[owner], first - starts[owner]
    windows, place = last - first, position - first
    state = _settle(anchor, digest, doc_id, start, np.zeros(len(anchor), bool))
    # Repeats that follow one another become one.
    again = np.flatnonzero(state == REPEAT)
    if len(again):
        new = np.concatenate(([True], (first[again[1:]] != last[again[:-1]]) | (owner[again[1:]] != owner[again[:-1]])))
        head = again[new]
        length = np.add.reduceat(windows[again], np.flatnonzero(new))
        none = np.zeros(len(head))
        yield _batch(doc_id[head], none, doc_id[head], start[head], length, none, np.full(len(head), REPEAT), [None] * len(head))
    for kind in (OPEN, COMPARE):
        own = np.flatnonzero(state == kind)
        context = [None] * len(own)
        if kind == COMPARE:
            context = [data[a : b + WINDOW - 1] for a, b in zip(first[own].tolist(), last[own].tolist())]
            # Other tasks need to hear of each such anchor only once.
            _, one = np.unique(anchor[own], return_index=True)
            told = own[one]
            yield _batch(
                anchor[told], digest[told], doc_id[told], start[told], windows[told], place[told],
                np.full(len(told), SEEN), [None] * len(told),
            )
        yield _batch(
            anchor[own], digest[own], doc_id[own], start[own], windows[own], place[own], np.full(len(own), kind), context
        )


def _find_runs(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= chunk_bytes:
                yield from _text_runs(doc_ids, texts)
                doc_ids, texts, size = [], [], 0
    if texts:
        yield from _text_runs(doc_ids, texts)


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the runs of all tasks that share an anchor; what is unique is left out."""
    waiting = []
    for batch in batches:
        state = batch["state"].to_numpy()
        settled = (state == REPEAT) | (state == COMPARE)
        if settled.any():
            yield batch.filter(pa.array(settled))
        if not settled.all():
            waiting.append([batch[i].to_numpy()[~settled] for i in range(7)])
    if not waiting:
        return
    rows = [np.concatenate(column) for column in zip(*waiting)]
    mixed = rows[6] == SEEN
    state = _settle(*rows[:4], mixed)
    ours = np.flatnonzero(~mixed & (state != OPEN))
    yield _batch(*[column[ours] for column in rows[:6]], state[ours], [None] * len(ours))


def multikey_groups(rows: np.ndarray) -> np.ndarray:
    """A number for each row of bytes, equal for equal rows only, by multikey quicksort.

    Rows are ordered by one key of eight bytes at a time, and only those that
    tie so far are looked at further.
    """
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    keys = padded.view(np.uint64)
    group = np.zeros(len(rows), np.int64)
    tied = np.arange(len(rows))
    for column in range(keys.shape[1]):
        order = np.lexsort((keys[tied, column], group[tied]))
        tied = tied[order]
        g, k = group[tied], keys[tied, column]
        new = np.concatenate(([True], (g[1:] != g[:-1]) | (k[1:] != k[:-1])))
        first = np.flatnonzero(new)
        # A group is named after its first row's place, counted from where no earlier name is.
        group[tied] = (column + 1) * len(rows) + np.repeat(first, np.diff(np.append(first, len(tied))))
        tied = tied[np.repeat(np.diff(np.append(first, len(tied))) > 1, np.diff(np.append(first, len(tied))))]
        if not len(tied):
            break
    return group


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the given runs that equal an earlier one, as stretches of window starts."""
    rows = [[b["doc_id"].to_numpy(), b["start"].to_numpy(), b["windows"].to_numpy(), b["place"].to_numpy(), b["context"]] for b in batches]
    rows = [r for r in rows if len(r[0])]
    if not rows:
        return
    doc_id, start, windows, place = (np.concatenate([r[i] for r in rows]) for i in range(4))
    # All texts side by side, with their anchors in one column.
    table = np.zeros((len(doc_id), PLACES - 1 + WINDOW), np.uint8)
    for i, text in enumerate(text for r in rows for text in r[4]):
        left = PLACES - 1 - place[i]
        text = np.frombuffer(text.as_py(), np.uint8)
        table[i, left : left + len(text)] = text
    for before in range(PLACES):  # bytes of the window in front of the anchor
        own = np.flatnonzero((place - before >= 0) & (place - before < windows))
        if len(own) < 2:
            continue
        left = PLACES - 1 - before
        group = multikey_groups(table[own, left : left + WINDOW])
        at = start[own] + place[own] - before
        order = np.lexsort((at, doc_id[own], group))
        g, doc, at = group[order], doc_id[own][order], at[order]
        lead = np.maximum.accumulate(np.where(np.concatenate(([True], g[1:] != g[:-1])), np.arange(len(g)), 0))
        again = (doc != doc[lead]) | (at != at[lead])
        if again.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[again]), pa.array(at[again]), pa.array(np.ones(again.sum(), np.int64))], ["doc_id", "start", "windows"]
            )


def repeated_windows(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Where 100-byte strings start that also start earlier: ``doc_id``, ``start`` and how many ``windows`` in a row.

    ``docs`` has ``doc_id`` (long) and ``text``. Earlier means in a document with a smaller id or
    further ahead in the same one. Rows without an id or text are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    runs = texts.where(F.length("text") >= WINDOW).mapInArrow(partial(_find_runs, chunk_bytes=chunk_bytes), RUNS)
    path = new_output_path(spark, "repeated_passages")
    runs.repartition("anchor").mapInArrow(_judge_runs, RUNS).write.parquet(path)
    judged = spark.read.parquet(path)
    compared = judged.where(F.col("state") == COMPARE)
    asked = compared.where("context IS NULL").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "place")).alias("runs"))
    fetched = (
        texts.join(asked, "doc_id")
        .select("doc_id", "text", F.explode("runs").alias("run"))
        .select(
            "doc_id", "run.*", F.expr(f"substring(text, CAST(run.start AS INT) + 1, CAST(run.windows AS INT) + {WINDOW - 1})").alias("context")
        )
    )
    contexts = fetched.unionByName(compared.where("context IS NOT NULL").select(fetched.columns))
    leading = F.expr(f"substring(context, CAST(place AS INT) + 1, {ANCHOR})")
    suffixes = contexts.withColumn("leading", leading).repartitionByRange("leading").drop("leading")
    found = suffixes.mapInArrow(_compare_windows, "doc_id long, start long, windows long")
    return found.union(judged.where(F.col("state") == REPEAT).select("doc_id", "start", "windows"))


REMOVED = T.StructType(
    [T.StructField("text", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]
)


@F.arrow_udf(REMOVED)
def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    rows = []
    for text, windows in zip(texts, found):
        text, parts, removed, spans, end = text.as_py() or b"", [], 0, 0, 0
        for start, count in sorted((w["start"], w["windows"]) for w in windows.as_py() or ()):
            stop = start + count + WINDOW - 1
            if start > end or not spans:
                spans += 1
                parts.append(text[end:start])
                end = start
            removed += max(0, stop - end)
            end = max(end, stop)
        parts.append(text[end:])
        rows.append((b"".join(parts), removed, spans))
    kinds = [pa.binary(), pa.int64(), pa.int64()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 3, kinds)], REMOVED.names)


def cut_repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document's text without the bytes of repeated 100-byte strings, overlaps included.

    Returns ``doc_id``, ``n_bytes`` of the whole text, the remaining ``text`` as bytes,
    ``n_removed`` bytes and ``n_spans``, the number of stretches they form. What
    repeats is judged on the texts as they come. A null text counts as empty,
    and rows without an id are left whole. Rows that share an id should be the same: none of them
    is earlier than another.
    """
    found = repeated_windows(docs, chunk_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    cut = texts.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_bytes"), _cut("text", "found").alias("cut")
    )
    return cut.select("doc_id", "n_bytes", "cut.*")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: bytes removed as repeats of earlier ones, and a digest of what remains."""
    cut = cut_repeated_passages(load(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
