"""Finding and removing documents that contain passages of a benchmark.

A passage counts when 13 consecutive words of a benchmark item occur in a
document, or the whole item if it is shorter. Looking up every window of
every document would cost a hash of 13 words for each word. Instead only
every seventh run of seven words is looked up: each window of 13 words holds
exactly one such run in full. Where a run is found in the benchmark, the few
windows around it are compared in full.

Everything here is a DataFrame expression; the benchmark's runs and windows
are broadcast after their number has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.operators.lookups import sized_broadcast
from eventsmith.tables import load, shared_dir

WINDOW_WORDS = 13
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, digits and all non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_A_WORD), "")


def _run(words: Column, start: Column, length: Column | int) -> Column:
    """``length`` words from the zero-based ``start``, joined by spaces."""
    return F.array_join(F.slice(words, start + 1, length), " ")


def _lookups(words: Column, width: int) -> Column:
    """Runs of half a window, one after another: a window of ``width`` words holds one of them in full.

    Each comes with the words ``around`` it, as far as such a window can reach.
    """
    step = (width + 1) // 2
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - step, F.lit(step)))

    def lookup(start: Column) -> Column:
        # Word by word, as a slice would copy all words of a long text each time.
        around = [F.get(words, start + place) for place in range(1 - step, width)]
        run = F.concat_ws(" ", *around[step - 1 : 2 * step - 1])
        return F.struct(F.lit(width).alias("width"), start.alias("start"), run.alias("run"), F.array(*around).alias("around"))

    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lookup)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """The windows of ``item_id, text`` rows, as ``item_id, width, window``."""
    words = items.select("item_id", normal_words(items["text"]).alias("words")).where(F.size("words") > 0)
    words = words.withColumn("width", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    windows = F.transform(starts, lambda start: _run(F.col("words"), start, F.col("width")))
    return words.select("item_id", "width", F.explode(windows).alias("window")).distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (sorted ids, as text, of the items with a window there) and
    ``contaminated``: some words are hit, and they are a twentieth of all or
    more. Null and empty texts have no words. Identical rows give one row; rows
    that share an id but not their text are judged apart.
    """
    windows = benchmark_windows(items).cache()
    widths = sorted(row.width for row in windows.select("width").distinct().collect())  # 13 at most
    words = F.col("words")
    none = F.struct(
        F.lit(0).alias("width"), F.lit(0).alias("start"), F.lit(None).cast("string").alias("run"), F.lit(None).cast("array<string>").alias("around")
    )
    chunks = [F.array(none)]
    chunks += [_lookups(words, width) for width in widths]
    # Each document also has a row with width 0, which carries its word count through.
    looked_up = (
        docs.select("doc_id", F.xxhash64("text").alias("version"), normal_words(docs["text"]).alias("words"))
        .withColumn("n_words", F.size("words"))  # before the rows multiply, so that they need not carry all words
        .select("doc_id", "version", "n_words", F.explode(F.concat(*chunks)).alias("at"))
        .select("doc_id", "version", "n_words", "at.*")
    )
    step = F.floor((F.col("width") + 1) / 2).cast("int")
    offsets = F.sequence(F.lit(0), step - 1)
    runs = windows.select(
        "width", F.explode(F.transform(offsets, lambda at: _run(F.split("window", " "), at, step))).alias("run")
    ).distinct()
    near = looked_up.join(sized_broadcast(runs.withColumn("known", F.lit(True))), ["width", "run"], "left")
    near = near.where("known OR width = 0")
    first, last = F.greatest(F.col("start") - step + 1, F.lit(0)), F.least("start", F.col("n_words") - F.col("width"))
    around = F.when(
        F.col("known") & (first <= last),
        F.transform(
            F.sequence(first, last),
            lambda at: F.struct(at.alias("begin"), _run(F.col("around"), at - F.col("start") + step - 1, F.col("width")).alias("window")),
        ),
    )
    compared = near.select("doc_id", "version", "width", "n_words", F.explode_outer(around).alias("at"))
    compared = compared.select("doc_id", "version", "width", "n_words", "at.*")
    hits = compared.join(sized_broadcast(windows), ["width", "window"], "left").where("item_id IS NOT NULL OR width = 0")
    span = F.when(F.col("item_id").isNotNull(), F.struct("begin", (F.col("begin") + F.col("width")).alias("end")))
    per_document = hits.groupBy("doc_id", "version").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            (so_far["n"] + F.greatest(span["end"] - F.greatest(span["begin"], so_far["end"]), F.lit(0))).alias("n"),
        ),
    )
    counted = per_document.select("doc_id", "n_words", covered["n"].alias("n_hit"), "items")
    return counted.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by ``items``, with all their columns. Rows without an id stay."""
    shared_dir(docs.sparkSession)
    found = contamination(docs, items).where("contaminated").select("doc_id").distinct().checkpoint()
    return docs.join(sized_broadcast(found), "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: words in benchmark passages, and a digest of the items they come from."""
    found = contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
