"""Which tokens of two tokenizers stand for the same text.

Both tokenizations of a text are laid over each other. Where both have a
boundary, a group ends, and within a group every pair of overlapping tokens is
a link. How many documents link two token ids tells how well one translates
into the other.

Most links join a token to the one token of the other vocabulary that has the
same bytes. These are known beforehand, so they are counted in one number for
each token of the first vocabulary. Only other links are counted as pairs,
which takes a shuffle.

No token of either tokenizer reaches from a word over the space or line feed
behind it, so words are tokenized and aligned by themselves, and each but once
while a task remembers it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventsmith.llm.byte_level import SETTLED, rank_encoding, token_ranks
from eventsmith.operators.lookups import sized_broadcast
from eventsmith.tables import load, new_output_path
from eventsmith.workers import ship_package

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the first tokenizer cuts a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What the second tokenizer writes for a space, so a text that holds it cannot be told from one with a space.
SPACE_MARK = "▁"
#: Words start at a space or line feed that follows something else than white space.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
#: A task forgets its words when they have this many characters.
MAX_KNOWN_CHARS = 2_000_000
#: Texts that a task aligns before it sends them on.
BATCH_TEXTS = 256
#: ``same`` lists ids of the first vocabulary that are linked to their like; ``other`` all other links. ``n`` is how often.
ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "same array<struct<a: int, n: int>>, other array<struct<a: int, b: int, n: int>>"
)


class Word(NamedTuple):
    """A word's tokens and the links between them: the ids in ``same`` with their like, and ``other`` pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    same: tuple[int, ...]
    other: tuple[tuple[int, int], ...]


class Aligner:
    """Aligns texts tokenized by a byte-level BPE (A) and by a BPE of space-marked pieces (B)."""

    def __init__(self, first_path: str, second_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(first_path)
        self.tokenizer.encode_special_tokens = True
        ranks = token_ranks(self.tokenizer)
        self.first = rank_encoding(ranks, PATTERN)
        self.second = SentencePieceProcessor(model_file=second_path)
        self.first_bytes = {i: text for text, i in ranks.items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("\n" in piece or SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("the second vocabulary has pieces that reach over the end of a word")
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        # A byte's own piece is only used where no written piece has the same text.
        ids = {text: i for i, text in enumerate(self.second_bytes) if self.second.is_byte(i)}
        ids |= {text: i for i, text in enumerate(self.second_bytes) if not self.second.is_byte(i)}
        #: For each id of the first vocabulary, the id of the second that has the same bytes, or -1.
        self.alike = [ids.get(self.first_bytes.get(a), -1) for a in range(max(self.first_bytes) + 1)]
        self.alike_groups = [f"{a}|{b}" for a, b in enumerate(self.alike)]
        self.known: dict[str, Word] = {}
        self.known_chars = 0

    def _word(self, a: list[int], b: list[int]) -> Word:
        if [self.alike[i] for i in a] == b:
            return Word(len(a), len(b), len(a), ";".join([self.alike_groups[i] for i in a]), tuple(a), ())
        a_ends = list(accumulate([len(self.first_bytes[i]) for i in a]))
        b_ends = list(accumulate([len(self.second_bytes[i]) for i in b]))
        same, other, groups = [], [], []
        i = j = a_from = b_from = 0
        while i < len(a):
            if self.alike[a[i]] == b[j]:
                same.append(a[i])
            else:
                other.append((a[i], b[j]))
            a_end, b_end = a_ends[i], b_ends[j]
            i += a_end <= b_end
            j += b_end <= a_end
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
                a_from, b_from = i, j
        return Word(len(a), len(b), len(groups), ";".join(groups), tuple(same), tuple(other))

    def _learn(self, words: list[str]) -> bool:
        """Align new words of one text; false if the second tokens do not give their bytes back."""
        # Tokenized side by side, which takes less time. White space that ends a text must not meet another word.
        words.sort(key=str.isspace)
        text = "".join(words)
        whole = text.encode()
        a = self.first.encode_ordinary(text) if SETTLED.fullmatch(text) else self.tokenizer.encode(text, add_special_tokens=False).ids
        # The second tokenizer puts a space before what it is given, unless that is nothing.
        b = self.second.encode(text[1:]) or [self.second.piece_to_id(SPACE_MARK)] if text[0] == " " else self.second.encode(text)[1:]
        b_texts = [self.second_bytes[i] for i in b]
        if b"".join(b_texts) != whole:
            return False
        ends = np.cumsum([len(word.encode()) for word in words])
        a_at = np.searchsorted(np.cumsum([len(self.first_bytes[i]) for i in a]), ends).tolist()
        b_at = np.searchsorted(np.cumsum(list(map(len, b_texts))), ends).tolist()
        i = j = 0
        for word, a_last, b_last in zip(words, a_at, b_at):
            self.known[word] = self._word(a[i : a_last + 1], b[j : b_last + 1])
            i, j = a_last + 1, b_last + 1
        self.known_chars += len(text)
        return True

    def align(self, text: str) -> tuple:
        """The values of ``ALIGNED``, with lists for its arrays; zeros for a text that the tokens do not give back."""
        nothing = (0, 0, 0, 0, "", [], [])
        if not text or SPACE_MARK in text:
            return nothing
        words = WORD_START.split(" " + text)
        if self.known_chars > MAX_KNOWN_CHARS:
            self.known.clear()
            self.known_chars = 0
        new = list(set(words).difference(self.known))
        if new and not self._learn(new):
            return nothing
        n_a, n_b, n_groups, groups, same, other = zip(*[self.known[word] for word in words])
        same, other = Counter(chain.from_iterable(same)), Counter(chain.from_iterable(other))
        links = [(*pair, n) for pair, n in other.items()]
        return sum(n_a), sum(n_b), sum(n_groups), same.total() + other.total(), ";".join(groups), list(same.items()), links


def aligned_tokens(text: Column, first_path: str, second_path: str) -> Column:
    """A text's tokens under two tokenizers, laid over each other, as a struct of ``ALIGNED``.

    Both tokenize the text with a space before it; names of special tokens are
    ordinary text. ``groups`` has the ids of each group as ``a1,a2|b1``, and
    groups are parted by ``;``. Null and empty texts have no tokens, nor have
    those that the tokens of either do not give back byte by byte.
    """
    ship_package(SparkSession.active())
    schema = StructType.fromDDL(ALIGNED)
    kinds = to_arrow_schema(schema)

    def structs(rows: list[list[tuple]], kind: pa.ListType) -> pa.Array:
        flat = [item for row in rows for item in row]
        columns = zip(*flat) if flat else [()] * kind.value_type.num_fields
        fields = list(kind.value_type)
        offsets = pa.array(accumulate(map(len, rows), initial=0), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))

    @F.arrow_udf(schema)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(first_path, second_path)
        # The groups of a text are several times as long as the text.
        for texts in (batch.slice(start, BATCH_TEXTS) for batch in batches for start in range(0, len(batch), BATCH_TEXTS)):
            columns = list(zip(*[aligner.align(text.as_py()) for text in texts])) or [()] * len(kinds)
            plain = [pa.array(c, f.type) for c, f in zip(columns[:5], kinds)]
            lists = [structs(list(c), f.type) for c, f in zip(columns[5:], list(kinds)[5:])]
            yield pa.StructArray.from_arrays(plain + lists, fields=list(kinds))

    return aligned(text)


def _same_counts(rows: DataFrame) -> DataFrame:
    """How many rows have each id in ``same``, as ``a, docs``. A task adds up one number for each id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch["same"].flatten().field("a").to_numpy(), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["a", "docs"])

    return rows.select("same").mapInArrow(count, "a int, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def _same_scores(same: Column, docs: np.ndarray, best: np.ndarray) -> Column:
    """``n_best`` and ``count_sum`` over the links in ``same``, from numbers by id."""
    schema = StructType.fromDDL("n_best long, count_sum long")

    @F.arrow_udf(schema)
    def scores(batch: pa.Array) -> pa.Array:
        links = batch.flatten()
        a, n = links.field("a").to_numpy(), links.field("n").to_numpy().astype(np.int64)
        ends = np.cumsum(batch.value_lengths().to_numpy())
        columns = []
        for values in (n * (docs[a] == best[a]), n * docs[a]):
            total = np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))]
            columns.append(pa.array(np.diff(total), pa.int64()))
        return pa.StructArray.from_arrays(columns, schema.names)

    return scores(same)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``same`` and ``other`` of aligned rows by how common their links are among all rows.

    A link counts as many rows as hold it. ``count_sum`` adds that up over a row's links, and ``n_best``
    is how many of them no other link of the same first token exceeds.
    """
    spark = aligned.sparkSession
    path = new_output_path(spark, "token_alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    others = rows.select("row", F.explode("other").alias("link")).select("row", "link.*")
    same = _same_counts(rows).checkpoint()
    pairs = others.groupBy("a", "b").agg(F.count("*").alias("docs")).checkpoint()
    best = same.unionByName(pairs.select("a", "docs")).groupBy("a").agg(F.max("docs").alias("best"))
    # One number for each id of the first vocabulary.
    table = best.join(same, "a", "left").fillna(0).toPandas()
    docs_by_id, best_by_id = (np.zeros(table["a"].max() + 1 if len(table) else 1, np.int64) for _ in range(2))
    docs_by_id[table["a"]], best_by_id[table["a"]] = table["docs"], table["best"]
    rated = pairs.join(F.broadcast(best), "a").select("a", "b", "docs", (F.col("docs") == F.col("best")).cast("long").alias("is_best"))
    met = others.join(sized_broadcast(rated), ["a", "b"])
    sums = met.groupBy("row").agg(F.sum(F.col("n") * F.col("is_best")).alias("other_best"), F.sum(F.col("n") * F.col("docs")).alias("other_sum"))
    own = rows.withColumn("own", _same_scores(F.col("same"), docs_by_id, best_by_id)).drop("same", "other")
    scored = own.join(sums, "row", "left").fillna(0, ["other_best", "other_sum"])
    return scored.select(
        *[name for name in aligned.columns if name not in ("same", "other")],
        (F.col("own.n_best") + F.col("other_best")).alias("n_best"),
        (F.col("own.count_sum") + F.col("other_sum")).alias("count_sum"),
    )


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: its tokens under both tokenizers, how they match, and how common their links are.

    The vocabularies' folder defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = load(spark, root, "documents")
    aligned = docs.select("doc_id", aligned_tokens(docs["text"], os.path.join(folder, FIRST), os.path.join(folder, SECOND)).alias("found"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(aligned.select("doc_id", "found.*").withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
