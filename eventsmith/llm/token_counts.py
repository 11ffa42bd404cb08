"""Counting a text's tokens under a unigram tokenizer, without tokenizing every word anew.

The tokens of a word are the pieces of the vocabulary that make it up with the
highest total log-probability. The best score of a prefix does not depend on
what follows, so distinct words are put in a trie and each shared prefix is
scored once. The number of tokens is kept for every word, and a text's count
is the sum over its words.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsmith.tables import load
from eventsmith.workers import ship_package

#: How a text is cut into pre-tokens, as published with the vocabulary.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: A task starts a new trie when it has stored this many nodes.
MAX_NODES = 1_000_000
#: Longer pre-tokens share no prefixes worth storing and are scored by themselves.
MAX_STORED_BYTES = 64
COUNTS = T.StructType([T.StructField("n_pretokens", T.LongType()), T.StructField("n_tokens", T.LongType())])


def read_pieces(path: str) -> dict[bytes, float]:
    """Log-probability of each piece in a ranked vocabulary file, by Zipf's law on its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class PieceTrie:
    """Best segmentations of words into ``pieces``, which must hold every single byte."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        # Every end of a piece, so that the search for a last piece can stop early.
        self.endings: dict[bytes, float | None] = {p[i:]: None for p in pieces for i in range(1, len(p))}
        self.endings.update(pieces)
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[int, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]

    def _extend(self, word: bytes, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score of ``word[:end]`` and its tokens, as a negative number so that fewer win a tie."""
        best = (-math.inf, 0)
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece not in self.endings:
                break
            score = self.endings[piece]
            if score is not None:
                best = max(best, (path[start][0] + score, path[start][1] - 1))
        return best

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``."""
        stored = len(word) <= MAX_STORED_BYTES
        node, path = 0, [self.best[0]]
        for end, byte in enumerate(word, 1):
            if not stored:
                path.append(self._extend(word, end, path))
                continue
            below = self.children[node].get(byte)
            if below is None:
                below = self.children[node][byte] = len(self.best)
                self.best.append(self._extend(word, end, path))
                self.children.append({})
            node = below
            path.append(self.best[node])
        return -path[-1][1]


def token_counts(text: Column, pieces: dict[bytes, float]) -> Column:
    """``n_pretokens`` and ``n_tokens`` of a whole text as a struct; both 0 for null or empty text."""
    ship_package(SparkSession.active())

    @F.arrow_udf(COUNTS)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie, known = PieceTrie(pieces), {}
        for texts in batches:
            found = []
            for text in texts:
                words = PATTERN.findall(text.as_py() or "")
                for word in set(words).difference(known):
                    known[word] = trie.count(word.encode())
                found.append((len(words), sum(map(known.__getitem__, words))))
                if len(trie.best) > MAX_NODES:
                    trie.clear()
                    known.clear()
            columns = list(zip(*found)) or [(), ()]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS.names)

    return counts(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document with its pre-tokens and tokens; the vocabulary's folder defaults to TOKENIZER_DIR."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = load(spark, root, "documents")
    return docs.select("doc_id", token_counts(docs["text"], pieces).alias("count")).select("doc_id", "count.*")
