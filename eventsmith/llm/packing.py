"""Packing documents into training sequences of a fixed number of tokens, without padding.

Lengths fall into reciprocal classes: class k holds what fits k times into a
sequence but not k + 1 times. A sequence of class k is closed with exactly k
documents in it, so a task needs no search for room, and tasks need not know
of one another. The next document fills the room left in a closed sequence.
That cuts about one document for each sequence and leaves the others whole.
What is in no full sequence when a task ends is packed end to end.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, batched, count

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventsmith.llm.byte_level import SETTLED, rank_encoding, token_ranks
from eventsmith.tables import load
from eventsmith.workers import ship_package

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: White space as the tokenizer sees it ends every word and is part of none.
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: What the tokenizer takes as a word of its own within a word, and the end of a line.
WORD_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
#: Characters of a text that are split into words at a time.
BLOCK_CHARS = 1 << 18
#: A task forgets the words it has seen when they have this many characters.
MAX_KNOWN_CHARS = 8_000_000
ID_BYTES = 4
#: Sequences that a task sends on at a time.
BATCH_SEQUENCES = 1000
PIECES = "doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of whole texts as bytes, for a lower-case BPE that drops white space and marks the ends of words.

    Repeated words are encoded once.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # No word holds white space, so a space can stand for its end, and a line feed can part it from the next.
        ranks = token_ranks(self.tokenizer, "</w>")
        self.ranks, self.line_feed = rank_encoding(ranks, "[^ \\n]+ |\\n"), ranks[b"\n"]
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _learn(self, words: list[str]) -> None:
        plain, lines = words, "\n".join(words) + "\n"
        if "<|" in lines or not SETTLED.fullmatch(lines):
            # Names of special tokens and rare scripts are left to the tokenizer itself.
            plain = [word for word in words if SETTLED.fullmatch(word) and "<|" not in word]
            for word in set(words).difference(plain):
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            lines = "".join([f"{word}\n" for word in plain])
        lower = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        # Each part ends in a space; one that follows a line feed is in no token.
        ids = self.ranks.encode_to_numpy(" ".join(WORD_PART.findall(lower))).astype("<u4")
        ends = (np.flatnonzero(ids == self.line_feed) * ID_BYTES).tolist()
        encoded, start = ids.tobytes(), 0
        for word, end in zip(plain, ends):
            self.known[word] = encoded[start:end]
            start = end + ID_BYTES
        self.known_chars += sum(map(len, words))

    def encode(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            last = WORD.match(text, start + BLOCK_CHARS)  # a block ends where a word does
            end = last.end() if last else start + BLOCK_CHARS
            block = text[start:end]
            # Python also splits at these four, which the tokenizer keeps.
            words = WORD.findall(block) if any(c in block for c in "\x1c\x1d\x1e\x1f") else block.split()
            found = list(map(self.known.get, words))
            if None in found:
                self._learn(list({word for word, ids in zip(words, found) if ids is None}))
                found = map(self.known.__getitem__, words)
            parts.append(b"".join(found))
            start = end
            if self.known_chars > MAX_KNOWN_CHARS:
                self.known.clear()
                self.known_chars = 0
        return b"".join(parts)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, so that its next task knows the words of the last one."""
    return WordEncoder(path)


@dataclass(frozen=True)
class Part:
    """Some ids of a document, from its id number ``start`` on."""

    doc: object
    start: int
    ids: bytes
    total: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def split(self, at: int) -> tuple[Part, Part]:
        at = min(at, len(self))
        before, after = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        return Part(self.doc, self.start, before, self.total), Part(self.doc, self.start + at, after, self.total)


class Packer:
    """The sequences of one task, as lists of parts in order."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.classes: dict[int, list[Part]] = {}
        #: The closed sequence that still has ``room``.
        self.closed: list[Part] = []
        self.room = 0

    def add(self, document: Part) -> Iterator[list[Part]]:
        """Take a document; gives the sequences that are full now."""
        if self.room:
            part, document = document.split(self.room)
            self.closed.append(part)
            self.room -= len(part)
            if not self.room:
                yield self.closed
        while len(document) >= self.capacity:
            part, document = document.split(self.capacity)
            yield [part]
        if len(document):
            fitting = self.capacity // len(document)
            held = self.classes.setdefault(fitting, [])
            held.append(document)
            if len(held) == fitting:
                self.closed = self.classes.pop(fitting)
                self.room = self.capacity - sum(map(len, held))
                if not self.room:
                    yield held

    def finish(self) -> Iterator[list[Part]]:
        """Pack end to end what is in no full sequence. The last sequences get lengths that are powers of two."""
        waiting = [part for held in self.classes.values() for part in held] + (self.closed if self.room else [])
        left = sum(map(len, waiting))
        while left:
            size = room = min(self.capacity, 1 << left.bit_length() - 1)
            sequence = []
            while room:
                part, rest = waiting.pop().split(room)
                sequence.append(part)
                room -= len(part)
                if len(rest):
                    waiting.append(rest)
            left -= size
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces and place each in a sequence of ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``. A document is its text's ids and
    ``end_id``; null and empty texts are ``end_id`` alone, and rows that share an
    id are packed one by one. Returns for each piece ``doc_id``, ``start`` in the
    document, ``length``, ``ids`` as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Every sequence is full, but for those in
    which a task packs its last tokens. Their lengths are smaller powers of two,
    so they need no padding either.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(PIECES.format(key=docs.schema["doc_id"].dataType.simpleString()))
    kinds = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_path), Packer(capacity)
        numbers = count(TaskContext.get().partitionId() << 33)

        def sequences() -> Iterator[list[Part]]:
            for batch in batches:
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield from packer.add(Part(doc.as_py(), 0, ids, len(ids) // ID_BYTES))
            yield from packer.finish()

        for some in batched(sequences(), BATCH_SEQUENCES):
            pieces = [
                (part.doc, part.start, len(part), part.ids, part.total, number, offset)
                for sequence, number in zip(some, numbers)
                for part, offset in zip(sequence, accumulate(map(len, sequence), initial=0))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), kinds)], kinds.names)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def document_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: where it lies, and a checksum of its ids.

    The vocabulary's folder defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(load(spark, root, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
