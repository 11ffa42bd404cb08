"""Byte-level BPE vocabularies from tokenizer files, encoded by ranks.

In these files a token's id is also its rank among the merges. Encoding by
ranks gives the same ids as the tokenizer itself, in a fraction of the time.
"""

from __future__ import annotations

import re

import tiktoken
from tokenizers import Tokenizer

#: Characters whose kind and case no version of Unicode has changed. Other texts are best left to the tokenizer.
SETTLED = re.compile(r"[\0-\u052f]*")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def token_ranks(tokenizer: Tokenizer, word_end: str = "") -> dict[bytes, int]:
    """The bytes of each token that is not a special one, with its id.

    ``word_end`` is what the vocabulary writes after the last character of a word; it becomes a space.
    """
    values, ranks = byte_values(), {}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    for token, i in tokenizer.get_vocab().items():
        if token not in special:
            ends = bool(word_end) and token.endswith(word_end)
            characters = token[: -len(word_end)] if ends else token
            ranks[bytes(values[c] for c in characters) + b" " * ends] = i
    return ranks


def rank_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    """Encodes text that ``pattern`` cuts into words."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
