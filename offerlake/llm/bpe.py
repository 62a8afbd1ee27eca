"""Byte-level BPE encoding and decoding of text columns.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column, the layout of
token files for training; ``octet_length(ids) / 4`` is their number.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.llm.merges import Merges

#: The split pattern that belongs to the published rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Encoded pre-tokens remembered by a Python worker; beyond it the memory starts anew.
REMEMBERED = 150_000
#: Characters of text encoded together.
CHUNK_CHARS = 1_000_000


def read_ranks(path: str) -> bytes:
    """The rank file at ``path`` (base64 token and rank on each line; a few MB at most)."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids too."""
    entries = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Encoder:
    """Encodes by one rank file and one split pattern."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = parse_ranks(ranks)
        self._split = regex.compile(pattern).findall
        rules = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := self.ranks.get(token[:i])) is not None
            and (right := self.ranks.get(token[i:])) is not None
        ]
        left, right, rank = np.array(rules, np.int64).reshape(-1, 3).T
        self._merges = Merges(left, right, rank, rank)
        self._of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode pre-tokens and remember them."""
        rest, raw = [], []
        for piece in pieces:
            token = piece.encode()
            whole = self.ranks.get(token)
            if whole is None:
                rest.append(piece)
                raw.append(token)
            else:
                self._known[piece] = whole.to_bytes(4, "little")
        if rest:
            symbols = self._of_byte[np.frombuffer(b"".join(raw), np.uint8)]
            ids, lengths = self._merges.apply(symbols, np.fromiter(map(len, raw), np.int64))
            packed = ids.astype("<u4").tobytes()
            ends = np.cumsum(lengths) * 4
            start = 0
            for piece, end in zip(rest, ends.tolist(), strict=True):
                self._known[piece] = packed[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        out: list[bytes] = []
        chunk: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            chunk.append(self._split(text))
            size += len(text)
            if size >= CHUNK_CHARS or i == len(texts) - 1:
                new = set().union(*chunk).difference(self._known)
                if len(self._known) + len(new) > REMEMBERED:
                    self._known.clear()
                    new = set().union(*chunk)
                self._learn(list(new))
                out += [b"".join(map(self._known.__getitem__, pieces)) for pieces in chunk]
                chunk, size = [], 0
        return out


class Decoder:
    """Turns packed ids back into bytes."""

    def __init__(self, ranks: bytes):
        self._tokens = {rank: token for token, rank in parse_ranks(ranks).items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    return Encoder(ranks, pattern)


@lru_cache(maxsize=1)
def _decoder(ranks: bytes) -> Decoder:
    return Decoder(ranks)


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a string column; no special tokens. NULL and empty texts have no ids."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoder(ranks, pattern).encode(texts.tolist()), dtype=object)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes behind packed token ids, as binary (a cut sequence may end inside a character).

    NULL gives no bytes; an id outside the vocabulary is an error.
    """

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        return pd.Series([_decoder(ranks).decode(x) for x in packed], dtype=object)

    return decoded(F.coalesce(ids, F.lit(b"")))


def encode_checked(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of the packed ``ids`` of a string column and whether they are ``restored`` to the same bytes."""

    @F.pandas_udf("ids binary, restored boolean")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        ids = _encoder(ranks, pattern).encode(texts.tolist())
        restored = [_decoder(ranks).decode(x) == t.encode() for x, t in zip(ids, texts, strict=True)]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": pd.Series(restored, dtype=bool)})

    return encoded(F.coalesce(text, F.lit("")))
