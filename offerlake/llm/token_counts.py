"""Token counts of texts under a SentencePiece BPE model.

No piece of such a vocabulary holds a space mark after another character, so no merge crosses the
place where a word's leading spaces begin: each such word encodes by itself. When the model is
loaded, every vocabulary string is merged once on its own; those that end as one token are proven to
count 1 wherever they stand as a whole word. Only other words are merged, once per distinct word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.llm.merges import Merges

SPACE = "▁"
#: Counted words remembered by a Python worker; beyond it the memory starts anew.
REMEMBERED = 400_000
#: Characters of text counted together.
CHUNK_CHARS = 4_000_000


def read_model(path: str) -> bytes:
    """The SentencePiece model at ``path`` (under a MB)."""
    with open(path, "rb") as f:
        return f.read()


class Counter:
    """Counts tokens as the model's own library would, without begin or end tokens."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        ids = range(library.piece_size())
        if not any(map(library.is_byte, ids)):
            raise ValueError("the model must spell unknown characters as bytes")
        score = {library.id_to_piece(i): library.get_score(i) for i in ids if not any(f(i) for f in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in score):
            raise ValueError("a piece of the model holds a space mark after another character")
        self._normalize = library.normalize
        # Symbols: the pieces, then characters that occur only inside pieces.
        names = list(dict.fromkeys([*score, *(c for piece in score for c in piece)]))
        symbol = {name: i for i, name in enumerate(names)}
        rank = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
        rules = [
            (symbol[piece[:i]], symbol[piece[i:]], rank[value], symbol[piece])
            for piece, value in score.items()
            for i in range(1, len(piece))
            if piece[:i] in symbol and piece[i:] in symbol
        ]
        self._merges = Merges(*np.array(rules, np.int64).reshape(-1, 4).T)
        self._char = {name: i for name, i in symbol.items() if len(name) == 1}
        # Tokens that each symbol counts for; the last two to five are characters without a symbol,
        # spelled in one to four bytes.
        self._cost = np.array([1 if name in score else len(name.encode()) for name in names] + [0, 1, 2, 3, 4])
        self._unknown = len(names)
        self._words = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        pieces = list(score)
        alone = self._merged(pieces) == 1
        self.whole = {piece: 1 for piece, one in zip(pieces, alone.tolist(), strict=True) if one}
        self._known = dict(self.whole)

    def _merged(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, by merging."""
        chars = "".join(words)
        code = {c: self._char.get(c, self._unknown + len(c.encode())) for c in set(chars)}
        symbols = np.fromiter(map(code.__getitem__, chars), np.int32, len(chars))
        left, lengths = self._merges.apply(symbols, np.fromiter(map(len, words), np.int64, len(words)))
        total = np.concatenate([[0], np.cumsum(self._cost[left])])
        ends = np.cumsum(lengths)
        return total[ends] - total[ends - lengths]

    def count(self, texts: list[str]) -> list[int]:
        out: list[int] = []
        chunk: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            chunk.append(self._words(self._normalize(text)))
            size += len(text)
            if size >= CHUNK_CHARS or i == len(texts) - 1:
                new = set().union(*chunk).difference(self._known)
                if len(self._known) + len(new) > REMEMBERED:
                    self._known = dict(self.whole)
                    new = set().union(*chunk).difference(self._known)
                if new:
                    words = list(new)
                    self._known.update(zip(words, self._merged(words).tolist(), strict=True))
                out += [sum(map(self._known.__getitem__, words)) for words in chunk]
                chunk, size = [], 0
        return out


@lru_cache(maxsize=4)
def _counter(model: bytes) -> Counter:
    return Counter(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """Number of tokens of a string column as a bigint; NULL and empty texts have none."""

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(model).count(texts.tolist()), dtype="int64")

    return counted(F.coalesce(text, F.lit("")))
