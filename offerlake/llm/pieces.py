"""SentencePiece BPE token ids of text columns, and texts back from ids.

Byte-pair merging gives every prefix of a word exactly one last token. A table over the prefixes stores it: an
automaton lists the pieces that end at each place, and the one that fits behind the last token of the prefix
before it is the last token there. Two tokens fit if merging their characters leaves just these two. The ids are
read off the table from its end. The work grows with the length of a word, not with its square, so a text
without a single space is no harder than any other.

Token ids travel packed as in ``bpe``: little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of words, and pairs of tokens, that a Python worker remembers; beyond it the memory starts anew.
REMEMBERED_CHARS = 4_000_000
REMEMBERED_PAIRS = 400_000


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for every byte that is no part of a character."""
    return "�", error.start + 1


codecs.register_error("each-byte", _each_byte)


class Encoder:
    """Encodes as the model's own library does, with begin and end ids and without sampling."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.piece_size())
        special = (library.is_control, library.is_unknown, library.is_byte)
        self._normalize = library.normalize
        self._begin, self._end = (i.to_bytes(4, "little") for i in (library.bos_id(), library.eos_id()))
        of_byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, of_byte)) or any(map(library.is_unused, ids)):
            raise ValueError("the model must spell unknown characters as bytes and use all of its pieces")
        self._of_byte = [i.to_bytes(4, "little") for i in of_byte]
        self._score = {library.id_to_piece(i): library.get_score(i) for i in ids if not any(f(i) for f in special)}
        # Tokens: the pieces, then characters that occur only inside pieces; these are spelled as bytes.
        self._tokens = list(dict.fromkeys([*self._score, *(c for piece in self._score for c in piece)]))
        self._packed = [
            library.piece_to_id(t).to_bytes(4, "little") if t in self._score else self._spelled(t) for t in self._tokens
        ]
        self._automaton = ahocorasick.Automaton()
        for number, token in enumerate(self._tokens):
            self._automaton.add_word(token, (number, len(token)))
        self._automaton.make_automaton()
        # No merge crosses the place where a word's leading spaces begin, unless a piece spans it.
        spans = any(SPACE in piece.lstrip(SPACE) for piece in self._score)
        self._words = (lambda text: [text]) if spans else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._histories: dict[int, tuple | None] = {}
        # Whether a token fits behind another one, by the token before.
        self._fitting: defaultdict[int | None, dict[int, bool]] = defaultdict(dict)
        self._n_pairs = 0
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def _spelled(self, char: str) -> bytes:
        return b"".join(map(self._of_byte.__getitem__, char.encode()))

    def _history(self, token: int) -> tuple | None:
        """Merges that build a token from its characters, as (priority, first symbol, last symbol) after
        each, beginning with no merge; None if merging its characters gives other tokens."""
        if token not in self._histories:
            symbols = list(self._tokens[token])
            steps = [(None, symbols[0], symbols[-1])]
            while len(symbols) > 1:
                pairs = [(-self._score[p], i) for i in range(len(symbols) - 1) if (p := symbols[i] + symbols[i + 1]) in self._score]
                if not pairs:
                    break
                priority, i = min(pairs)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                steps.append((priority, symbols[0], symbols[-1]))
            self._histories[token] = tuple(steps) if len(symbols) == 1 else None
        return self._histories[token]

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether merging the characters of two adjacent tokens leaves these tokens. ``before`` is None at the
        start of a word and behind a character that takes part in no merge."""
        right = self._history(token)
        if right is None or before is None:
            return right is not None
        left = self._history(before)
        i = j = 0
        while True:
            # On equal priority the leftmost pair merges first: left token, then the border, then the right one.
            across = self._score.get(left[i][2] + right[j][1])
            mine = left[i + 1][0] if i + 1 < len(left) else None
            other = right[j + 1][0] if j + 1 < len(right) else None
            if across is not None and (mine is None or -across < mine) and (other is None or -across <= other):
                return False
            if mine is None and other is None:
                return True
            if other is None or (mine is not None and mine <= other):
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> bytes:
        # The entry behind the word's end, reached as -1, stands for its start.
        last: list[int | None] = [None] * (len(word) + 1)
        behind = [self._fitting[None]] * (len(word) + 1)
        for end, (token, length) in self._automaton.iter(word):
            if last[end] is None:
                fits = behind[end - length].get(token)
                if fits is None:
                    fits = behind[end - length][token] = self._fits(last[end - length], token)
                    self._n_pairs += 1
                if fits:
                    last[end] = token
                    behind[end] = self._fitting[token]
        if self._n_pairs > REMEMBERED_PAIRS:
            self._fitting.clear()
            self._n_pairs = 0
        out, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            out.append(self._spelled(word[at]) if token is None else self._packed[token])
            at -= 1 if token is None else len(self._tokens[token])
        return b"".join(reversed(out))

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        words = self._words(self._normalize(text))
        new = set(words).difference(self._known)
        if new:
            chars = sum(map(len, new))
            if self._known_chars + chars > REMEMBERED_CHARS:
                self._known.clear()
                self._known_chars, new = 0, set(words)
                chars = sum(map(len, new))
            self._known.update((word, self._encode_word(word)) for word in new)
            self._known_chars += chars
        return b"".join([self._begin, *map(self._known.__getitem__, words), self._end])


class Decoder:
    """Turns packed ids back into text as the model's own library does."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.piece_size())
        self._bytes = [
            b"" if library.is_control(i)
            else " ⁇ ".encode() if library.is_unknown(i)
            else bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i)
            else library.id_to_piece(i).replace(SPACE, " ").encode()
            for i in ids
        ]
        self._control = np.array([library.is_control(i) for i in ids])
        # The space that encoding puts before a text belongs to its first piece.
        added = library.decode([library.piece_to_id(SPACE)]) == ""
        self._added_space = np.array([added and library.id_to_piece(i).startswith(SPACE) for i in ids])

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        # Control ids have no text, but bytes on their two sides never form one character.
        parts = [part for part in np.split(ids, np.flatnonzero(self._control[ids])) if len(part)]
        texts = [b"".join(map(self._bytes.__getitem__, part.tolist())).decode("utf-8", "each-byte") for part in parts]
        first = ids[(~self._control[ids]).argmax()] if len(ids) else 0
        return "".join(texts)[int(self._added_space[first]) :]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> Decoder:
    return Decoder(model)


def encode(text: Column, model: bytes) -> Column:
    """Packed token ids of a string column, begin and end ids included; NULL and empty texts have only these."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(_encoder(model).encode, texts)), dtype=object)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: bytes) -> Column:
    """The text behind packed token ids. NULL gives an empty text; an id outside the vocabulary is an error."""

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return pd.Series(list(map(_decoder(model).decode, packed)), dtype=object)

    return decoded(F.coalesce(ids, F.lit(b"")))
