"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed each context of up to three
bytes. A text is coded with the frozen trees: the longest known context predicts the next byte, and
an escape to the next shorter context is paid for where that byte never followed it. The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.merges import KeyIndex
from offerlake.llm.samples import sample_per_group

#: Longest context, in bytes.
ORDER = 3
#: Documents of each language that the trees are learnt from, about.
SAMPLE_DOCUMENTS = 2000
UNDETERMINED = "und"
RESULT = "language string, probability double, bits_per_byte double"
_BEFORE = b"\n" * ORDER
_WINDOW = 1 << 19
_letter = regex.compile(r"\p{L}").search


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each after ``_BEFORE``; where each starts and how long it is."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(x for text in texts for x in (_BEFORE, text)), np.uint8)
    return data, np.cumsum(lengths + ORDER) - lengths, lengths


def _grams(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """For each byte in [start, end), itself and the ORDER bytes before it, as one number."""
    gram = np.zeros(end - start, np.uint64)
    for back in range(ORDER, -1, -1):
        gram = (gram << np.uint64(8)) | data[start - back : end - back]
    return gram


def count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (language, gram, n) counted within each batch of (language, text)."""
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            data, starts, lengths = _joined([t.encode() for t in texts])
            own = np.ones(len(data), bool)
            own[(starts[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
            gram = _grams(data, ORDER, len(data))[own[ORDER:]]
            values, n = np.unique(gram, return_counts=True)
            yield pd.DataFrame({"language": language, "gram": values.astype(np.int64), "n": n})


class ContextTrees:
    """Code lengths in bits of every known (context, byte), one column for each language."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages = languages
        self._levels: list[tuple[KeyIndex, np.ndarray]] = []
        self._escapes: list[tuple[KeyIndex, np.ndarray]] = []
        width = len(languages)
        for order in range(ORDER + 1):
            keys, at = np.unique(gram & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.zeros((len(keys), width))
            np.add.at(counts, (at, language), n)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.zeros((len(contexts), width))
            kinds = np.zeros((len(contexts), width))
            np.add.at(total, of, counts)
            np.add.at(kinds, of, counts > 0)
            known = total > 0
            escape = np.where(known, -np.log2(np.where(known, kinds / np.maximum(total + kinds, 1), 1)), 0)
            shorter = self._bits(keys & np.uint64((1 << 8 * order) - 1), order - 1)
            bits = np.where(
                counts > 0, -np.log2(np.maximum(counts, 1) / np.maximum(total + kinds, 1)[of]), escape[of] + shorter
            )
            self._levels.append((KeyIndex(keys), bits.astype(np.float32)))
            self._escapes.append((KeyIndex(contexts), escape.astype(np.float32)))

    def _bits(self, gram: np.ndarray, order: int) -> np.ndarray:
        """Bits for the last byte of each gram after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(gram), len(self.languages)), 8, np.float32)
        index, bits = self._levels[order]
        at = index.find(gram)
        out = bits[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            contexts, escape = self._escapes[order]
            context = contexts.find(gram[new] >> np.uint64(8))
            paid = np.where(context[:, None] >= 0, escape[context], 0)
            out[new] = paid + self._bits(gram[new] & np.uint64((1 << 8 * order) - 1), order - 1)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text under each language."""
        data, starts, lengths = _joined(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for low in range(ORDER, len(data), _WINDOW):
            high = min(low + _WINDOW, len(data))
            sums = np.zeros((high - low + 1, len(self.languages)))
            np.cumsum(self._bits(_grams(data, low, high), ORDER), axis=0, out=sums[1:], dtype=float)
            first, last = np.searchsorted(starts + lengths, low, "right"), np.searchsorted(starts, high)
            a = np.clip(starts[first:last], low, high) - low
            b = np.clip(starts[first:last] + lengths[first:last], low, high) - low
            total[first:last] += sums[b] - sums[a]
        return total

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"language": [UNDETERMINED] * len(texts), "probability": 0.0, "bits_per_byte": 8.0})
        raw = [(t or "").encode() for t in texts]
        bits = self.code_lengths(raw)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        lettered = np.array([bool(t and _letter(t)) for t in texts], bool)
        share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        size = np.maximum(np.fromiter(map(len, raw), float, len(raw)), 1)
        return pd.DataFrame(
            {
                "language": np.where(lettered, np.array(self.languages, object)[best], UNDETERMINED),
                "probability": np.where(lettered, share, 0.0),
                "bits_per_byte": np.where(lettered, least / size, 8.0),
            }
        )


def learn(documents: DataFrame, text: str, language: str, key: str, size: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Context trees of each language from about ``size`` documents of each.

    Counting runs on the executors; the statistics brought together are bounded by the sample.
    Rows without text or language teach nothing; if no others are left, every text is undetermined.
    """
    rows = documents.select(
        F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")
    ).where("text <> ''")
    counted = (
        sample_per_group(rows, "key", "language", size)
        .select("language", "text")
        .mapInPandas(count_contexts, "language string, gram bigint, n bigint")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    codes, names = pd.factorize(counted["language"], sort=True)
    return ContextTrees(list(names), codes, counted["gram"].to_numpy(np.uint64), counted["n"].to_numpy())


def identify(text: Column, trees: Broadcast[ContextTrees]) -> Column:
    """Struct of ``language``, its ``probability`` among the learnt ones and ``bits_per_byte``.

    A text that is NULL or has no letter is undetermined, with probability 0. Equal codes go to the
    language first in the alphabet. A filter on the result does not score the texts again.
    """

    @F.pandas_udf(RESULT)
    def identified(texts: pd.Series) -> pd.DataFrame:
        return trees.value.identify(texts.tolist())

    # The optimizer copies other functions into the filters on their results.
    return identified.asNondeterministic()(text)
