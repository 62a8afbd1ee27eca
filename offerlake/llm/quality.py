"""Text quality scores from a factorisation machine.

A text's features are its distinct words, hashed, and statistics of its structure and size, each cut
into ranges. The machine adds a weight for every feature and, for every pair of features, the product
of their short factor vectors; the identity sum of pairs = (square of sum - sum of squares) / 2 makes
that linear in the number of features.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.samples import sample_per_group
from offerlake.operators.joins import broadcast_if_small

WORD_BUCKETS = 1 << 16
RANGES = 16
FACTORS = 8
#: Labelled documents of each label that the machine is fitted on, about.
SAMPLE_DOCUMENTS = 3000
EPOCHS = 12
_STATISTICS = 10
_FEATURES = WORD_BUCKETS + _STATISTICS * RANGES
_REMEMBERED = 400_000
_CHUNK = 256

# Byte classes: upper case, lower case, digit, white space, other ASCII, beyond ASCII.
_CLASS = np.full(256, 5)
_CLASS[:128] = 4
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3


class Features:
    """Turns texts into feature rows; remembers the buckets of frequent words."""

    def __init__(self):
        self._bucket: dict[str, int] = {}

    def _of_words(self, words: set[str]) -> list[int]:
        new = words.difference(self._bucket)
        if len(self._bucket) + len(new) > _REMEMBERED:
            self._bucket.clear()
            new = words
        self._bucket.update((w, zlib.crc32(w.encode()) % WORD_BUCKETS) for w in new)
        return list(set(map(self._bucket.__getitem__, words)))

    def row(self, text: str) -> tuple[list[int], np.ndarray]:
        """Hashed distinct words, and one feature for each structure statistic."""
        words = text.lower().split()
        distinct = set(words)
        lines = text.split("\n")
        raw = np.frombuffer(text.encode(), np.uint8)
        share = np.bincount(_CLASS, np.bincount(raw, minlength=256), 6) / max(len(raw), 1)
        n = max(len(words), 1)
        statistics = np.array(
            [
                share[0] / max(share[0] + share[1], 1e-9),  # upper case among letters
                share[2] * 4,
                share[3],
                share[4] * 3,
                share[5],
                len(distinct) / n,
                len(set(lines)) / len(lines),
                min(len(text) / n / 16, 1),
                np.log1p(len(words)) / 12,
                np.log1p(len(lines)) / 10,
            ]
        )
        at = np.clip(statistics * RANGES, 0, RANGES - 1).astype(int)
        return self._of_words(distinct), WORD_BUCKETS + np.arange(_STATISTICS) * RANGES + at

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all texts one after another, their values, and where each text starts.

        Words share a length of one; each statistic has half of that.
        """
        index, values, starts, size = [], [], [], 0
        for text in texts:
            words, statistics = self.row(text)
            starts.append(size)
            size += len(words) + _STATISTICS
            index += [np.array(words, np.int64), statistics]
            values += [np.full(len(words), max(len(words), 1) ** -0.5), np.full(_STATISTICS, 0.5)]
        return np.concatenate(index), np.concatenate(values).astype(np.float32), np.array(starts)


class FactorisationMachine:
    """A new machine gives even odds; without a seed it has no interactions to start from."""

    def __init__(self, seed: int | None = 7):
        self.bias = 0.0
        self.weights = np.zeros(_FEATURES, np.float32)
        spread = 0.02 if seed is not None else 0.0
        self.factors = np.random.default_rng(seed).normal(0, spread, (_FEATURES, FACTORS)).astype(np.float32)

    def _raw(self, index, values, starts):
        part = self.factors[index] * values[:, None]
        total = np.add.reduceat(part, starts)
        pairs = ((total**2) - np.add.reduceat(part**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[index] * values, starts) + pairs, part, total

    def score(self, index, values, starts) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._raw(index, values, starts)[0].astype(float), -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS, seed: int = 7):
        """Logistic loss by AdaGrad over small batches, in a reproducible order."""
        features, order = Features(), np.random.default_rng(seed)
        rows = [features.rows([t]) for t in texts]
        seen_w, seen_v = np.full(_FEATURES, 1e-6, np.float32), np.full((_FEATURES, FACTORS), 1e-6, np.float32)
        for _ in range(epochs):
            turn = order.permutation(len(rows))
            for some in np.array_split(turn, max(1, len(turn) // 32)):
                index = np.concatenate([rows[i][0] for i in some])
                values = np.concatenate([rows[i][1] for i in some])
                sizes = np.array([len(rows[i][0]) for i in some])
                starts = np.cumsum(sizes) - sizes
                raw, part, total = self._raw(index, values, starts)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]) * weights[some]).astype(np.float32)
                each = np.repeat(error, sizes) / len(some)
                own, at = np.unique(index, return_inverse=True)
                step_w = np.bincount(at, each * values).astype(np.float32) + 1e-5 * self.weights[own]
                pull = (each * values)[:, None] * (np.repeat(total, sizes, axis=0) - part)
                step_v = np.stack([np.bincount(at, pull[:, f]) for f in range(FACTORS)], axis=1).astype(np.float32)
                step_v += 1e-5 * self.factors[own]
                seen_w[own] += step_w**2
                seen_v[own] += step_v**2
                self.bias -= 0.1 * float(error.mean())
                self.weights[own] -= 0.1 * step_w / np.sqrt(seen_w[own])
                self.factors[own] -= 0.02 * step_v / np.sqrt(seen_v[own])
        return self


def learn(
    documents: DataFrame, text: str, labels: DataFrame, label: str, key: str, size: int = SAMPLE_DOCUMENTS
) -> FactorisationMachine:
    """A machine fitted on about ``size`` documents of each label (0 or 1).

    ``labels`` holds ``key`` and ``label``. The labels are sampled before they meet the texts. Documents
    weigh as the labels stand in the whole table, so scores are probabilities there. Rows without a label
    teach nothing, and empty texts count as texts. Without labelled documents every text gets even odds.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label in (0, 1)")
    shares = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = broadcast_if_small(sample_per_group(marks, "key", "label", size))
    sample = texts.join(marks, "key").toPandas().sort_values(["key", "text"], ignore_index=True)
    if sample.empty:
        return FactorisationMachine(seed=None)
    taken = sample["label"].value_counts()
    weights = sample["label"].map({k: n / taken.get(k, 1) for k, n in shares.items()}).to_numpy(float)
    wanted = sample["label"].to_numpy(float)
    return FactorisationMachine().fit(sample["text"].tolist(), wanted, weights / weights.mean())


_features = Features()


def score(text: Column, machine: Broadcast[FactorisationMachine]) -> Column:
    """Probability that a text has label 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = [
            machine.value.score(*_features.rows(texts[i : i + _CHUNK].tolist())) for i in range(0, len(texts), _CHUNK)
        ]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scored(F.coalesce(text, F.lit("")))
