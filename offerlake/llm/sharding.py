"""Reproducible shuffling into shards.

Rows are numbered in a total order and a Feistel network permutes the numbers 0..n-1. A row's shard and
slot follow from its number alone, and the row of any slot can be computed back, so a reader can find
or resume at a place without an index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.search import global_rank

ROUNDS = 6


class Permutation:
    """A keyed permutation of 0..n-1.

    The network works on the next even number of bits; a result beyond n - 1 goes through it again
    until it falls inside (cycle walking), less than four times on average.
    """

    def __init__(self, n: int, seed: int):
        self.n = n
        self._half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self._low = np.uint64((1 << int(self._half)) - 1)
        self._keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)

    def _mix(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(32))) & self._low

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self._half, x & self._low
        if back:
            for key in self._keys[::-1]:
                left, right = right ^ self._mix(left, key), left
        else:
            for key in self._keys:
                left, right = right, left ^ self._mix(right, key)
        return (left << self._half) | right

    def _walk(self, x: np.ndarray, back: bool) -> np.ndarray:
        x = self._once(np.asarray(x).astype(np.uint64), back)
        while len(out := np.flatnonzero(x >= self.n)):
            x[out] = self._once(x[out], back)
        return x.astype(np.int64)

    def place(self, number: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(number, back=False)

    def number(self, place: np.ndarray) -> np.ndarray:
        """Which row number each place holds."""
        return self._walk(place, back=True)


def permuted(number: Column, n: int, seed: int) -> Column:
    @F.pandas_udf("bigint")
    def placed(numbers: pd.Series) -> pd.Series:
        return pd.Series(Permutation(n, seed).place(numbers.to_numpy()))

    return placed(number)


def into_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """The rows with their ``shard`` (0..shards-1) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most. ``order`` names the columns that number the rows; rows equal in
    all of them may trade places. Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = rows.drop("shard", "slot")
    numbered = global_rank(kept, [F.col(f"`{c}`").asc_nulls_first() for c in order], "_number")
    place = permuted(F.col("_number") - 1, numbered.count(), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("bigint"))
        .drop("_number", "_place")
    )
