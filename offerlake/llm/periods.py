"""Periodic runs: stretches of a text that repeat the same words over and over, such as looping model output,
repeated menus and templates.

A run is a stretch of words whose smallest period is ``q`` (words ``q`` apart are equal), at least three periods
and ``SHORTEST`` words long, that no neighbouring word extends. Periods are searched an octave at a time. For each
octave a document is cut into overlapping tiles as long as its periods ask for; those in which no block of words
returns within a period are left out. Tiles are solved on any executor: at each of its boundaries two Z-functions
tell how far every period reaches to both sides. The fragments meet again by document and period and are
stitched into runs, so one very long document is shared out like many short ones.

Documents that repeat nothing, nearly all, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that a run has at least, and its least number of periods.
SHORTEST = 24
PERIODS = 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
#: Words of the smallest block; blocks double from octave to octave.
_BLOCK = 8
#: Boundaries, one block apart, in a tile.
_BOUNDARIES = 4
_FACTOR = 0x9E3779B97F4A7C15
_TILE = "block bigint, lag bigint, start bigint, first bigint, open binary, words binary"
_TILE_COLUMNS = ["key", "hash", "block", "lag", "start", "first", "open", "words"]
#: Bytes of tiles handed on together.
_TOGETHER = 8 << 20
_FRAGMENT = "period bigint, start bigint, end bigint"


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64 and of its inverse."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    out = []
    for factor in (_FACTOR, inverse):
        powers = np.full(1 << bits, factor, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def _octaves(n: int) -> Iterator[tuple[int, int]]:
    """(block, lag) of every octave that a run within ``n`` words can have.

    An octave's periods are over (lag - 1) blocks and up to lag blocks long.
    """
    if n < SHORTEST:
        return
    yield _BLOCK, 1
    block = _BLOCK
    while PERIODS * (block + 1) <= n:
        yield block, 2
        block *= 2


def _returning(words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(block, lag, numbers of the blocks of words that also stand one period of the octave earlier).

    A run holds such a block in whole: its words that equal those a period earlier span two blocks or more.
    Blocks are compared by hashes; a chance match costs time only.
    """
    n = len(words)
    octaves = list(_octaves(n))
    if not octaves:
        return
    power, inverse = _powers(max(12, (n + 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.fromiter(map(hash, words), np.int64, n).view(np.uint64) * power[:n], out=sums[1:])
    for block, lag in octaves:
        whole = n // block
        if whole <= lag:
            continue
        end = (whole - 1) * block + 1
        hashes = (sums[block : block + end] - sums[:end]) * inverse[:end]
        earlier = hashes[: (whole - lag) * block].reshape(whole - lag, block)
        found = np.flatnonzero((earlier == hashes[lag * block :: block, None]).any(axis=1)) + lag
        if len(found):
            yield block, lag, found


@F.pandas_udf(T.BooleanType())
def _repeats(texts: pd.Series) -> pd.Series:
    return pd.Series([any(True for _ in _returning((text or "").encode().split())) for text in texts], dtype=bool)


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tiles of (key, hash, text) rows: octave, the tile's first word, its first boundary, which of its boundaries
    begin a returning block, and its words as numbers."""
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for key, text_hash, text in zip(batch["key"], batch["hash"], batch["text"], strict=True):
            words = text.encode().split()
            number = {word: i for i, word in enumerate(dict.fromkeys(words))}
            numbers = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
            for block, lag, found in _returning(words):
                tile, of = np.unique(found // _BOUNDARIES, return_inverse=True)
                opened = np.zeros((len(tile), _BOUNDARIES), bool)
                opened[of, found % _BOUNDARIES] = True
                for first, some in zip((tile * _BOUNDARIES * block).tolist(), opened, strict=True):
                    start = max(first - (lag + 1) * block, 0)
                    cut = numbers[start : first + (_BOUNDARIES + 1) * block].tobytes()
                    rows.append((key, text_hash, block, lag, start, first, some.tobytes(), cut))
                    size += len(cut)
                    if size > _TOGETHER:
                        yield pd.DataFrame(rows, columns=_TILE_COLUMNS)
                        rows, size = [], 0
    yield pd.DataFrame(rows, columns=_TILE_COLUMNS)


def _extensions(pattern: list[int], text: list[int]) -> list[int]:
    """How many words of ``pattern`` stand at each place of ``text``: a Z-function."""
    words = [*pattern, -1, *text]
    n = len(words)
    words.append(words[0])  # found by the search below when nothing else is
    z = [0] * n
    left = right = 0
    i = 1
    while i < n:
        if i >= right:
            i = words.index(words[0], i)
            if i == n:
                break
            k = 1
        else:
            k = z[i - left]
            if k < right - i:
                z[i] = k
                i += 1
                continue
            k = right - i
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        left, right = i, i + k
        i += 1
    return z[len(pattern) + 1 :]


def _fragments(words: list[int], block: int, lag: int, boundaries: list[int]) -> list[tuple[int, int, int]]:
    """(period, start, end) of stretches in a tile whose words equal those a period earlier, joined where they meet."""
    shortest, longest = (lag - 1) * block + 1, lag * block
    reach: dict[int, list[tuple[int, int]]] = {}
    for at in boundaries:
        ahead = _extensions(words[at : at + 2 * block], words[at - longest : at - shortest + 2 * block])
        back = _extensions(words[max(at - block, 0) : at][::-1], words[max(at - longest - block, 0) : at - shortest][::-1])
        for period in range(shortest, longest + 1):
            more = ahead[longest - period]
            if more >= block:
                less = back[period - shortest] if period - shortest < len(back) else 0
                parts = reach.setdefault(period, [])
                if parts and parts[-1][1] >= at - less:
                    parts[-1] = (parts[-1][0], at + more)
                else:
                    parts.append((at - less, at + more))
    return [(period, a, b) for period, parts in reach.items() for a, b in parts]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (tile.key, tile.hash, period, tile.start + a, tile.start + b)
            for tile in batch.itertuples(index=False)
            for period, a, b in _fragments(
                np.frombuffer(tile.words, np.int32).tolist(),
                tile.block,
                tile.lag,
                [tile.first - tile.start + i * tile.block for i, returns in enumerate(tile.open) if returns],
            )
        ]
        yield pd.DataFrame(rows, columns=["key", "hash", "period", "start", "end"]).astype({"key": batch["key"].dtype})


def find_runs(texts: DataFrame) -> DataFrame:
    """The runs of each (key, hash, text) row, as (key, hash, runs); texts without any give no row.

    Repeated rows give one. Runs are in order of start, then period.
    """
    key = texts.select("key", "hash").schema
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key)
    tiles = texts.mapInPandas(_tiles, f"{ddl}, {_TILE}").repartition("key", "hash", "block", "lag", "first")
    fragments = tiles.mapInPandas(_solve, f"{ddl}, {_FRAGMENT}")
    of_period = Window.partitionBy("key", "hash", "period").orderBy("start", "end")
    reached = F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    stretches = (
        fragments.withColumn("_opens", opens)
        .withColumn("_stretch", F.sum("_opens").over(of_period.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "hash", "period", "_stretch")
        .agg((F.min("start") - F.col("period")).alias("start"), F.max("end").alias("end"))
    )
    long_enough = F.col("end") - F.col("start") >= F.greatest(F.lit(SHORTEST), PERIODS * F.col("period"))
    # A run of period q has the periods 2q, 3q... too; the least one counts.
    runs = stretches.where(long_enough).groupBy("key", "hash", "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    ordered = F.array_sort(
        F.collect_list(run),
        lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(a["period"] - b["period"]))
        .cast("int"),
    )
    return runs.groupBy("key", "hash").agg(ordered.cast(RUNS).alias("runs"))


def with_runs(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every row as (key, text, runs).

    Words are unbroken by ASCII white space. NULL and empty texts have no runs; NULL keys and repeated rows are
    rows like any other.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = rows.withColumn("_repeats", _repeats("text"))
    plain = marked.where(~F.col("_repeats")).select("key", "text", F.array().cast(RUNS).alias("runs"))
    rest = marked.where("_repeats").select("key", "text", F.xxhash64("text").alias("hash"))
    found = find_runs(rest).select(F.col("key").alias("_key"), F.col("hash").alias("_hash"), "runs")
    same = rest["key"].eqNullSafe(found["_key"]) & (rest["hash"] == found["_hash"])
    joined = rest.join(found, same, "left").select("key", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return plain.unionByName(joined)


def collapse(text: Column, runs: Column) -> Column:
    """The text's words joined by single spaces, each run cut down to its first period; NULL gives an empty text."""

    @F.pandas_udf("string")
    def collapsed(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, some in zip(texts, found, strict=True):
            words = text.encode().split()
            if len(some):
                change = np.zeros(len(words) + 1, np.int64)
                for run in some:
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(b" ".join(words).decode())
        return pd.Series(out, dtype=object)

    return collapsed(F.coalesce(text, F.lit("")), runs)
