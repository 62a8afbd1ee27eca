"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with the same set of shingles become one node. Each node has several signatures, one for each
tree of the forest; in a tree's sorted order, nodes that share the longest prefix stand side by side.
Nodes that share at least the first ``REGION_DEPTH`` values form a region. A node is first compared with
the head of the region's fullest leaf, which joins most copies of one text at little cost, and then with
every node of the region that is still apart from it. Very full regions are divided by further values, no
deeper than alike texts still meet in some tree; what is left is compared in full, dealt over tasks.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.components import components
from offerlake.llm.tables import written

TREES = 16
DEPTH = 8
REGION_DEPTH = 2
#: Larger regions are crowds: their pairs are not listed, only what they join.
REACH = 4
#: Regions with more nodes are divided by the first ``CROWD_DEPTH`` values. Texts that are 80 % alike share
#: these in at least one tree in 998 of 1000 cases.
CROWD, CROWD_DEPTH = 2048, 5
#: Nodes, and bytes of text, of a crowd that one task holds.
PART, PART_BYTES = 512, 1 << 20
#: Pairs whose signatures agree by this much less than the wanted similarity are still confirmed: over
#: three standard deviations of the agreement.
SLACK = 0.12
_KEY = 4 * DEPTH
_REMEMBERED = 100_000
_BLOCK = 512
_FACTORS, _OFFSETS = np.random.default_rng(11).integers(0, 1 << 32, (2, TREES * DEPTH), dtype=np.uint32) | np.uint32(1)
_words: dict[bytes, int] = {}


def shingles(text: str, words: int) -> np.ndarray:
    """64-bit hashes of the distinct shingles of a text, sorted.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle needs is one shingle as a whole; one without words has none.
    """
    split = text.encode().lower().split()
    new = set(split).difference(_words)
    if len(_words) + len(new) > _REMEMBERED:
        _words.clear()
        new = set(split)
    _words.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
    hashes = np.fromiter(map(_words.__getitem__, split), np.uint64, len(split))
    length = min(words, len(hashes))
    if not length:
        return hashes
    out = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(hashes: np.ndarray) -> bytes:
    """The least value of every hash function, tree by tree, in an order that sorts as bytes."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(hashes), _BLOCK):
        values = short[i : i + _BLOCK, None] * _FACTORS
        values += _OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    return least.astype(">u4").tobytes()


def sketch(text: Column, words: int) -> Column:
    """Struct of the number of shingles, a digest of their set and its signature."""

    @F.pandas_udf("n_shingles bigint, digest binary, signature binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, words)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return sketched(F.coalesce(text, F.lit("")))


@lru_cache(maxsize=128)
def _recent(text: str, words: int) -> np.ndarray:
    return shingles(text, words)


def alike(left: Column, right: Column, words: int, percent: int) -> Column:
    """Whether the shingle sets of two texts share at least ``percent`` % of their union."""

    @F.pandas_udf("boolean")
    def compared(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(lefts, rights, strict=True):
            a, b = _recent(a, words), _recent(b, words)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    return compared(left, right)


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows that stand at most ``REACH`` apart in one region."""
    last = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([last, batch], ignore_index=True)
        old = len(last)
        for reach in range(1, REACH + 1):
            before = rows.shift(reach)
            same = (rows["tree"] == before["tree"]) & (rows["region"] == before["region"]) & (rows.index >= old)
            yield pd.DataFrame({"a": rows["node"][same], "b": before["node"][same].astype("int64")})
        last = rows.tail(REACH)


@F.pandas_udf(T.BinaryType())
def _brief(signatures: pd.Series) -> pd.Series:
    """The last byte of every value."""
    return signatures.map(lambda s: s[3::4])


def _dealt(members: DataFrame, most: int) -> DataFrame:
    """Members (crowd, node, component, weight, item) dealt so that every two of a crowd from different
    components meet: each lies in one part of its crowd, and those outside the crowd's largest component
    also ask in every part."""
    sizes = members.groupBy("crowd", "component").agg(F.sum("weight").alias("weight"))
    crowds = sizes.groupBy("crowd").agg(
        F.ceil(F.sum("weight") / most).cast("int").alias("parts"),
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.count("component").alias("components"),
    )
    rows = members.join(crowds.where("components > 1"), "crowd")
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    held = rows.select("crowd", own.alias("part"), F.lit(False).alias("asks"), "node", "component", "item")
    asking = rows.where("component <> largest").select(
        "crowd", every.alias("part"), F.lit(True).alias("asks"), "node", "component", "item"
    )
    return held.union(asking).repartition("crowd", "part").sortWithinPartitions("crowd", "part", "asks")


def _joined(compare: Callable[[pd.Series], Callable[[object], np.ndarray]]):
    """Pairs that join the same nodes as all alike pairs of different components do, but at most about two
    for each row. ``compare`` takes the items of a part and gives a test of one item against them."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, test = None, [], None
        for batch in batches:
            for new, rows in batch.groupby(["crowd", "part"], sort=False):
                if new != key:
                    key, held, test = new, [], None
                if not rows["asks"].all():
                    held.append(rows[~rows["asks"]])
                asking = rows[rows["asks"]]
                if not len(asking) or not held:
                    continue
                if test is None:
                    part = pd.concat(held)
                    nodes, components_, test = part["node"].to_numpy(), part["component"].to_numpy(), compare(part["item"])
                    root = np.arange(len(part))
                pairs = []
                for node, component, item in zip(asking["node"], asking["component"], asking["item"], strict=True):
                    roots = np.unique(root[test(item) & (components_ != component)])
                    if len(roots):
                        pairs += [(node, other) for other in nodes[roots]]
                        root[np.isin(root, roots)] = roots[0]
                yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return join


def _agreeing(percent: int):
    """Test of brief signatures: whether they agree about as much as linked sets do."""
    least = (percent / 100 - SLACK) * TREES * DEPTH

    def compare(items: pd.Series):
        held = np.frombuffer(b"".join(items), np.uint8).reshape(-1, TREES * DEPTH)
        return lambda item: np.count_nonzero(held == np.frombuffer(item, np.uint8), axis=1) >= least

    return compare


def _linked(words: int, percent: int):
    """Test of texts: whether their shingle sets are linked."""

    def compare(items: pd.Series):
        sets = [shingles(text, words) for text in items]
        sizes = np.array([len(s) for s in sets])
        known, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes

        def test(item: str) -> np.ndarray:
            own = shingles(item, words)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            has = np.zeros(len(known), np.int32)
            has[at[known[at] == own]] = 1
            common = np.add.reduceat(has[place], starts)
            return 100 * common >= percent * (sizes + len(own) - common)

        return test

    return compare


def agreement(left: Column, right: Column) -> Column:
    """Share of hash functions with the same least value: an estimate of the sets' similarity."""

    @F.pandas_udf("double")
    def agreed(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), ">u4").reshape(-1, TREES * DEPTH) for x in (lefts, rights))
        return pd.Series((a == b).mean(axis=1))

    return agreed(left, right)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree about as much as linked sets do."""
    left, right = (nodes.select(F.col("node").alias(n), F.col("signature").alias(f"s{n}")) for n in "ab")
    close = agreement(F.col("sa"), F.col("sb")) >= percent / 100 - SLACK
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    left, right = (texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    close = alike(F.col("text_a"), F.col("text_b"), words, percent)
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b")


def near_duplicates(documents: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``documents``: key, text_hash, n_shingles, component and kept.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` % of
    their union; ``component`` is the smallest key reachable by links, and ``kept`` marks that document.
    Documents without words are linked with nothing. ``text_hash`` (xxhash64 of the text) tells rows with
    equal keys apart; rows equal in both are kept or not together.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    sketched = written(rows.select("key", "text_hash", sketch(F.col("text"), words).alias("s")).select("key", "text_hash", "s.*"), "sketches")
    # A node is named by its first document; the name sorts by key.
    name = F.struct("key", "text_hash")
    sets = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min(name).alias("first"), F.count("key").alias("copies"), F.first("signature").alias("signature")
    )
    nodes = written(sets.withColumn("node", F.monotonically_increasing_id()), "nodes")

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    forest = nodes.select("node", "copies", "signature", tree.alias("tree")).select(
        "node", "copies", "tree", F.expr(f"substring(signature, tree * {_KEY} + 1, {_KEY})").alias("leaf")
    )
    region = F.expr(f"substring(leaf, 1, {4 * REGION_DEPTH})").alias("region")
    leaves = forest.groupBy("tree", "leaf").agg(
        F.count("node").alias("size"), F.min(F.struct(-F.col("copies"), "node")).alias("head")
    )
    regions = (
        leaves.groupBy("tree", region)
        .agg(F.sum("size").alias("size"), F.max(F.struct("size", "leaf", "head")).alias("fullest"))
        .where("size > 1")
        .select("tree", "region", "size", F.col("fullest.head.node").alias("head"))
    )
    crowded = written(
        forest.select("node", "tree", "leaf", region).join(regions, ["tree", "region"]), "forest"
    )

    heads = crowded.where("node <> head").groupBy("node", "head").count()
    first = heads.groupBy(F.col("node").alias("a")).agg(F.max_by("head", F.struct("count", "head")).alias("b"))
    small = crowded.where(F.col("size") <= REACH + 1).repartition("tree", "region").sortWithinPartitions("tree", "region")
    beside = small.select("tree", "region", "node").mapInPandas(_neighbours, "a bigint, b bigint")
    beside = written(beside.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "neighbours")

    suspects = crowded.select("node").distinct().join(nodes.select("node", "first"), "node")
    texts = rows.join(suspects, (F.col("key") == F.col("first.key")) & (F.col("text_hash") == F.col("first.text_hash")))
    texts = written(texts.select("node", "text"), "texts").dropDuplicates(["node"])

    found = written(_confirmed(_likely(first, nodes, percent), texts, words, percent), "links")
    group = components(found)
    apart = (
        beside.join(group.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
        .join(group.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left")
        .where(F.coalesce("ca", "a") != F.coalesce("cb", "b"))
        .select("a", "b")
    )
    found = found.union(_confirmed(_likely(apart, nodes, percent), texts, words, percent))

    # Nodes of crowds that may be linked, directly or through others, form a family; it is compared in full.
    prefix = F.when(F.col("size") > CROWD, F.expr(f"substring(leaf, 1, {4 * CROWD_DEPTH})")).otherwise(F.col("region"))
    crowds = crowded.where(F.col("size") > REACH + 1).select("node", F.xxhash64("tree", prefix).alias("crowd"))
    known = nodes.join(group, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "signature")
    briefs = known.join(crowds.select("node").distinct(), "node").withColumn("item", _brief("signature"))
    members = crowds.join(briefs, "node").select("crowd", "node", "component", F.lit(1).alias("weight"), "item")
    maybe = components(_dealt(members, PART).mapInPandas(_joined(_agreeing(percent)), "a bigint, b bigint"))
    families = maybe.union(maybe.select("component", "component").distinct()).toDF("node", "crowd")
    members = families.join(known, "node").join(texts, "node").select(
        "crowd", "node", "component", F.octet_length("text").alias("weight"), F.col("text").alias("item")
    )
    links = _dealt(members, PART_BYTES).mapInPandas(_joined(_linked(words, percent)), "a bigint, b bigint")
    group = components(found.union(links))

    named = nodes.join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    of_set = named.join(least, "component").select("digest", "least")
    return sketched.join(of_set, "digest", "left").select(
        "key",
        "text_hash",
        "n_shingles",
        F.when(F.col("least").isNull(), F.col("key")).otherwise(F.col("least.key")).alias("component"),
        (F.col("least").isNull() | F.col("least").eqNullSafe(name)).alias("kept"),
    )
