"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each other. The vectors are
turned so that their widest directions come first, and sorted by the cells of an epsilon grid over these.
Stretches of that order become blocks with a bounding box. Joining starts with the whole sequence against
itself and goes down to its parts, skipping every pair of intervals whose boxes are over epsilon apart.
Only the surviving pairs of blocks are compared vector by vector. Neighbouring blocks form strips, and the pairs
between two strips are compared in one task, so a block is sent once for each strip and not once for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.components import components
from offerlake.llm.tables import written
from offerlake.llm.vectors import matrix, sample_rows, usable
from offerlake.operators.search import global_rank

BLOCK = 2048
FANOUT = 8
GRID_DIMENSIONS = 6
#: Vectors that the directions are fitted on, about. Any sample gives the same links.
SAMPLE_VECTORS = 20_000
#: Bytes of vectors in a strip of blocks, about; and strips that a table has at least, if it has as many blocks.
STRIP_BYTES, STRIPS = 16 << 20, 12
_PART = 512


def _gridded(rows: DataFrame, directions: Broadcast[np.ndarray], epsilon: float, kind: str) -> DataFrame:
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = matrix(batch["vector"])
            turned = _units(whole) @ directions.value
            cells = np.floor(turned[:, :GRID_DIMENSIONS] / epsilon).astype(int)
            yield batch[["node", "copies"]].assign(
                cell=list(cells), place=list(turned[:, :GRID_DIMENSIONS]), whole=[v.tobytes() for v in whole.astype(kind)]
            )

    return rows.select("node", "copies", "vector").mapInPandas(
        turn, "node bigint, copies bigint, cell array<int>, place array<double>, whole binary"
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _surviving(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (p, q) of blocks, p <= q, whose boxes lie within epsilon of each other."""
    top = boxes.agg(F.max("block")).first()[0]
    height = 0
    while top is not None and FANOUT**height <= top:
        height += 1
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "p bigint, q bigint")
    for level in range(height - 1, -1, -1):
        span = FANOUT**level
        corner = [
            f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(GRID_DIMENSIONS)
        ]
        parts = boxes.groupBy(F.floor(F.col("block") / span).cast("bigint").alias("part")).agg(*corner)
        parts = parts.withColumn("above", F.floor(F.col("part") / FANOUT).cast("bigint"))
        left, right = (parts.select(*[F.col(c).alias(f"{side}_{c}") for c in parts.columns]) for side in "pq")
        gaps = [
            F.greatest(F.col(f"p_low{i}") - F.col(f"q_high{i}"), F.col(f"q_low{i}") - F.col(f"p_high{i}"), F.lit(0.0))
            for i in range(GRID_DIMENSIONS)
        ]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= epsilon**2 + 1e-9
        pairs = (
            pairs.join(left, F.col("p") == F.col("p_above"))
            .join(right, F.col("q") == F.col("q_above"))
            .where((F.col("p_part") <= F.col("q_part")) & near)
            .select(F.col("p_part").alias("p"), F.col("q_part").alias("q"))
        )
    return pairs


def _least_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the least label along the links of two sides until nothing changes."""
    none = np.iinfo(np.int64).max
    while True:
        new_columns = columns.copy()
        new_rows = rows.copy()
        for i in range(0, len(rows), _PART):
            part = linked[i : i + _PART]
            np.minimum(new_columns, np.where(part, rows[i : i + _PART, None], none).min(axis=0), out=new_columns)
            np.minimum(new_rows[i : i + _PART], np.where(part, new_columns, none).min(axis=1), out=new_rows[i : i + _PART])
        if (new_columns == columns).all() and (new_rows == rows).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _by_strips(pairs: DataFrame, strip: int) -> DataFrame:
    """(one, two, block, others): each block once for every two strips it has pairs between, with its pairs there."""
    one, two = F.floor(F.col("p") / strip).alias("one"), F.floor(F.col("q") / strip).alias("two")
    roles = F.array(
        F.struct(F.col("p").alias("block"), F.array("q").alias("others")),
        F.struct(F.col("q").alias("block"), F.array().cast("array<bigint>").alias("others")),
    )
    met = pairs.select(one, two, F.inline(roles)).groupBy("one", "two", "block")
    return met.agg(F.flatten(F.collect_list("others")).alias("others"))


def _linked(cosine: float, one: tuple[np.ndarray, ...], two: tuple[np.ndarray, ...]) -> Iterator[pd.DataFrame]:
    """Every linked vector of two blocks with its number of links and one link to follow."""
    (ids, copies, a), (other, twins, b) = one, two
    same = one is two
    linked = np.concatenate([a[i : i + _PART] @ b.T >= cosine for i in range(0, len(a), _PART)])
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return
    linked = linked[np.ix_(rows, columns)]
    sides = [(ids[rows], linked @ twins[columns].astype(float))] + (
        [] if same else [(other[columns], copies[rows].astype(float) @ linked)]
    )
    labels = _least_labels(linked, ids[rows], other[columns])
    for (nodes, degree), label in zip(sides, labels, strict=False):
        yield pd.DataFrame({"node": nodes, "links": degree.astype("int64"), "root": label})


def _compare(cosine: float, kind: str):
    """Compare the pairs of blocks between two strips; ``others`` names the blocks to compare each block with."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        blocks = {
            row.block: (
                np.frombuffer(row.ids, "<i8"),
                np.frombuffer(row.copies, "<i8"),
                _units(np.frombuffer(row.vectors, kind).reshape(len(row.ids) // 8, -1).astype(float)),
            )
            for row in group.itertuples(index=False)
        }
        found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("node", "links", "root")})]
        for block, others in zip(group["block"], group["others"], strict=True):
            new = [part for other in others for part in _linked(cosine, blocks[block], blocks[other])]
            if new:
                found.append(pd.concat(new).groupby(["node", "root"], as_index=False)["links"].sum())
        return pd.concat(found)[["node", "links", "root"]]

    return compare


def near_duplicates(vectors: DataFrame, key: str, vector: str, cosine: float = 0.95) -> DataFrame:
    """One row for each row of ``vectors``: key, n_links and component.

    Vectors are linked if their cosine, in double precision, is at least ``cosine``; ``n_links`` counts the
    other rows linked directly and ``component`` is the smallest key reachable. Vectors that cannot be
    compared are linked with nothing.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine))
    spark = vectors.sparkSession
    rows = usable(vectors, key, vector)
    # Equal vectors are one node.
    nodes = rows.groupBy("vector").agg(F.min("id").alias("first"), F.count("id").alias("copies"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    sample = sample_rows(nodes.select(F.col("node").alias("id"), "vector"), SAMPLE_VECTORS)
    if not len(sample):
        return vectors.select(F.col(key).alias("key"), F.lit(0).cast("bigint").alias("n_links"), F.col(key).alias("component"))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    directions = spark.sparkContext.broadcast(np.linalg.eigh(np.cov(sample.T, bias=True))[1][:, ::-1].copy())

    # Vectors travel as they came; numbers of single precision need half the room.
    kind = "<f4" if isinstance(nodes.schema["vector"].dataType.elementType, T.FloatType) else "<f8"
    ordered = global_rank(_gridded(nodes, directions, epsilon, kind), [F.col("cell"), F.col("node")], "_rank")
    ordered = ordered.withColumn("block", F.floor((F.col("_rank") - 1) / BLOCK).cast("bigint"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        place = matrix(group["place"])
        return pd.DataFrame(
            {
                "block": [group["block"].iloc[0]], "low": [place.min(axis=0)], "high": [place.max(axis=0)],
                "ids": [group["node"].to_numpy("<i8").tobytes()], "copies": [group["copies"].to_numpy("<i8").tobytes()],
                "vectors": [b"".join(group["whole"])],
            }
        )

    blocks = written(
        ordered.select("block", "node", "copies", "place", "whole").groupBy("block").applyInPandas(
            pack, "block bigint, low array<double>, high array<double>, ids binary, copies binary, vectors binary"
        ),
        "vector-blocks",
    )
    pairs = _surviving(blocks.select("block", "low", "high"), epsilon)
    block_bytes = BLOCK * sample.shape[1] * np.dtype(kind).itemsize
    strip = max(1, min(STRIP_BYTES // block_bytes, -(-blocks.count() // STRIPS)))
    links = written(
        _by_strips(pairs, strip).join(blocks.select("block", "ids", "copies", "vectors"), "block").groupBy("one", "two").applyInPandas(
            _compare(cosine, kind), "node bigint, links bigint, root bigint"
        ),
        "vector-links",
    )
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    group = components(links.select("node", "root"))
    named = nodes.join(degree, "node", "left").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    of_vector = named.join(least, "component").select(
        F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least"
    )
    return vectors.select(F.col(key).alias("key"), F.col(vector).alias("_vector")).join(of_vector, "_vector", "left").select(
        "key", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("least", "key").alias("component")
    )
