"""Approximate nearest neighbours over balanced posting lists.

Centroids come from halving a sample at its median along its widest direction until the parts are small,
so lists start out even. A vector near the border of several lists is kept in each of them, found by
walking a neighbour graph over the centroids. Queries search every list whose centroid is not much
farther than the nearest one. Distances to the members are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.vectors import matrix, sample_rows, usable

LIST_SIZE = 500
MOST_LISTS = 8192
#: Vectors that the centroids are fitted on, about.
SAMPLE_VECTORS = 50_000
#: A vector joins further lists whose centroid is at most this much farther than its nearest, ...
BORDER, COPIES = 1.05, 4
#: ... and a query searches all lists up to this ratio, however many there are.
SEARCH, LEAST_LISTS = 1.25, 8
#: Members of a list that one task holds; larger lists are dealt out by id.
PART = 8192
_DEGREE = 32


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


class Centroids:
    """Centres of the posting lists and the graph that links each to its nearest others."""

    def __init__(self, sample: np.ndarray, lists: int):
        parts = [sample]
        while len(parts) < lists and len(parts[0]) > 1:
            parts.sort(key=len)
            part = parts.pop()
            centred = part - part.mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = np.argsort(along, kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
            parts.sort(key=len, reverse=True)
        self.centres = np.array([p.mean(axis=0) for p in parts])
        n = len(self.centres)
        near = [np.argsort(_distances(self.centres[i : i + 512], self.centres), axis=1) for i in range(0, n, 512)]
        self.graph = np.concatenate(near)[:, 1 : _DEGREE + 1]
        self._entries = np.unique(np.linspace(0, n - 1, min(n, 16)).astype(int))

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``beam`` nearest centres found for each vector, nearest first."""
        n, lists = len(vectors), len(self.centres)
        beam = min(beam, lists)
        known = np.full((n, lists), np.inf)
        walked = np.zeros((n, lists), bool)
        known[:, self._entries] = _distances(vectors, self.centres[self._entries])
        every = np.arange(n)[:, None]
        while True:
            best = np.argpartition(known, beam - 1, axis=1)[:, :beam]
            new = ~walked[every, best] & np.isfinite(known[every, best])
            rows, at = np.nonzero(new)
            if not len(rows) or not self.graph.shape[1]:
                break
            walked[rows, best[rows, at]] = True
            step = np.zeros((n, lists), bool)
            step[rows[:, None], self.graph[best[rows, at]]] = True
            rows, centre = np.nonzero(step & np.isinf(known))
            for i in range(0, len(rows), 1 << 16):
                r, c = rows[i : i + (1 << 16)], centre[i : i + (1 << 16)]
                known[r, c] = np.linalg.norm(vectors[r] - self.centres[c], axis=1)
        best = np.take_along_axis(best, np.argsort(known[every, best], axis=1, kind="stable"), axis=1)
        return best, known[every, best]

    def lists(self, vectors: np.ndarray, ratio: float, least: int, beam: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) of the lists within ``ratio`` of the nearest centre's distance, among the
        ``beam`` nearest found in the graph, or among all."""
        if beam is None:
            distances = _distances(vectors, self.centres)
            ids = np.argsort(distances, axis=1, kind="stable")
            distances = np.take_along_axis(distances, ids, axis=1)
        else:
            ids, distances = self.nearest(vectors, beam)
        chosen = distances <= ratio * distances[:, :1]
        chosen[:, :least] = np.isfinite(distances[:, :least])
        rows, at = np.nonzero(chosen)
        return rows, ids[rows, at]


def _assigned(rows: DataFrame, centroids: Broadcast[Centroids], ratio: float, least: int, beam: int | None) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                some = batch.iloc[i : i + 512]
                row, at = centroids.value.lists(matrix(some["vector"]), ratio, least, beam)
                yield some.iloc[row].assign(list=at)

    return rows.mapInPandas(assign, f"{rows.schema.simpleString()[7:-1].replace(':', ' ', 2)}, list int")


def _searcher(k: int):
    """Top-k search over rows sorted by list and part, members before queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids, members = None, [], []
        for batch in batches:
            for key, rows in batch.groupby(["list", "part"], sort=False):
                if key != held:
                    held, ids, members = key, [], []
                mine = rows[~rows["query"]]
                if len(mine):
                    ids.append(mine["id"].to_numpy())
                    members.append(matrix(mine["vector"]))
                asked = rows[rows["query"]]
                if not len(asked) or not members:
                    continue
                ids, members = np.concatenate(ids), np.concatenate(members)
                # Copies of a row share its lists and part; they must not take places among the k best.
                copy = pd.DataFrame({"id": ids, "vector": [v.tobytes() for v in members + 0.0]}).duplicated().to_numpy()
                ids, members = [ids[~copy]], [members[~copy]]
                for i in range(0, len(asked), 256):
                    some = asked.iloc[i : i + 256]
                    query, vectors = some["id"].to_numpy(), matrix(some["vector"])
                    rough = _distances(vectors, members[0])
                    rough[query[:, None] == ids[0]] = np.inf
                    # Everything as near as the k-th member, up to rounding, is measured exactly.
                    bound = np.partition(rough, min(k, rough.shape[1]) - 1, axis=1)[:, min(k, rough.shape[1]) - 1]
                    row, at = np.nonzero((rough <= bound[:, None] + 1e-5) & np.isfinite(rough))
                    score = np.sqrt(((vectors[row] - members[0][at]) ** 2).sum(axis=1))
                    found = pd.DataFrame({"query_id": query[row], "vec_id": ids[0][at], "score": score})
                    found = found.sort_values(["query_id", "score", "vec_id"])
                    yield found.groupby("query_id").head(k)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query.

    ``score`` is the Euclidean distance in double precision; equal ones are ranked by the smaller id. A
    row with the query's own id is no candidate. Vectors that cannot be compared take no part on either
    side.
    """
    members, asked = usable(vectors, key, vector), usable(queries, key, vector)
    sample = sample_rows(members, SAMPLE_VECTORS)
    schema = "query_id bigint, vec_id bigint, score double"
    if not len(sample):
        return members.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = int(np.clip(members.count() // LIST_SIZE, 1, MOST_LISTS))
    centroids = members.sparkSession.sparkContext.broadcast(Centroids(sample, lists))
    posted = _assigned(members, centroids, BORDER, 1, COPIES)
    routed = _assigned(asked, centroids, SEARCH, LEAST_LISTS, None)
    sizes = posted.groupBy("list").agg(F.ceil(F.count("id") / PART).cast("int").alias("parts"))
    posted = posted.join(F.broadcast(sizes), "list").select(
        "list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(False).alias("query"), "id", "vector"
    )
    routed = routed.join(F.broadcast(sizes), "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("query"), "id", "vector"
    )
    together = posted.union(routed).repartition("list", "part").sortWithinPartitions("list", "part", "query")
    found = together.mapInPandas(_searcher(k), schema).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
