"""Embedding operators against brute force."""

import numpy as np

from offerlake.llm import near_vectors, neighbours

ODD = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0] * 3)]


def _rows(seed=1):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(60, 8))
    near = base[rng.integers(0, 20, 120)] + rng.normal(scale=0.12, size=(120, 8))
    return np.concatenate([base, near, base[:5]]).astype(np.float32)


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


def test_links_and_groups_equal_brute_force(spark):
    vectors = _rows()
    found = near_vectors.near_duplicates(_table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + ODD), "vec_id", "embedding")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    for _ in group:
        group = np.where(linked, group, len(group)).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(vectors))} | {i: (0, i) for i, _ in ODD}
    assert {r["key"]: (r["n_links"], r["component"]) for r in found.collect()} == want
    assert near_vectors.near_duplicates(_table(spark, []), "vec_id", "embedding").collect() == []


def test_nearest_neighbours_are_found_in_order(spark):
    vectors = _rows(2)
    table = _table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + ODD)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), "vec_id", "embedding", k=5).collect()
    exact = np.linalg.norm(vectors[:, None].astype(float) - vectors[None], axis=2)
    for query in range(0, len(vectors), 10):
        order = [i for i in np.lexsort((np.arange(len(vectors)), exact[query])) if i != query][:5]
        rows = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[:2] for r in rows] == list(enumerate(order, 1))
        assert np.allclose([r[2] for r in rows], exact[query][order], atol=1e-12)
    assert {r["query_id"] for r in found} == set(range(0, len(vectors), 10))
    assert neighbours.nearest_neighbours(table.where("false"), table, "vec_id", "embedding").collect() == []


def test_every_list_within_the_ratio_is_searched():
    vectors = np.random.default_rng(4).normal(size=(5000, 48))
    centroids = neighbours.Centroids(vectors, 600)
    rows, lists = centroids.lists(vectors[:20], neighbours.SEARCH, neighbours.LEAST_LISTS, None)
    far = np.linalg.norm(vectors[:20, None] - centroids.centres, axis=2)
    within = far <= neighbours.SEARCH * far.min(axis=1, keepdims=True)
    assert within.sum(axis=1).max() > 256
    assert all(set(np.flatnonzero(within[i])) <= set(lists[rows == i]) for i in range(20))


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    table = _table(spark, rows + [rows[1]] * 9)
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0"), "vec_id", "embedding", k=4).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_blocks_are_sent_by_strips_and_not_by_pairs(spark):
    pairs = {(p, q) for p in range(40) for q in range(p, 40) if (p * q) % 7}
    sent = near_vectors._by_strips(spark.createDataFrame(sorted(pairs), "p bigint, q bigint"), 10).collect()
    assert {(r["block"], q) for r in sent for q in r["others"]} == pairs
    assert sum(len(r["others"]) for r in sent) == len(pairs) and len(sent) <= 40 * 4
    assert all({r["block"] // 10, *(q // 10 for q in r["others"])} <= {r["one"], r["two"]} for r in sent)
