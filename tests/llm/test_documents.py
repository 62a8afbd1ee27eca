"""Document operators against brute force on small made-up texts."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from offerlake.llm import language, mixing, near_text, quality, repeats, sharding
from offerlake.llm.components import components

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "é", "in", "ou", "ter")]


def _text(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, source string")


def test_repeated_passages_equal_brute_force(spark):
    shared = _text(1, 20)
    texts = {
        5: f"{_text(2)} {shared} {_text(3)}", 3: f"{_text(4, 5)} {shared}", 9: shared * 3, 7: None, 8: "", 2: "short",
        11: _text(2), 12: _text(2), 4: "é" * 60, 6: "é" * 40, None: _text(3),
    }
    rows = [(k, t, "x", "s") for k, t in texts.items()] + [(5, texts[5], "x", "s")]
    out = repeats.remove_repeats(_documents(spark, rows), "doc_id", "text").collect()
    assert len(out) == len(rows) and out[0]["source"] == "s"
    raw = {k: (t or "").encode() for k, t in texts.items()}
    order = {k: 1 << 62 if k is None else k for k in raw}
    for r in out:
        text = raw[r["doc_id"]]
        earlier = [raw[k] for k in raw if order[k] < order[r["doc_id"]]]
        gone = set()
        for i in range(len(text) - 49):
            if any(text[i : i + 50] in e for e in earlier):
                gone.update(range(i, i + 50))
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s["end"] - s["start"] for s in r["removed"]) == len(gone)
    assert repeats.remove_repeats(_documents(spark, []), "doc_id", "text").collect() == []


def test_passage_of_very_many_documents(spark):
    shared = _text(1, 20)
    few = WORDS[:24]
    texts = [" ".join([*random.Random(i).choices(few, k=5), shared, *random.Random(-i).choices(few, k=5)]).encode() for i in range(18_000)]
    rows = [(i, t.decode(), None, None) for i, t in enumerate(texts)]
    out = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(_documents(spark, rows), "doc_id", "text").collect()}
    seen, want = {}, {}
    for key, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if seen.setdefault(text[i : i + 50], key) < key:
                gone[i : i + 50] = b"\1" * 50
        want[key] = bytes(b for b, g in zip(text, gone, strict=True) if not g)
    assert out == want and len({len(t) for t in want.values()}) > 10


def test_fragments_of_a_crowded_anchor_do_not_meet_in_one_task():
    def block(number, anchors, often):
        return {
            "bucket": 0, "block": number, "anchors": np.array(anchors, np.uint64).tobytes(),
            "often": np.array([[i for i, _ in often], [n for _, n in often]], "<i4").tobytes(),
        }

    blocks = [block(0, [5, 7, 9], [(1, repeats.CROWD), (2, 10)]), block(1, [7, 9], []), block(2, [3, 5], [(0, 2 * repeats.CROWD)])]
    found = repeats._match_anchors(pa.Table.from_pylist(blocks)).to_pylist()
    told = [(np.frombuffer(r["shared"], np.uint64).tolist(), np.frombuffer(r["crowded"], np.uint64).tolist()) for r in found]
    assert told == [([5, 7, 9], [7]), ([7, 9], [7]), ([5], [])]


def test_near_duplicates_equal_brute_force(spark):
    rows = []
    for base in range(12):
        words = _text(base, 80).split()
        for copy in range(6):
            new = list(words)
            for _ in range(copy * 2):
                new[random.Random(base * 9 + copy).randrange(80)] = f"w{base}{copy}"
            rows.append((len(rows), " ".join(new), None, None))
    rows += [(500, None, None, None), (501, "", None, None), (502, " \n", None, None), (503, "One", None, None), (504, "one", None, None)]
    rows.append(rows[0])
    found = near_text.near_duplicates(_documents(spark, rows), "doc_id", "text", words=2).collect()
    assert len(found) == len(rows)

    def shingles(text):
        words = (text or "").lower().split()
        return set(zip(words, words[1:])) or set(map(tuple, [words] if words else []))

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    assert {r["key"]: (r["component"], r["n_shingles"]) for r in found} == {k: (group[k], len(sets[k])) for k in sets}
    assert all(r["kept"] == (r["key"] == r["component"]) for r in found)
    assert near_text.near_duplicates(_documents(spark, []), "doc_id", "text").collect() == []


def test_near_duplicates_in_a_large_family_equal_brute_force(spark):
    """Thousands of made-up advertisements from the same phrases, of which few are near duplicates."""
    rng = random.Random(8)
    phrases = [[_text(100 * slot + i, 6) for i in range(4)] for slot in range(40)]
    filled = [[rng.choices(range(4), [18, 1, 1, 1])[0] for _ in phrases] for _ in range(3000)]
    texts = [" ".join(p[i] for p, i in zip(phrases, f, strict=True)) for f in filled]
    found = near_text.near_duplicates(_documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), "doc_id", "text")
    found = {r["key"]: r["component"] for r in found.collect()}

    names, sets = {}, np.zeros((len(texts), 20_000), np.float32)
    for i, text in enumerate(texts):
        words = text.split()
        sets[i, [names.setdefault(s, len(names)) for s in zip(*(words[n:] for n in range(5)))]] = 1
    common, sizes = sets @ sets.T, sets.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    group, before = np.arange(len(texts)), None
    while before is None or (group != before).any():
        before, group = group, np.array([group[row].min() for row in linked])
    assert 300 < len(set(group.tolist())) < 2900
    assert found == dict(enumerate(group.tolist()))


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (160, 101)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 161)}}


def test_languages_are_told_apart(spark):
    letters = {"one": "abcde ", "two": "fghij ", "six": "abfgé "}
    rng = random.Random(3)
    texts = [(i, lang, "".join(rng.choices(letters[lang], k=200))) for i in range(60) for lang in letters]
    rows = spark.createDataFrame(texts + [(-1, None, "abc"), (-2, "one", None)], "id int, lang string, text string")
    trees = spark.sparkContext.broadcast(language.learn(rows, "text", "lang", "id"))
    fresh = [(k, "".join(rng.choices(v, k=80))) for k, v in letters.items()] + [("und", "12 !?"), ("und", ""), ("und", None)]
    out = spark.createDataFrame(fresh, "lang string, text string").select("lang", language.identify(F.col("text"), trees).alias("f"))
    assert all(r["lang"] == r["f"]["language"] and 0 <= r["f"]["probability"] <= 1 for r in out.collect())


def test_quality_is_learnt(spark):
    rows = [(i, _text(i) if i % 2 else " ".join(w + "###" for w in _text(i).split()), i % 2) for i in range(300)]
    rows = spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "id int, text string, label int")
    machine = spark.sparkContext.broadcast(quality.learn(rows, "text", rows.where("id % 5 <> 0"), "label", "id"))
    held = rows.where("id % 5 = 0 and label is not null").select("id", "label", quality.score(F.col("text"), machine).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == bool(r["label"]) for r in held if r["id"] < 900) >= 58
    assert all(0 <= r["s"] <= 1 for r in held)


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 3, F.col("id")).alias("k"), F.lit(0).alias("shard"))
    out = [sharding.into_shards(r, ["k"], 8, seed=5).collect() for r in (rows, rows.repartition(5))]
    assert {(r["k"], r["shard"], r["slot"]) for r in out[0] if r["k"]} == {(r["k"], r["shard"], r["slot"]) for r in out[1] if r["k"]}
    for shard in range(8):
        slots = sorted(r["slot"] for r in out[0] if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    order = sharding.Permutation(1003, 5)
    assert order.number(order.place(range(1003))).tolist() == list(range(1003))
    assert sharding.into_shards(rows.where("false"), ["k"], 8).collect() == []


def test_mixture_follows_its_weights(spark):
    sizes = {"big": 800, "mid": 100, "small": 50, None: 50}
    rows = [(f"{s}{i}", s, 10, "old") for s, n in sizes.items() for i in range(n)] + [("e", "empty", 0, "old")]
    rows = spark.createDataFrame(rows, "id string, source string, n int, epoch string")
    out = mixing.mix(rows, "source", "id", F.col("n"), max_repeats=2.0)
    taken = {r["source"]: (r["rows"], r["ids"], r["w"]) for r in out.groupBy("source").agg(
        F.count("id").alias("rows"), F.count_distinct("id").alias("ids"), F.max("source_weight").alias("w")).collect()}
    # Nothing is lost, the smallest sources come twice, and rows follow the weights.
    assert {s: t[1] for s, t in taken.items()} == {**sizes, "empty": 1}
    assert taken["big"][0] == 800 and taken["small"][0] in (99, 100) and 100 < taken["mid"][0] < 200
    total = sum(t[0] for t in taken.values()) - 1
    assert all(abs(t[0] / total - t[2]) < 0.01 for s, t in taken.items() if s != "empty")
    half = out.where("position < 0.5").groupBy("source").count().collect()
    assert all(abs(r["count"] / taken[r["source"]][0] - 0.5) < 0.2 for r in half if r["source"] != "empty")
    assert mixing.mix(rows.where("false"), "source", "id", F.col("n")).collect() == []
    flat = mixing.mix(rows, "source", "id", F.col("n"), entropy=1.9).where("n > 0").select("source", "source_weight").distinct()
    weights = [r["source_weight"] for r in flat.collect()]
    assert abs(-sum(w * math.log2(w) for w in weights) - 1.9) < 0.01
