"""Current offers: any split of the versions merges to the same table; global ranks match a sort."""

import datetime as dt
import random

from pyspark.sql import functions as F

from offerlake.operators.current import current_summary, finish_summary, merge_summaries, version_partials
from offerlake.operators.search import global_rank

DDL = "id string, snapshot_date date, dateActualisation string, description string"


def _versions(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        oid = f"o{rnd.randint(0, 80)}"
        day = dt.date(2026, 3, 2) + dt.timedelta(days=rnd.randint(0, 6))
        act = rnd.choice([None, "2026-03-02T10:00:00Z", "2026-03-05T10:00:00.000Z"])
        desc = rnd.choice([None, "a", "b"])
        rows.append((oid, day, act, desc))
    return rows + rows[:20]  # exact copies


def _brute_current(rows):
    out = {}
    for oid in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == oid]
        best = max(mine, key=lambda r: (r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        out[oid] = (oid, min(r[1] for r in mine), best[1], best[2], len(mine))
    return out


def test_summary_matches_brute_force_and_any_split(spark):
    rows = _versions()
    df = spark.createDataFrame(rows, DDL)
    want = _brute_current(rows)
    got = {r["id"]: tuple(r) for r in current_summary(df).collect()}
    assert got == want
    parts = [df.where(F.col("snapshot_date") <= dt.date(2026, 3, 4)), df.where(F.col("snapshot_date") > dt.date(2026, 3, 4))]
    split = merge_summaries(version_partials(parts[1]), version_partials(parts[0]))
    assert {r["id"]: tuple(r) for r in finish_summary(split).collect()} == want


def test_global_rank_is_a_total_order(spark):
    rnd = random.Random(5)
    rows = [(f"id{i:04d}", rnd.choice([None, rnd.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, score double").repartition(7)
    ranked = global_rank(df, [F.col("score").desc_nulls_last(), F.col("id").asc()], partitions=5)
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == want
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 501))


def test_value_statistics_with_a_hot_and_a_null_group(spark):
    import statistics

    from offerlake.operators.search import value_statistics

    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 90))) for _ in range(301)]
    rows += [("even", 1.0), ("even", 4.0), (None, 7.0), (None, 2.0), (None, 9.0), ("one", 5.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r["g"]: tuple(r)[1:] for r in value_statistics(df, "g", "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        v = [v for k, v in rows if k == g and v is not None]
        want[g] = (len(v), min(v), max(v), statistics.fmean(v), statistics.median(v))
    assert got == want


def test_membership_filter_inline_and_join_paths(spark, monkeypatch):
    from offerlake.operators import joins

    df = spark.createDataFrame([(1, ["a", None]), (2, ["z"]), (3, None), (4, []), (4, [])], "k int, e array<string>")
    values = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    for limit in (10_000, 1):
        monkeypatch.setattr(joins, "INLINE_MAX_VALUES", limit)
        keep = sorted(r["k"] for r in joins.filter_by_membership(df, F.col("e"), values, "v").collect())
        drop = sorted(r["k"] for r in joins.filter_by_membership(df, F.col("e"), values, "v", keep_members=False).collect())
        assert keep == [1] and drop == [2, 3, 4, 4]
