"""Paging stop rules against a brute-force loop over random landed requests built here."""

import datetime as dt
import json
import random

from offerlake.operators.pages import offer_listing, request_summary

DDL = "request_id bigint, search_date date, page int, status int, fetched_at timestamp, body string"


def _random_requests(seed=7, n=60):
    rnd = random.Random(seed)
    rows = []
    for rid in range(n):
        day = dt.date(2026, 3, 2) + dt.timedelta(days=rid % 5)
        n_pages = rnd.randint(1, 7)
        pages = list(range(1, n_pages + 1))
        if rnd.random() < 0.15 and n_pages > 2:
            pages.remove(rnd.randint(2, n_pages))  # a gap ends the request
        count = rnd.choice([None, rnd.randint(0, 400)])
        for p in pages:
            status = 200 if rnd.random() > 0.12 else rnd.choice([429, 500, 401])
            k = rnd.choice([0, 3, 50, 50, 50])
            offers = [{"id": f"r{rid}p{p}o{i}"} if i % 7 else {"id": 1000 * rid + i} for i in range(k)]
            body = {"results": offers, "mean": 1.0}
            if count is not None:
                body["count"] = count
            text = json.dumps(body) if status == 200 else json.dumps({"error": "refused"})
            if status == 200 and rnd.random() < 0.05:
                text = text[: len(text) // 2]  # truncated body
            rows.append((rid, day, p, status, dt.datetime(2026, 3, 2, 8), text))
    return rows


def _brute(rows, max_pages=5):
    by_req = {}
    for r in rows:
        by_req.setdefault(r[0], {})[r[2]] = r
    kept, reasons = {}, {}
    for rid, pages in by_req.items():
        total, reason, out = 0, None, []
        for p in range(1, max_pages + 1):
            if p not in pages:
                reason = "exhausted"
                break
            _, day, _, status, _, body = pages[p]
            try:
                doc = json.loads(body) if status == 200 else None
            except ValueError:
                doc = None
            if doc is None:
                reason = "status"
                break
            res = doc.get("results") or []
            out += [(rid, day, p, i, None if not isinstance(o, dict) or o.get("id") is None else str(o["id"]))
                    for i, o in enumerate(res)]
            total += len(res)
            if total >= (doc.get("count") or 0):
                reason = "count"
                break
        else:
            reason = "max_pages"
        kept[rid] = out
        reasons[rid] = reason
    return kept, reasons


def test_kept_offers_and_stop_reasons(spark):
    rows = _random_requests()
    pages = spark.createDataFrame(rows, DDL)
    want_kept, want_reason = _brute(rows)
    got = sorted(tuple(r) for r in offer_listing(pages).select("request_id", "search_date", "page", "pos", "offer_id").collect())
    assert got == sorted(t for v in want_kept.values() for t in v)
    summary = {r["request_id"]: r for r in request_summary(pages).collect()}
    assert {k: v["stop_reason"] for k, v in summary.items()} == want_reason
    assert {k: v["offers_kept"] for k, v in summary.items()} == {k: len(v) for k, v in want_kept.items()}


def test_day_snapshots_are_replaced_on_rerun(spark):
    import os
    import tempfile

    from offerlake.plans.pages import write_adzuna_snapshots

    def page(rid, day, status, offers):
        return (rid, day, 1, status, dt.datetime(2026, 3, 2, 8), json.dumps({"results": offers, "count": len(offers)}))

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/snap"
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    first = spark.createDataFrame([page(1, d1, 200, [{"id": "a"}, {"id": "b"}]), page(2, d2, 200, [{"id": "c"}])], DDL)
    kept = {r["request_id"]: r["offers_kept"] for r in write_adzuna_snapshots(first, out).collect()}
    assert kept == {1: 2, 2: 1}

    def ids(day):
        folder = f"{out}/search_date={day}"
        rows = []
        for f in sorted(os.listdir(folder)):
            if not f.startswith((".", "_")):
                rows += [json.loads(x)["id"] for x in open(os.path.join(folder, f), encoding="utf-8") if x.strip()]
        return rows

    assert ids(d1) == ["a", "b"]
    rerun = spark.createDataFrame([page(3, d1, 500, [])], DDL)
    write_adzuna_snapshots(rerun, out)
    assert ids(d1) == [] and ids(d2) == ["c"]
