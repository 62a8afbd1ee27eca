"""Writers: the normalized CSV reads back exactly, and dated JSON Lines replace only the days rerun."""

import json
import os
import tempfile
from offerlake.plans.feeds import write_raw_snapshots
from tests.rows import ADZ_OK, raw_df, raw_row


def _lines(folder):
    out = []
    for d, _, fs in os.walk(folder):
        for f in fs:
            if not f.startswith((".", "_")):
                with open(os.path.join(d, f), encoding="utf-8") as fh:
                    out += [json.loads(x) for x in fh if x.strip()]
    return out


def test_raw_snapshots_rerun_replaces_only_its_days(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    day1 = raw_row("adzuna", "2026-03-02", [ADZ_OK, dict(ADZ_OK, id="a2")])
    day2 = raw_row("adzuna", "2026-03-03", [dict(ADZ_OK, id="a3")])
    write_raw_snapshots(raw_df(spark, [day1, day2]), out)
    assert [r["id"] for r in _lines(f"{out}/source=adzuna/snapshot_date=2026-03-02")] == ["a1", "a2"]
    again = raw_row("adzuna", "2026-03-02", [])
    counts = write_raw_snapshots(raw_df(spark, [again]), out).collect()
    assert [(r["n_files"], r["n_records"]) for r in counts] == [(1, 0)]
    assert _lines(f"{out}/source=adzuna/snapshot_date=2026-03-02") == []
    assert [r["id"] for r in _lines(f"{out}/source=adzuna/snapshot_date=2026-03-03")] == ["a3"]
    day3 = f"{out}/source=adzuna/snapshot_date=2026-03-03"
    text = "".join(
        open(os.path.join(d, f), encoding="utf-8").read() for d, _, fs in os.walk(day3) for f in fs if not f.startswith((".", "_"))
    )
    assert "données" in text and "\\u00e9" not in text


def test_round_trip_of_the_landed_tables(spark, sf001):
    from offerlake.plans import feeds

    back = feeds.normalized_csv_round_trip(spark, sf001)
    want = feeds.daily_offers(spark, sf001)
    want = [tuple(None if v == "" else v for v in row) for row in want.collect()]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)
