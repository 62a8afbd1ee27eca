"""Contract checks on records built here: errors, rejects and the typed clean projection."""

from offerlake.operators.contracts import ADZUNA_OFFER, FT_LIGHT_OFFER
from offerlake.operators.validate import rejects
from offerlake.plans.validation import clean_records
from offerlake.sources import raw as R
from tests.rows import ADZ_OK, FT_OK, raw_df, raw_row


def _errors(spark, source, records, contract):
    raw = raw_df(spark, [raw_row(source, "2026-03-05", records)])
    got = rejects(R.records(raw, source), contract).collect()
    return {(r["pos"], r["field"], r["error"]) for r in got}, {r["pos"]: r["offer_id"] for r in got}


def test_adzuna_rejects(spark):
    no_title = {k: v for k, v in ADZ_OK.items() if k != "title"}
    null_desc = dict(ADZ_OK, description=None)
    numeric_id = dict(ADZ_OK, id=77)
    bad_salary = dict(ADZ_OK, salary_min="n/a")
    bad_flag = dict(ADZ_OK, salary_is_predicted=2)
    empty_company = dict(ADZ_OK, company={})
    records = [ADZ_OK, no_title, null_desc, numeric_id, bad_salary, bad_flag, empty_company, 3]
    errs, ids = _errors(spark, "adzuna", records, ADZUNA_OFFER)
    assert not any(p == 0 for p, _, _ in errs)
    assert (1, "title", "missing") in errs
    assert (2, "description", "null") in errs
    assert (3, "id", "type") in errs and ids[3] is None
    assert (4, "salary_min", "type") in errs
    assert (5, "salary_is_predicted", "type") in errs
    assert (6, "company.display_name", "missing") in errs
    assert (7, "$", "type") in errs
    assert ids[1] == "a1"


def test_adzuna_clean_projection_coerces(spark):
    flags = [dict(ADZ_OK, id=f"s{i}", salary_is_predicted=v) for i, v in enumerate(["on", "0", True, 1, "No"])]
    raw = raw_df(spark, [raw_row("adzuna", "2026-03-05", [ADZ_OK] + flags)])
    clean = {r["id"]: r for r in clean_records(R.records(raw, "adzuna"), ADZUNA_OFFER).collect()}
    a1 = clean["a1"]
    assert a1["salary_min"] == 41000.0 and a1["salary_is_predicted"] is True
    assert a1["location"]["area"] == ["France", "Île-de-France"]
    assert a1["contract_type"] == "permanent"
    assert "unknown_key" not in a1.asDict()
    assert [clean[f"s{i}"]["salary_is_predicted"] for i in range(5)] == [True, False, True, True, False]


def test_ft_light_rejects(spark):
    no_title = {k: v for k, v in FT_OK.items() if k != "intitule"}
    null_id = dict(FT_OK, id=None)
    env = {"resultats": [FT_OK, no_title, null_id]}
    errs, _ = _errors(spark, "france_travail", env, FT_LIGHT_OFFER)
    assert not any(p == 0 for p, _, _ in errs)
    assert (1, "intitule", "missing") in errs
    assert (2, "id", "null") in errs


def test_clean_export_writes_bom_csv_and_counts(spark):
    import csv
    import io
    import json
    import os
    import tempfile

    from offerlake.plans.validation import export_clean

    bad = dict(ADZ_OK, id="bad", title=None)
    raw = raw_df(spark, [raw_row("adzuna", "2026-03-05", [ADZ_OK, bad])])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/clean"
    counts = [(r["n_read"], r["n_valid"]) for r in export_clean(raw, "adzuna", out).collect()]
    assert counts == [(2, 1)]
    folder = f"{out}/snapshot_date=2026-03-05"
    text = "".join(
        open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv")
    )
    assert text.startswith("﻿id,")
    rows = list(csv.DictReader(io.StringIO(text.lstrip("﻿"))))
    assert [r["id"] for r in rows] == ["a1"]
    assert json.loads(rows[0]["location"])["area"] == ["France", "Île-de-France"]
    assert rows[0]["description"] == ADZ_OK["description"]


def test_a_url_needs_a_host(spark):
    from pyspark.sql import functions as F

    from offerlake.functions.labels import url_ok

    urls = {
        "https://example.org": True,
        "http://user@example.org:80/x?y": True,
        "https://:80/x": False,
        "https://user@:80/x": False,
        "https:///x": False,
        "ftp://example.org": False,
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_ok(F.col("url")).alias("ok"))
    assert {r["url"]: r["ok"] for r in rows.collect()} == urls


def test_only_the_full_contract_takes_a_boolean_for_a_number(spark):
    from pyspark.sql import functions as F

    from offerlake.operators.validate import check_value, typed_value

    rec = spark.range(1).select(F.parse_json(F.lit("true")).alias("v"))
    for kind, errors, value in (("double", 1, None), ("lax_double", 0, 1.0)):
        checked = F.size(check_value(F.col("v"), F.lit("latitude"), kind, "optional", True))
        row = rec.select(checked.alias("n"), typed_value(F.col("v"), kind, True).alias("value")).first()
        assert (row["n"], row["value"]) == (errors, value)
