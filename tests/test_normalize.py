"""Normalization of both feeds from landed files built here, dirty cases included."""

import datetime as dt

from offerlake.operators.normalize import NORMALIZED_COLUMNS, normalize_files
from offerlake.sources import raw as R
from tests.rows import ADZ_OK, FT_OK, raw_df, raw_row


def _rows(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_adzuna_mapping_recode_and_location(spark):
    numbered = dict(ADZ_OK, id=123, contract_type="Permanent", location={"display_name": "", "area": None})
    contract = dict(ADZ_OK, id="a3", contract_type="contract", location=None, company={})
    odd_coords = dict(ADZ_OK, longitude="n/a")
    raw = raw_df(spark, [raw_row("adzuna", "2026-03-03", [odd_coords, numbered, contract, 5, "text"])])
    out = _rows(normalize_files(raw))
    assert set(out) == {"a1", "123", "a3"}
    a1 = out["a1"]
    assert a1["contract_type"] == "CDI"
    assert a1["location"] == "Paris - France > Île-de-France"
    assert a1["latitude"] == 48.85 and a1["longitude"] is None
    assert a1["company"] == "Acme" and a1["url"] == "https://example.org/a1"
    assert a1["description"] == ADZ_OK["description"]
    assert a1["title"] == "Data engineer" and a1["date_creation"] == "2026-03-03T10:00:00Z"
    assert a1["snapshot_date"] == dt.date(2026, 3, 3) and a1["source"] == "adzuna"
    assert out["123"]["contract_type"] == "Permanent"
    assert out["123"]["location"] is None
    assert out["a3"]["contract_type"] == "CDD" and out["a3"]["company"] is None


def test_adzuna_pages_are_flattened_one_level(spark):
    pages = [[ADZ_OK, dict(ADZ_OK, id="a2")], [dict(ADZ_OK, id="a3")]]
    raw = raw_df(spark, [raw_row("adzuna", "2026-03-04", pages)])
    assert sorted(_rows(normalize_files(raw))) == ["a1", "a2", "a3"]


def test_ft_envelope_and_dirty_files(spark):
    env = {"resultats": [FT_OK, FT_OK, dict(FT_OK, id="F2", lieuTravail={"libelle": None})], "filtresPossibles": []}
    rows = [
        raw_row("france_travail", "2026-03-02", env),
        raw_row("france_travail", "2026-03-03", {"filtresPossibles": []}),
        raw_row("adzuna", "2026-03-02", '[{"id": "x", "title": "cut'),
    ]
    raw = raw_df(spark, rows)
    out = normalize_files(raw).select(*NORMALIZED_COLUMNS).collect()
    assert [r["id"] for r in out].count("F1") == 2
    f1 = next(r for r in out if r["id"] == "F1")
    assert f1["title"] == "Analyste" and f1["location"] == "75 - Paris"
    assert f1["company"] == "Beta" and f1["url"] == "https://example.org/F1"
    assert f1["contract_type"] == "CDD" and f1["source"] == "france_travail"
    f2 = next(r for r in out if r["id"] == "F2")
    assert f2["location"] is None
    bad = {r["path"] for r in R.corrupt_files(raw).collect()}
    assert any(p.endswith("adzuna_results_2026-03-02.json") for p in bad)
