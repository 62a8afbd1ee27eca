"""Small landed-file rows built by the tests (all offers are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

RAW_DDL = "path string, source string, snapshot_date date, landed_at timestamp, content string"


def raw_row(source: str, day: str, content, search: int = 1, late_days: int = 0) -> tuple:
    d = dt.date.fromisoformat(day)
    text = content if isinstance(content, str) else json.dumps(content, ensure_ascii=False, indent=2)
    return (
        f"landing/{source}/search={search}/{source}_results_{day}.json",
        source,
        d,
        dt.datetime.combine(d + dt.timedelta(days=late_days), dt.time(6, 0)),
        text,
    )


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


ADZ_OK = {
    "id": "a1",
    "title": "Data engineer",
    "description": "Pipeline \"Spark\"\tet données 🚀",
    "created": "2026-03-03T10:00:00Z",
    "location": {"display_name": "Paris", "area": ["France", "Île-de-France"]},
    "category": {"label": "IT", "tag": "it-jobs"},
    "company": {"display_name": "Acme"},
    "salary_min": "41000.0",
    "salary_is_predicted": "1",
    "contract_type": "permanent",
    "latitude": 48.85,
    "longitude": 2.35,
    "redirect_url": "https://example.org/a1",
    "unknown_key": 1,
}

FT_OK = {
    "id": "F1",
    "intitule": "Analyste",
    "description": "Analyse de données",
    "dateCreation": "2026-03-02T08:00:00.000Z",
    "lieuTravail": {"libelle": "75 - Paris", "latitude": 48.8, "longitude": 2.3, "commune": "75056"},
    "entreprise": {"nom": "Beta"},
    "origineOffre": {"origine": "1", "urlOrigine": "https://example.org/F1"},
    "typeContrat": "CDD",
}
