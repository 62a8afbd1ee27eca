"""Search parameters over built offers, each with the ids it must keep."""

import pytest

from offerlake.operators import search as S
from offerlake.operators.combined_search import CodeTables, answer_searches, matching_offers

DDL = """id string, intitule string, description string, dateCreation string, typeContrat string,
experienceExige string, qualificationCode string, natureContrat string, secteurActivite string, codeNAF string,
romeCode string, dureeTravailLibelleConverti string, origineOffre struct<origine: string>,
lieuTravail struct<commune: string, latitude: double, longitude: double>,
entreprise struct<entrepriseAdaptee: boolean>, formations array<struct<niveauLibelle: string>>"""
# Offers made up for the tests.
OFFERS = [
    ("a", "Data", None, "2026-03-02T08:00:00Z", "CDD", "E", "1", "Contrat", "10", "62.01Z", "M1805",
     "Temps plein", ("2",), ("75056", 48.8, 2.3), (True,), [(" bac+2 ",), None]),
    ("b", None, "data", "2026-03-03T08:00:00+02:00", "CDI", "D", "9", " contrat ", "13", "62.02A", "M1806",
     "Temps partiel", ("1",), ("01001", 46.0, 5.0), (False,), [("Bac+5",)]),
    ("c", "Données", "", "soon", "MIS", "E", None, None, "13", None, "m1805", None, ("2",), None, None, []),
    ("d", "DATA data", None, None, "cdd", None, "8", "Autre", None, "62.01Z", None, "Autre", None, (None, None, None), None, None),
]


@pytest.fixture(scope="module")
def offers(spark):
    return spark.createDataFrame(OFFERS, DDL)


@pytest.fixture(scope="module")
def tables(spark):
    communes = spark.createDataFrame([("75056", "75"), ("75056", "75"), ("01001", "01")], "code string, codeDepartement string")
    departments = spark.createDataFrame([("75", ("11",)), ("01", ("84",))], "code string, region struct<code: string>")
    labels = [("niveauxFormations", "NV2", "Bac+2"), ("niveauxFormations", "NV2", "BAC+2"), ("naturesContrats", "E1", "Contrat")]
    return CodeTables(communes, departments, spark.createDataFrame(labels, "kind string, code string, libelle string"))


@pytest.mark.parametrize(
    "parameters, want",
    [
        ({}, "abcd"),
        ({"typeContrat": ["CDD", "MIS"], "experienceExigence": ["E"], "origineOffre": ["2"], "secteurActivite": ["10", "13"]}, "ac"),
        ({"codeROME": ["M1805", "M1806"], "codeNAF": ["62.01Z"]}, "a"),
        ({"domaine": "M18"}, "ab"),
        ({"entreprisesAdaptees": True}, "a"),
        ({"dureeHebdo": 0}, "c"),
        ({"dureeHebdo": 1}, "a"),
        ({"dureeHebdo": 2}, "b"),
        ({"commune": " 75056,2A004"}, "a"),
        ({"departement": ["75", "01"]}, "ab"),
        ({"region": "84"}, "b"),
        ({"niveauFormation": "NV2"}, "a"),
        ({"niveauFormation": "NV9"}, ""),
        ({"natureContrat": ["E1"]}, "ab"),
        ({"qualification": 0}, "ad"),
        ({"motsCles": "data", "minCreationDate": "2026-03-03T00:00:00Z"}, "b"),
        ({"publieeDepuis": 1, "as_of": "2026-03-03T08:00:00Z"}, "ab"),
        ({"centre": (48.8, 2.3), "distance": 10.0}, "a"),
    ],
)
def test_parameters_keep_the_right_offers(offers, tables, parameters, want):
    assert "".join(sorted(r["id"] for r in matching_offers(offers, tables, **parameters).collect())) == want


def test_pages_totals_and_facets_of_several_searches(offers, tables, tmp_path):
    searches = [{}, {"motsCles": "data", "sort": 0}, {"commune": "none"}, {"centre": (46.0, 5.0), "sort": 2}]
    found = answer_searches(offers, tables, searches, str(tmp_path / "searches"), "0-1")
    page = sorted((r["search"], r["rank"], r["id"], r["total"]) for r in found.page.collect())
    assert page == [(1, 1, "b", 4), (1, 2, "a", 4), (2, 1, "d", 3), (2, 2, "a", 3), (4, 1, "b", 4), (4, 2, "a", 4)]
    facets = {(r["search"], r["valeur"]): r["n"] for r in found.facets.where("filtre = 'experienceExige'").collect()}
    assert facets == {(1, "E"): 2, (1, "D"): 1, (2, "E"): 1, (2, "D"): 1, (4, "E"): 2, (4, "D"): 1}


def test_incomplete_parameters_are_refused(offers, tables):
    with pytest.raises(ValueError):
        matching_offers(offers, tables, distance=5.0)
    with pytest.raises(ValueError):
        matching_offers(offers, tables, publieeDepuis=5)
    with pytest.raises(ValueError):
        S.parse_range("9-3")
