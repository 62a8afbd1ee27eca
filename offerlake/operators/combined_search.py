"""The whole offer search: any combination of the provider's parameters, facets, totals and pages.

``matching_offers`` applies every parameter that is set. ``answer_searches`` answers one or many searches:
their matches are written once, and the facets, the totals and the pages all read that copy.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import term_occurrences
from offerlake.operators import search as S
from offerlake.sources.tables import saved


@dataclass(frozen=True)
class CodeTables:
    """Tables that translate codes: communes and departments by place, ``referentials`` by label."""

    communes: DataFrame
    departments: DataFrame
    referentials: DataFrame

    def labels(self, kind: str) -> DataFrame:
        return self.referentials.where(F.col("kind") == kind)


def matching_offers(
    offers: DataFrame,
    tables: CodeTables,
    *,
    motsCles: str | None = None,
    typeContrat: list[str] | None = None,
    experienceExigence: list[str] | None = None,
    origineOffre: list[str] | None = None,
    secteurActivite: list[str] | None = None,
    codeNAF: list[str] | None = None,
    codeROME: list[str] | None = None,
    domaine: str | None = None,
    appellation: list[str] | None = None,
    natureContrat: list[str] | None = None,
    niveauFormation: str | None = None,
    permis: str | None = None,
    accesTravailleurHandicape: bool | None = None,
    offresManqueCandidats: bool | None = None,
    entreprisesAdaptees: bool | None = None,
    qualification: int | None = None,
    tempsPlein: bool | None = None,
    dureeHebdo: int | None = None,
    dureeHebdoMin: str | None = None,
    dureeHebdoMax: str | None = None,
    dureeContratMin: int | None = None,
    dureeContratMax: int | None = None,
    experience: int | None = None,
    salaireMin: float | None = None,
    periodeSalaire: str = "A",
    partenaires: DataFrame | None = None,
    modeSelectionPartenaires: str = "INCLUS",
    commune: str | None = None,
    departement: list[str] | None = None,
    region: str | None = None,
    centre: tuple[float, float] | None = None,
    distance: float | None = None,
    publieeDepuis: int | None = None,
    as_of: str | datetime | None = None,
    minCreationDate: str | None = None,
    maxCreationDate: str | None = None,
) -> DataFrame:
    """Offers that pass all parameters given; one left out filters nothing."""
    hits = S.filter_codes(
        offers, typeContrat, experienceExigence, origineOffre, secteurActivite, codeNAF, codeROME
    )
    hits = S.filter_flags(hits, accesTravailleurHandicape, offresManqueCandidats, entreprisesAdaptees)
    hits = S.filter_classes(hits, qualification, tempsPlein, dureeHebdo)
    if commune is not None:
        hits = S.filter_commune_codes(hits, commune)
    if domaine is not None:
        hits = S.filter_job_domain(hits, domaine)
    if minCreationDate is not None or maxCreationDate is not None:
        hits = S.filter_created_range(hits, minCreationDate, maxCreationDate)
    if publieeDepuis is not None:
        if as_of is None:
            raise ValueError("publieeDepuis needs as_of, the time it counts back from")
        hits = S.filter_recent(hits, publieeDepuis, as_of)
    if experience is not None:
        hits = S.filter_experience(hits, experience)
    if dureeHebdoMin is not None or dureeHebdoMax is not None:
        hits = S.filter_weekly_hours(hits, dureeHebdoMin, dureeHebdoMax)
    if dureeContratMin is not None or dureeContratMax is not None:
        hits = S.filter_contract_months(hits, dureeContratMin, dureeContratMax)
    if salaireMin is not None:
        hits = S.filter_salary(hits, salaireMin, periodeSalaire)
    if distance is not None:
        if centre is None:
            raise ValueError("distance needs a centre")
        hits = S.filter_radius(hits, [centre], distance)
    if motsCles is not None:
        hits = S.filter_keywords(hits, motsCles)
    if appellation is not None:
        hits = S.filter_by_lookup(hits, "appellationlibelle", tables.labels("appellations"), appellation)
    if natureContrat is not None:
        hits = S.filter_by_lookup(hits, "natureContrat", tables.labels("naturesContrats"), natureContrat)
    if niveauFormation is not None:
        levels = tables.labels("niveauxFormations").where(F.col("code") == niveauFormation)
        hits = S.filter_education(hits, levels)
    if permis is not None:
        hits = S.filter_requirements(hits, tables.labels("permis").where(F.col("code") == permis))
    if departement is not None:
        hits = S.filter_communes(hits, S.commune_codes_in_departments(tables.communes, departement))
    if region is not None:
        hits = S.filter_communes(hits, S.commune_codes_in_region(tables.communes, tables.departments, region))
    if partenaires is not None:
        hits = S.filter_partners(hits, partenaires, modeSelectionPartenaires)
    return hits


def _place(sort: int, motsCles: str | None, centre: tuple[float, float] | None) -> Column:
    """A number that grows down the result list: 0 by relevance, 1 newest first, 2 nearest first."""
    if sort == 0:
        return -term_occurrences(motsCles or "", F.col("intitule"), F.col("description")).cast("double")
    if sort == 1:
        return -F.unix_micros(S.created_at()).cast("double")
    if sort == 2 and centre is not None:
        return S.distance_km(*centre)
    raise ValueError("sort is 0, 1 or 2, and 2 needs a centre")


SHOWN = ("id", "dateCreation", "intitule")


@dataclass(frozen=True)
class SearchAnswers:
    """Pages (one row per search and rank, with the search's total) and facets (search, filtre, valeur, n)."""

    page: DataFrame
    facets: DataFrame


def answer_searches(
    offers: DataFrame, tables: CodeTables, searches: list[dict], folder: str, spec: str = "0-49"
) -> SearchAnswers:
    """Answer searches, numbered from 1, each a dict of ``matching_offers`` parameters and ``sort``.

    ``folder`` (new, and shared by the cluster) receives the tables ``matches`` and ``facets``. The ranking
    keeps only a page of each search in every task before it shuffles, so broad searches stay cheap.
    """
    found = []
    for number, search in enumerate(searches, 1):
        parameters = {name: value for name, value in search.items() if name != "sort"}
        place = _place(search.get("sort", 1), search.get("motsCles"), search.get("centre"))
        hits = matching_offers(offers, tables, **parameters)
        found.append(hits.select(F.lit(number).alias("search"), place.alias("place"), *SHOWN, *S.SEARCH_FACETS))
    matches = saved(reduce(DataFrame.unionByName, found), f"{folder}/matches")
    facets = saved(S.facet_counts(matches, by=("search",)), f"{folder}/facets")

    first, last = S.parse_range(spec)
    order = Window.partitionBy("search").orderBy(F.col("place").asc_nulls_last(), F.col("id").asc())
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= last + 1)
    totals = matches.groupBy("search").agg(F.count(F.lit(1)).alias("total"))
    # One total per search: as small as the list of searches that the caller wrote.
    page = ranked.where(F.col("rank") > first).join(F.broadcast(totals), "search")
    return SearchAnswers(page, facets)
