"""Jobs over the France Travail offer lake (``ft_offers``) and its code tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions.labels import annual_salary, url_ok
from offerlake.functions.text import strip_ws, term_occurrences
from offerlake.operators import nearby
from offerlake.operators import search as S
from offerlake.operators.combined_search import CodeTables, answer_searches
from offerlake.operators.current import current_offers, current_places, current_summary
from offerlake.operators.history import HISTORY_COLUMNS, offer_history
from offerlake.operators.joins import broadcast_if_small
from offerlake.session import work_dir
from offerlake.sources.tables import read_table, saved

CENTRE = (46.0, 2.0)


def _offers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ft_offers")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_offers(_offers(spark, root))


def _matches(df: DataFrame) -> DataFrame:
    return df.select(*S.MATCH_COLUMNS)


def _labels(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "referentials").where(F.col("kind") == kind)


# ------------------------------------------------------------------ current offers


def current_ft_offers(spark: SparkSession, root: str) -> DataFrame:
    """One row per id: first and last snapshot, the current dateActualisation, all rows counted."""
    return current_summary(_offers(spark, root))


def ft_offer_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every offer with the days they were valid; whole offers are saved in the shared folder."""
    history = saved(offer_history(_offers(spark, root)), work_dir(spark, "offer_history"))
    return history.select(*HISTORY_COLUMNS)


# ------------------------------------------------------------------ filters over every landed version


def filter_keywords(spark: SparkSession, root: str, words: str = "data,analyse") -> DataFrame:
    return _matches(S.filter_keywords(_offers(spark, root), words))


def filter_recent(spark: SparkSession, root: str, days: int = 7, as_of: str = "2026-04-20T00:00:00Z") -> DataFrame:
    return _matches(S.filter_recent(_offers(spark, root), days, as_of))


def filter_created_range(
    spark: SparkSession, root: str, lo: str = "2026-03-10T00:00:00Z", hi: str = "2026-03-16T23:59:59Z"
) -> DataFrame:
    return _matches(S.filter_created_range(_offers(spark, root), lo, hi))


def filter_codes(spark: SparkSession, root: str) -> DataFrame:
    df = S.filter_codes(
        _offers(spark, root),
        typeContrat=["CDD", "MIS"],
        experienceExigence=["E"],
        origineOffre=["2"],
        secteurActivite=["10", "13"],
    )
    return _matches(df)


def filter_job_domain(spark: SparkSession, root: str, prefix: str = "M") -> DataFrame:
    return _matches(S.filter_job_domain(_offers(spark, root), prefix))


def filter_flags(spark: SparkSession, root: str) -> DataFrame:
    return _matches(S.filter_flags(_offers(spark, root), accesTravailleurHandicape=True, offresManqueCandidats=True))


def filter_classes(spark: SparkSession, root: str) -> DataFrame:
    return _matches(S.filter_classes(_offers(spark, root), qualification=0, tempsPlein=False))


def filter_requirements(spark: SparkSession, root: str, permis: str = "B") -> DataFrame:
    labels = _labels(spark, root, "permis").where(F.col("code") == permis)
    return _matches(S.filter_requirements(_offers(spark, root), labels))


def filter_partners(spark: SparkSession, root: str, mode: str = "EXCLU") -> DataFrame:
    offers = _offers(spark, root)
    return _matches(S.filter_partners(offers, S.partner_names(offers), mode))


def filter_salary(spark: SparkSession, root: str, minimum: float = 30000, period: str = "A") -> DataFrame:
    return _matches(S.filter_salary(_offers(spark, root), minimum, period))


def filter_experience(spark: SparkSession, root: str, band: int = 2) -> DataFrame:
    return _matches(S.filter_experience(_offers(spark, root), band))


def filter_weekly_hours(spark: SparkSession, root: str, lo: str = "3000", hi: str = "3600") -> DataFrame:
    return _matches(S.filter_weekly_hours(_offers(spark, root), lo, hi))


def filter_contract_months(spark: SparkSession, root: str, lo: int = 3, hi: int = 6) -> DataFrame:
    return _matches(S.filter_contract_months(_offers(spark, root), lo, hi))


def filter_by_appellation(
    spark: SparkSession, root: str, codes: tuple[str, ...] = ("010000", "010037", "010074", "010185")
) -> DataFrame:
    lookup = _labels(spark, root, "appellations")
    return _matches(S.filter_by_lookup(_offers(spark, root), "appellationlibelle", lookup, list(codes)))


def filter_nature_contrat(spark: SparkSession, root: str, code: str = "E2") -> DataFrame:
    lookup = _labels(spark, root, "naturesContrats")
    return _matches(S.filter_by_lookup(_offers(spark, root), "natureContrat", lookup, [code]))


def filter_departments(spark: SparkSession, root: str, departments: tuple[str, ...] = ("75", "13")) -> DataFrame:
    codes = S.commune_codes_in_departments(read_table(spark, root, "geo_communes"), list(departments))
    return _matches(S.filter_communes(_offers(spark, root), codes))


def filter_region(spark: SparkSession, root: str, region: str = "11") -> DataFrame:
    codes = S.commune_codes_in_region(
        read_table(spark, root, "geo_communes"), read_table(spark, root, "geo_departments"), region
    )
    return _matches(S.filter_communes(_offers(spark, root), codes))


def filter_communes(spark: SparkSession, root: str, commune: str = "75056,01001, 2A001,13001,69001") -> DataFrame:
    return _matches(S.filter_commune_codes(_offers(spark, root), commune))


def filter_education(spark: SparkSession, root: str, niveauFormation: str = "NV2") -> DataFrame:
    """Offers asking for an education level, given by its code."""
    levels = _labels(spark, root, "niveauxFormations").where(F.col("code") == niveauFormation)
    return _matches(S.filter_education(_offers(spark, root), levels))


def filter_adapted_companies(spark: SparkSession, root: str) -> DataFrame:
    return _matches(S.filter_flags(_offers(spark, root), entreprisesAdaptees=True))


def filter_working_time(spark: SparkSession, root: str) -> DataFrame:
    """Offers of each working-time class (dureeHebdo); labels of no class are left out."""
    classed = _offers(spark, root).select(S.working_time_class().alias("dureeHebdo"), *S.MATCH_COLUMNS)
    return classed.where(F.col("dureeHebdo").isNotNull())


def filter_rome_codes(spark: SparkSession, root: str) -> DataFrame:
    """Offers of every occupation with an even code number, in the two activities most frequent among them."""
    occupations = _labels(spark, root, "metiers").where(F.col("code").rlike("[02468]$"))
    codes = occupations.select(F.col("code").alias("romeCode")).distinct()
    offers = _offers(spark, root).select(*S.MATCH_COLUMNS, "romeCode", "codeNAF")
    requested = offers.join(broadcast_if_small(codes), "romeCode", "left_semi")
    counts = requested.where(F.col("codeNAF").isNotNull()).groupBy("codeNAF").agg(F.count(F.lit(1)).alias("n"))
    activities = counts.orderBy(F.col("n").desc(), F.col("codeNAF").asc()).limit(2).select("codeNAF")
    found = requested.join(F.broadcast(activities), "codeNAF", "left_semi")
    return found.select(*S.MATCH_COLUMNS, "romeCode", "codeNAF")


def filter_radius(spark: SparkSession, root: str, km: float = 150.0) -> DataFrame:
    return _matches(S.filter_radius(_offers(spark, root), [CENTRE], km))


# ------------------------------------------------------------------ ranking, paging and search


def sort_offers_by_date(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root).select("id", "dateCreation")
    return S.global_rank(cur, S.date_order()).select(F.col("rank").cast("int"), "id")


def sort_offers_by_relevance(spark: SparkSession, root: str, words: str = "data,analyse") -> DataFrame:
    cur = _current(spark, root).select(
        "id", term_occurrences(words, F.col("intitule"), F.col("description")).alias("score")
    )
    return S.global_rank(cur, [F.col("score").desc(), F.col("id").asc()]).select(F.col("rank").cast("int"), "id", "score")


def sort_offers_by_distance(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root).select("id", S.distance_km(*CENTRE).alias("distance_km"))
    return S.global_rank(cur, [F.col("distance_km").asc_nulls_last(), F.col("id").asc()]).select(
        F.col("rank").cast("int"), "id", "distance_km"
    )


def page_range(spark: SparkSession, root: str, spec: str = "100-149") -> DataFrame:
    cur = _current(spark, root).select("id", "dateCreation")
    return S.page_range(cur, S.date_order(), spec).select("rank", "id")


def _code_tables(spark: SparkSession, root: str) -> CodeTables:
    return CodeTables(*[read_table(spark, root, name) for name in ("geo_communes", "geo_departments", "referentials")])


def search_offers(spark: SparkSession, root: str) -> DataFrame:
    """First page (50) of: 'data' in text, CDI or CDD, qualification class 0, newest first.

    Facet counts over all matches are saved beside the run's matches in the shared folder.
    """
    search = {"motsCles": "data", "typeContrat": ["CDI", "CDD"], "qualification": 0, "sort": 1}
    found = answer_searches(
        _current(spark, root), _code_tables(spark, root), [search], work_dir(spark, "search_offers")
    )
    return found.page.select("rank", "id", "dateCreation", "intitule", "typeContrat")


def search_offers_nearby(spark: SparkSession, root: str, km: float = 200.0) -> DataFrame:
    """Keyword + radius + annual salary >= 30000, nearest first, first page; facets saved as by search_offers."""
    search = {"motsCles": "data", "centre": CENTRE, "distance": km, "salaireMin": 30000, "sort": 2}
    found = answer_searches(
        _current(spark, root), _code_tables(spark, root), [search], work_dir(spark, "search_offers_nearby")
    )
    return found.page.select("rank", "id", F.col("place").alias("distance_km"))


SAVED_SEARCHES = [
    {"motsCles": "data", "typeContrat": ["CDI", "CDD"], "tempsPlein": True, "salaireMin": 24000, "periodeSalaire": "A"},
    {
        "departement": ["75", "01"],
        "experience": 1,
        "origineOffre": ["1"],
        "publieeDepuis": 30,
        "as_of": "2026-04-26T00:00:00Z",
    },
    {"dureeHebdoMin": "3500", "dureeContratMax": 12, "qualification": 0, "minCreationDate": "2026-03-15T00:00:00Z"},
    {"commune": "75056", "natureContrat": ["E1"]},
    {"niveauFormation": "NV3", "experienceExigence": ["E"]},
]


def saved_searches(spark: SparkSession, root: str, searches: list[dict] | None = None) -> DataFrame:
    """Answer all saved searches in one job: first page and total of each, newest offers first.

    The current offers are found once and saved; every search then filters that copy.
    """
    folder = work_dir(spark, "saved_searches")
    offers = saved(_current(spark, root), f"{folder}/offers")
    found = answer_searches(offers, _code_tables(spark, root), searches or SAVED_SEARCHES, folder)
    return found.page.select("search", "rank", "id", "total")


FACETS = ("typeContrat", "experienceExige", "qualificationCode", "natureContrat", "romeCode")


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.facet_counts(_current(spark, root), FACETS)


# ------------------------------------------------------------------ aggregates over current offers


def offers_per_department(spark: SparkSession, root: str) -> DataFrame:
    """Current offers per department and region through the commune codes.

    Offers are first counted per commune (map-side partial counts absorb a hot
    commune); only those per-commune counts meet the code tables.
    """
    per_commune = (
        _current(spark, root)
        .groupBy(F.col("lieuTravail.commune").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    communes = read_table(spark, root, "geo_communes").groupBy("code").agg(
        F.min("codeDepartement").alias("department_code")
    )
    deps = read_table(spark, root, "geo_departments").select(
        F.col("code").alias("department_code"),
        strip_ws(F.col("libelle")).alias("department_libelle"),
        F.col("region.code").alias("region_code"),
    )
    located = per_commune.join(broadcast_if_small(communes), "code", "left")
    named = located.join(broadcast_if_small(deps), "department_code", "left")
    return named.groupBy("department_code", "department_libelle", "region_code").agg(
        F.sum("n").cast("bigint").alias("n_offers")
    )


def salary_by_rome(spark: SparkSession, root: str) -> DataFrame:
    """Annual salary statistics of current offers per romeCode; the median is exact and distributed."""
    cur = _current(spark, root).select(
        F.col("romeCode").alias("rome_code"), annual_salary(F.col("salaire.libelle")).alias("annual")
    )
    stats = S.value_statistics(cur, "rome_code", "annual")
    return stats.select("rome_code", "n", *[F.col(c).alias(f"{c}_annual") for c in ("min", "max", "avg", "median")])


def top_companies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    names = _current(spark, root).select(strip_ws(F.col("entreprise.nom")).alias("company"))
    counts = names.where(F.col("company").isNotNull() & (F.col("company") != "")).groupBy("company").agg(
        F.count(F.lit(1)).alias("n_offers")
    )
    return S.top_k(counts, [F.col("n_offers").desc(), F.col("company").asc()], k).select("rank", "company", "n_offers")


def skills_demand(spark: SparkSession, root: str) -> DataFrame:
    skills = _current(spark, root).select("id", F.explode("competences").alias("c")).select(
        "id", strip_ws(F.col("c.libelle")).alias("libelle"), (F.col("c.exigence") == "E").alias("required")
    )
    per_offer = (
        skills.where(F.col("libelle").isNotNull() & (F.col("libelle") != ""))
        .groupBy("libelle", "id")
        .agg(F.bool_or(F.coalesce("required", F.lit(False))).alias("required"))
    )
    return per_offer.groupBy("libelle").agg(
        F.count(F.lit(1)).alias("n_offers"), F.count_if("required").alias("n_required")
    )


# ------------------------------------------------------------------ versions, URLs, stripping


def ft_offer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields that differ between consecutive distinct versions of an offer.

    One shuffle by id: within an id the rows are sorted by the version order
    and then by every column, so exact copies are adjacent and dropped by
    comparing with the previous row.
    """
    offers = _offers(spark, root)
    fields = [c for c in offers.columns if c != "snapshot_date"]
    rest = [c for c in offers.columns if c not in ("id", "snapshot_date", "dateActualisation", "description")]
    order = [
        F.col("snapshot_date").asc(),
        F.col("dateActualisation").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
        F.xxhash64(*[F.col(c) for c in offers.columns]).asc(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]
    w = Window.partitionBy("id").orderBy(*order)
    same_as_prev = F.lit(True)
    for c in offers.columns:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    distinct = offers.withColumn("_copy", F.coalesce(same_as_prev, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    v = distinct.withColumn("to_version", F.row_number().over(w).cast("int"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in fields])
    )
    pairs = v.select(
        "id",
        "to_version",
        F.lag("snapshot_date").over(w).alias("from_snapshot_date"),
        F.col("snapshot_date").alias("to_snapshot_date"),
        changed.alias("_changed"),
    ).where(F.col("to_version") >= 2)
    return pairs.select("id", "to_version", "from_snapshot_date", "to_snapshot_date", F.explode("_changed").alias("field"))


URL_FIELDS = ("entreprise.logo", "entreprise.url", "contact.urlRecruteur", "contact.urlPostulation", "origineOffre.urlOrigine")


def invalid_offer_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every stored URL value failing the http(s)/host/length check, with its dotted field."""
    offers = _offers(spark, root)
    fixed = [F.struct(F.lit(f).alias("field"), F.col(f).alias("url")) for f in URL_FIELDS]
    partners = F.flatten(
        F.transform(
            F.col("origineOffre.partenaires"),
            lambda p, i: F.array(
                F.struct(F.concat(F.lit("origineOffre.partenaires."), i.cast("string"), F.lit(".url")).alias("field"), p["url"].alias("url")),
                F.struct(F.concat(F.lit("origineOffre.partenaires."), i.cast("string"), F.lit(".logo")).alias("field"), p["logo"].alias("url")),
            ),
        )
    )
    urls = F.concat(F.array(*fixed), F.coalesce(partners, F.array().cast("array<struct<field:string,url:string>>")))
    exploded = offers.select("id", "snapshot_date", F.inline(urls))
    return exploded.where(F.col("url").isNotNull() & ~url_ok(F.col("url")))


def strip_strings(c: Column, dtype: T.DataType) -> Column:
    """Trim Unicode white space from every string inside a column of any nesting."""
    if isinstance(dtype, T.StringType):
        return strip_ws(c)
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[strip_strings(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: strip_strings(x, dtype.elementType))
    return c


def strip_offer_strings(spark: SparkSession, root: str) -> DataFrame:
    offers = _offers(spark, root)
    return offers.select(*[strip_strings(F.col(f.name), f.dataType).alias(f.name) for f in offers.schema.fields])


# ------------------------------------------------------------------ salary estimation


def salary_model(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median annual salary of offers stating one, at three levels, in one aggregate.

    ``rollup`` gives (romeCode, qualificationCode), romeCode and overall
    groups in one shuffle; ``percentile_approx`` keeps a bounded, mergeable
    sketch per group (combined map-side), so a hot occupation never gathers its
    values in one task. ``level`` is 0, 1 or 3 (``grouping_id``).
    """
    known = current.select(
        "romeCode", "qualificationCode", annual_salary(F.col("salaire.libelle")).alias("annual")
    ).where(F.col("annual").isNotNull())
    return known.rollup("romeCode", "qualificationCode").agg(
        F.grouping_id().alias("level"),
        F.percentile_approx("annual", 0.5, accuracy).alias("m"),
        F.count(F.lit(1)).alias("n"),
    )


def predict_salaries(targets: DataFrame, model: DataFrame, min_support: int = 3) -> DataFrame:
    """Most specific median with at least ``min_support`` offers behind it, else a coarser one."""
    m1 = model.where(F.col("level") == 0).select("romeCode", "qualificationCode", F.col("m").alias("m1"), F.col("n").alias("n1"))
    m2 = model.where(F.col("level") == 1).select("romeCode", F.col("m").alias("m2"), F.col("n").alias("n2"))
    overall = model.where(F.col("level") == 3).select("m").scalar()
    t = targets.alias("t").join(
        broadcast_if_small(m1).alias("a"),
        F.col("t.romeCode").eqNullSafe(F.col("a.romeCode")) & F.col("t.qualificationCode").eqNullSafe(F.col("a.qualificationCode")),
        "left",
    ).select("t.*", "m1", "n1")
    t = t.alias("t").join(broadcast_if_small(m2).alias("b"), F.col("t.romeCode").eqNullSafe(F.col("b.romeCode")), "left").select(
        "t.*", "m2", "n2"
    )
    pred = (
        F.when(F.col("n1") >= min_support, F.col("m1"))
        .when(F.col("n2") >= min_support, F.col("m2"))
        .otherwise(overall)
    )
    basis = (
        F.when(F.col("n1") >= min_support, F.lit("rome_qualification"))
        .when(F.col("n2") >= min_support, F.lit("rome"))
        .otherwise(F.lit("overall"))
    )
    return t.withColumn("predicted_annual", pred).withColumn("basis", basis).drop("m1", "n1", "m2", "n2")


def estimate_missing_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Predicted annual salary for current offers whose label gives none."""
    # Checkpointed: the model and the targets read one copy of the current offers.
    cur = _current(spark, root).select("id", "romeCode", "qualificationCode", "salaire").checkpoint(eager=True)
    model = salary_model(cur)
    missing = cur.where(annual_salary(F.col("salaire.libelle")).isNull()).drop("salaire")
    return predict_salaries(missing, model).select("id", "romeCode", "qualificationCode", "predicted_annual", "basis")


def offers_around_communes(spark: SparkSession, root: str, km: float = 30.0) -> DataFrame:
    """Current offers in every commune and within ``km`` of its centre."""
    return nearby.offers_around_communes(current_places(_offers(spark, root)), km)
