"""The provider's offer search as DataFrame operations.

Filters take the France Travail offer frame (its nested columns as landed) and
return the matching rows; an unset parameter filters nothing and a NULL field
fails a filter that is set. Filters are narrow predicates that Catalyst pushes
towards the scan; lookups by code go through size-checked broadcast joins.
Sorting ranks a whole frame with a range-partitioned sort (no single-partition
window); paging takes a bounded top-k.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.labels import (
    SALARY_PERIODS,
    contract_months,
    experience_band,
    haversine_km,
    hhmm_minutes,
    parse_iso_utc,
    salary_amount,
    salary_period,
    period_factor,
    weekly_minutes,
)
from offerlake.functions.text import contains_all_terms, strip_ws
from offerlake.operators.joins import broadcast_if_small, filter_by_membership

MATCH_COLUMNS = ["id", "snapshot_date", "dateActualisation"]
PAGE_SIZE = 50


def _ts(value: str | datetime) -> Column:
    if isinstance(value, datetime):
        value = value.isoformat()
    return parse_iso_utc(F.lit(value), require_zone=False)


def created_at() -> Column:
    """dateCreation read as ISO 8601 UTC; unparsable text gives NULL."""
    return parse_iso_utc(F.col("dateCreation"), require_zone=False)


# ------------------------------------------------------------------ filters


def filter_keywords(df: DataFrame, words: str, columns: tuple[str, ...] = ("intitule", "description")) -> DataFrame:
    """motsCles / what: every comma-separated term in one of the columns, ignoring case and accents."""
    return df.where(contains_all_terms(words, *[F.col(c) for c in columns]))


def filter_recent(df: DataFrame, days: int, as_of: str | datetime) -> DataFrame:
    """publieeDepuis / max_days_old: created in ``[as_of - days, as_of]``."""
    hi = _ts(as_of)
    lo = hi - F.make_interval(days=F.lit(days))
    return df.where(created_at().between(lo, hi))


def filter_created_range(df: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """minCreationDate / maxCreationDate, both included."""
    c = created_at()
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= _ts(lo))
    if hi is not None:
        cond = cond & (c <= _ts(hi))
    return df.where(cond)


def filter_codes(
    df: DataFrame,
    typeContrat: list[str] | None = None,
    experienceExigence: list[str] | None = None,
    origineOffre: list[str] | None = None,
    secteurActivite: list[str] | None = None,
    codeNAF: list[str] | None = None,
    codeROME: list[str] | None = None,
) -> DataFrame:
    """Exact, case-sensitive membership of code fields; all set parameters must hold."""
    targets = {
        "typeContrat": (F.col("typeContrat"), typeContrat),
        "experienceExigence": (F.col("experienceExige"), experienceExigence),
        "origineOffre": (F.col("origineOffre.origine"), origineOffre),
        "secteurActivite": (F.col("secteurActivite"), secteurActivite),
        "codeNAF": (F.col("codeNAF"), codeNAF),
        "codeROME": (F.col("romeCode"), codeROME),
    }
    cond = F.lit(True)
    for column, values in targets.values():
        if values is not None:
            cond = cond & F.coalesce(column.isin(*values), F.lit(False))
    return df.where(cond)


def filter_job_domain(df: DataFrame, prefix: str) -> DataFrame:
    """grandDomaine / domaine: occupation code starting with the prefix (case-sensitive)."""
    return df.where(F.coalesce(F.col("romeCode").startswith(prefix), F.lit(False)))


def filter_flags(
    df: DataFrame,
    accesTravailleurHandicape: bool | None = None,
    offresManqueCandidats: bool | None = None,
    entreprisesAdaptees: bool | None = None,
) -> DataFrame:
    """Boolean flags; each set flag must equal the field."""
    cond = F.lit(True)
    for column, value in (
        (F.col("accessibleTH"), accesTravailleurHandicape),
        (F.col("offresManqueCandidats"), offresManqueCandidats),
        (F.col("entreprise.entrepriseAdaptee"), entreprisesAdaptees),
    ):
        if value is not None:
            cond = cond & F.coalesce(column == F.lit(value), F.lit(False))
    return df.where(cond)


# Qualification classes: 0 is codes 1 to 8, 9 is code 9.
QUALIFICATION_CLASSES = {0: [str(i) for i in range(1, 9)], 9: ["9"]}
# Working-time classes of the converted label.
FULL_TIME_LABELS = {True: "Temps plein", False: "Temps partiel"}


def working_time_class() -> Column:
    """dureeHebdo: 0 not stated, 1 full time, 2 part time; NULL for any other label."""
    label = F.col("dureeTravailLibelleConverti")
    return (
        F.when(label.isNull(), 0).when(label == FULL_TIME_LABELS[True], 1).when(label == FULL_TIME_LABELS[False], 2)
    )


def filter_classes(
    df: DataFrame, qualification: int | None = None, tempsPlein: bool | None = None, dureeHebdo: int | None = None
) -> DataFrame:
    """qualification (0 or 9), tempsPlein (true: full time, false: part time) and dureeHebdo (0, 1 or 2)."""
    cond = F.lit(True)
    if qualification is not None:
        cond = cond & F.coalesce(F.col("qualificationCode").isin(*QUALIFICATION_CLASSES[qualification]), F.lit(False))
    if tempsPlein is not None:
        cond = cond & F.coalesce(
            F.col("dureeTravailLibelleConverti") == F.lit(FULL_TIME_LABELS[tempsPlein]), F.lit(False)
        )
    if dureeHebdo is not None:
        cond = cond & F.coalesce(working_time_class() == F.lit(dureeHebdo), F.lit(False))
    return df.where(cond)


def filter_requirements(df: DataFrame, licence_labels: DataFrame) -> DataFrame:
    """permis: any licence label of the offer equals a wanted label, both trimmed.

    ``licence_labels`` has a ``libelle`` column (for instance the referentials
    rows of the requested licence codes).
    """
    wanted = licence_labels.select(strip_ws(F.col("libelle")).alias("label"))
    elements = F.transform(F.col("permis"), lambda p: strip_ws(p["libelle"]))
    return filter_by_membership(df, elements, wanted, "label", keep_members=True)


def filter_education(df: DataFrame, levels: DataFrame) -> DataFrame:
    """niveauFormation: any education entry has the label of a wanted level, trimmed and ignoring case.

    ``levels`` has a ``libelle`` column.
    """
    wanted = levels.select(F.lower(strip_ws(F.col("libelle"))).alias("label"))
    elements = F.transform(F.col("formations"), lambda f: F.lower(strip_ws(f["niveauLibelle"])))
    return filter_by_membership(df, elements, wanted, "label", keep_members=True)


def filter_partners(df: DataFrame, names: DataFrame, mode: str = "INCLUS") -> DataFrame:
    """partenaires + modeSelectionPartenaires.

    ``INCLUS`` keeps offers with at least one listed partner; ``EXCLU`` keeps
    offers with none, including offers without partners. ``names`` has a
    ``nom`` column.
    """
    if mode not in ("INCLUS", "EXCLU"):
        raise ValueError("modeSelectionPartenaires must be INCLUS or EXCLU")
    elements = F.transform(F.col("origineOffre.partenaires"), lambda p: p["nom"])
    return filter_by_membership(df, elements, names, "nom", keep_members=(mode == "INCLUS"))


def partner_names(df: DataFrame, first_letters: str = "ABCDEFGHIJKLM") -> DataFrame:
    """Distinct partner names of a frame that start with one of the letters (case-sensitive)."""
    names = df.select(F.explode(F.col("origineOffre.partenaires.nom")).alias("nom")).where(F.col("nom").isNotNull())
    return names.where(F.substring("nom", 1, 1).isin(*first_letters)).distinct()


def filter_salary(df: DataFrame, minimum: float, period: str = "A") -> DataFrame:
    """salaireMin / periodeSalaire against the first amount of the salary label.

    Amounts and the minimum are annualized (A × 1, M × 12, H × 1820); C
    (per engagement) compares with C only.
    """
    codes = {code: factor for code, factor in SALARY_PERIODS.values()}
    if period not in codes:
        raise ValueError(f"unknown salary period {period!r}")
    label = F.col("salaire.libelle")
    p = salary_period(label)
    amount = salary_amount(label)
    if period == "C":
        cond = (p == "C") & (amount >= F.lit(float(minimum)))
    else:
        cond = p.isin("A", "M", "H") & (amount * period_factor(p) >= F.lit(float(minimum) * codes[period]))
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_experience(df: DataFrame, band: int) -> DataFrame:
    """experience: band 0 (no duration), 1 (< 12 months), 2 (12 to 36), 3 (> 36)."""
    return df.where(F.coalesce(experience_band(F.col("experienceLibelle")) == F.lit(band), F.lit(False)))


def filter_weekly_hours(df: DataFrame, lo_hhmm: str | None = None, hi_hhmm: str | None = None) -> DataFrame:
    """dureeHebdoMin / dureeHebdoMax (HHMM) against the working-time label, in minutes."""
    minutes = weekly_minutes(F.col("dureeTravailLibelle"))
    cond = minutes.isNotNull()
    if lo_hhmm is not None:
        cond = cond & (minutes >= hhmm_minutes(lo_hhmm))
    if hi_hhmm is not None:
        cond = cond & (minutes <= hhmm_minutes(hi_hhmm))
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_contract_months(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """dureeContratMin / dureeContratMax against the months of the contract label."""
    months = contract_months(F.col("typeContratLibelle"))
    cond = months.isNotNull()
    if lo is not None:
        cond = cond & (months >= lo)
    if hi is not None:
        cond = cond & (months <= hi)
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_by_lookup(df: DataFrame, label_col: str, lookup: DataFrame, codes: list[str]) -> DataFrame:
    """Code parameters whose offers carry only labels (appellation, natureContrat).

    ``lookup`` has ``code`` and ``libelle``; an offer matches when its label
    equals a label of a requested code, trimmed and ignoring case. A semi
    join, so an offer appears once however many labels match.
    """
    labels = (
        lookup.where(F.col("code").isin(*codes))
        .select(F.lower(strip_ws(F.col("libelle"))).alias("_label"))
        .distinct()
    )
    keyed = df.withColumn("_label", F.lower(strip_ws(F.col(label_col))))
    return keyed.join(broadcast_if_small(labels), "_label", "left_semi").drop("_label")


def commune_codes_in_departments(communes: DataFrame, departments: list[str]) -> DataFrame:
    return communes.where(F.col("codeDepartement").isin(*departments)).select("code").distinct()


def commune_codes_in_region(communes: DataFrame, departments: DataFrame, region: str) -> DataFrame:
    deps = departments.where(F.col("region.code") == F.lit(region)).select(F.col("code").alias("codeDepartement"))
    return communes.join(broadcast_if_small(deps), "codeDepartement", "left_semi").select("code").distinct()


def filter_communes(df: DataFrame, commune_codes: DataFrame) -> DataFrame:
    """Offers whose ``lieuTravail.commune`` is one of the codes (a semi join: no row repeats)."""
    keyed = df.withColumn("_commune", F.col("lieuTravail.commune"))
    codes = commune_codes.select(F.col("code").alias("_commune"))
    return keyed.join(broadcast_if_small(codes), "_commune", "left_semi").drop("_commune")


def filter_commune_codes(df: DataFrame, codes: str) -> DataFrame:
    """commune: the offer's commune is one of the comma-separated codes."""
    return df.where(F.col("lieuTravail.commune").isin(*[code.strip() for code in codes.split(",")]))


def distance_km(lat0: float, lon0: float) -> Column:
    return haversine_km(F.col("lieuTravail.latitude"), F.col("lieuTravail.longitude"), lat0, lon0)


def filter_radius(df: DataFrame, centres: list[tuple[float, float]], km: float) -> DataFrame:
    """distance: within ``km`` of any caller-given centre (haversine, R = 6371 km)."""
    cond = F.lit(False)
    for lat0, lon0 in centres:
        cond = cond | F.coalesce(distance_km(lat0, lon0) <= F.lit(float(km)), F.lit(False))
    return df.where(cond)


# ------------------------------------------------------------------ sorting and paging


def date_order() -> list[Column]:
    """sort 1: newest first, unparsable or NULL last, ties by id."""
    return [parse_iso_utc(F.col("dateCreation"), require_zone=False).desc_nulls_last(), F.col("id").asc()]


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    The rows are range-partitioned and sorted (one shuffle; a hot key range is
    split over partitions by the sampled bounds), and each row's position
    inside its partition comes from ``monotonically_increasing_id``. The
    sorted rows are checkpointed to the shared checkpoint folder, so the
    per-partition counts (one row per partition, broadcast as offsets) and
    the ranked rows read one materialized copy instead of sorting twice, and
    a lost executor does not re-run the sort. ``order`` must be total (end
    with a unique key) for ranks to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, F.col("_offset") + local + 1
    )
    return ranked.drop("_pid", "_local", "_offset")


def value_statistics(df: DataFrame, group: str, value: str) -> DataFrame:
    """Count, minimum, maximum, mean and exact median of ``value`` per ``group`` (NULL group included).

    Rows are first counted per distinct value, in every task before the shuffle, so a group with very many
    rows arrives as its distinct values. A running count over these finds the middle.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(group)
    placed = counted.withColumn("_upto", F.sum("_c").over(whole.orderBy(value))).withColumn("_n", F.sum("_c").over(whole))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= place) & (F.col("_upto") - F.col("_c") < place), F.col(value)))

    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return placed.groupBy(group).agg(
        F.sum("_c").alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).alias("avg"),
        ((at(lower) + at(upper)) / 2).alias("median"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of the order, ranked; a bounded TakeOrderedAndProject."""
    page = df.orderBy(*order).offset(offset).limit(k) if offset else df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return page.withColumn(rank_col, (F.row_number().over(w) + F.lit(offset)).cast("int"))


def parse_range(spec: str) -> tuple[int, int]:
    """``"p-d"``: zero-based, inclusive."""
    p, d = (int(x) for x in spec.split("-"))
    if p < 0 or d < p:
        raise ValueError(f"bad range {spec!r}")
    return p, d


def page_range(df: DataFrame, order: list[Column], spec: str = "0-49", rank_col: str = "rank") -> DataFrame:
    p, d = parse_range(spec)
    return top_k(df, order, d - p + 1, p, rank_col)


# ------------------------------------------------------------------ facets


SEARCH_FACETS = ("typeContrat", "experienceExige", "qualificationCode", "natureContrat")


def facet_counts(df: DataFrame, facets: tuple[str, ...] = SEARCH_FACETS, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per value of each facet column (filtre, valeur, n), within ``by`` if given; NULL values left out.

    One unpivot then one aggregation with map-side partial counts, so a hot
    value (a third of the rows) is pre-aggregated before the shuffle.
    """
    values = F.array(*[F.struct(F.lit(f).alias("filtre"), F.col(f).cast("string").alias("valeur")) for f in facets])
    long = df.select(*by, F.inline(values)).where(F.col("valeur").isNotNull())
    return long.groupBy(*by, "filtre", "valeur").agg(F.count(F.lit(1)).alias("n"))
