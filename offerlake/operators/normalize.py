"""Map both providers' offers onto one normalized 11-column table.

| column        | France Travail             | Adzuna                                   |
| ------------- | -------------------------- | ---------------------------------------- |
| id            | id                         | id                                       |
| title         | intitule                   | title                                    |
| description   | description                | description                              |
| date_creation | dateCreation               | created                                  |
| location      | lieuTravail.libelle        | location.display_name - area (` > `)     |
| latitude      | lieuTravail.latitude       | latitude                                 |
| longitude     | lieuTravail.longitude      | longitude                                |
| company       | entreprise.nom             | company.display_name                     |
| url           | origineOffre.urlOrigine    | redirect_url                             |
| contract_type | typeContrat                | contract_type, recoded (permanent → CDI) |
| source        | "france_travail"           | "adzuna"                                 |

Every record that is a JSON object gives one row, valid or not, and duplicates
stay. Text is kept as sent; a JSON number where text is expected gives its JSON
text; anything but a number where a double is expected gives NULL.

``compat=True`` reproduces the historical location quirks: France Travail
location is always NULL, and Adzuna location is always ``A - B`` with ``nan``
standing for an absent or null area.

Normalization is a projection over the exploded records: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions.json import as_double, as_text, field, is_kind
from offerlake.sources.raw import ADZUNA, FRANCE_TRAVAIL, SOURCES, object_records

NORMALIZED_COLUMNS = [
    "id", "title", "description", "date_creation", "location", "latitude", "longitude",
    "company", "url", "contract_type", "source",
]

NORMALIZED_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("latitude", "longitude") else T.StringType()) for c in NORMALIZED_COLUMNS]
    + [T.StructField("snapshot_date", T.DateType())]
)

# Adzuna contract types renamed to the French codes; other values pass through.
CONTRACT_RECODE = {"permanent": "CDI", "contract": "CDD"}


def recode_contract(c: Column) -> Column:
    """Whole-value, case-sensitive recode; other values and NULL pass through."""
    out = c
    for raw, code in CONTRACT_RECODE.items():
        out = F.when(c == F.lit(raw), F.lit(code)).otherwise(out)
    return out


def location_label(name: Column, area_v: Column, compat: bool = False) -> Column:
    """Adzuna location: display name and area path joined with `` - ``.

    Default: the non-empty parts only, NULL if none. ``compat``: always
    ``name - area`` with ``''`` for a missing name and ``nan`` for an area that
    is not a list.
    """
    area = F.when(is_kind(area_v, "array"), F.try_variant_get(area_v, "$", "array<string>"))
    joined = F.array_join(area, " > ")
    if compat:
        right = F.when(is_kind(area_v, "array"), F.coalesce(joined, F.lit(""))).otherwise(F.lit("nan"))
        return F.concat(F.coalesce(name, F.lit("")), F.lit(" - "), right)
    parts = F.concat_ws(" - ", F.nullif(name, F.lit("")), F.nullif(joined, F.lit("")))
    return F.nullif(parts, F.lit(""))


def normalize_adzuna(recs: DataFrame, compat: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adzuna records (column ``rec``) to the normalized columns plus snapshot_date.

    ``keep`` names extra record columns (``path``, ``pos``, ``landed_at``...) to carry along.
    """
    r = F.col("rec")
    return recs.select(
        as_text(field(r, "id")).alias("id"),
        as_text(field(r, "title")).alias("title"),
        as_text(field(r, "description")).alias("description"),
        as_text(field(r, "created")).alias("date_creation"),
        location_label(as_text(field(r, "location", "display_name")), field(r, "location", "area"), compat).alias(
            "location"
        ),
        as_double(field(r, "latitude")).alias("latitude"),
        as_double(field(r, "longitude")).alias("longitude"),
        as_text(field(r, "company", "display_name")).alias("company"),
        as_text(field(r, "redirect_url")).alias("url"),
        recode_contract(as_text(field(r, "contract_type"))).alias("contract_type"),
        F.lit(ADZUNA).alias("source"),
        "snapshot_date",
        *keep,
    )


def normalize_ft(recs: DataFrame, compat: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """France Travail records (column ``rec``) to the normalized columns plus snapshot_date."""
    r = F.col("rec")
    location = F.lit(None).cast("string") if compat else as_text(field(r, "lieuTravail", "libelle"))
    return recs.select(
        as_text(field(r, "id")).alias("id"),
        as_text(field(r, "intitule")).alias("title"),
        as_text(field(r, "description")).alias("description"),
        as_text(field(r, "dateCreation")).alias("date_creation"),
        location.alias("location"),
        as_double(field(r, "lieuTravail", "latitude")).alias("latitude"),
        as_double(field(r, "lieuTravail", "longitude")).alias("longitude"),
        as_text(field(r, "entreprise", "nom")).alias("company"),
        as_text(field(r, "origineOffre", "urlOrigine")).alias("url"),
        as_text(field(r, "typeContrat")).alias("contract_type"),
        F.lit(FRANCE_TRAVAIL).alias("source"),
        "snapshot_date",
        *keep,
    )


def normalize_records(recs: DataFrame, source: str, compat: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dispatch on the source name; an unknown source raises ``ValueError``."""
    if source == ADZUNA:
        return normalize_adzuna(recs, compat, keep)
    if source == FRANCE_TRAVAIL:
        return normalize_ft(recs, compat, keep)
    raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")


def normalize_files(raw: DataFrame, compat: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalize every object record of the landed files of both sources (UNION ALL).

    Each source is one scan → generate → project branch under a Union; the
    plan has no exchange.
    """
    parts = [normalize_records(object_records(raw, s), s, compat, keep) for s in SOURCES]
    return parts[0].unionByName(parts[1])
