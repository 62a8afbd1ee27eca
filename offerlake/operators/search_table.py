"""Current offers prepared for search: each whole offer beside the codes and numbers behind its labels.

The rows are mergeable: those of a union of landed versions equal the merge of their parts, in any split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.labels import annual_salary, contract_months, experience_band, weekly_minutes
from offerlake.functions.text import strip_ws
from offerlake.operators.combined_search import CodeTables
from offerlake.operators.joins import broadcast_if_small

VALUES = [
    "annual_salary",
    "weekly_minutes",
    "contract_months",
    "experience_band",
    "department_code",
    "region_code",
    "nature_code",
    "appellation_code",
]
_VERSION = ["snapshot_date", "dateActualisation", "description"]


def _label(text: str) -> Column:
    return F.lower(strip_ws(F.col(text)))


def _codes_by_label(codes: DataFrame, label: str, code: str) -> DataFrame:
    return codes.groupBy(_label("libelle").alias(label)).agg(F.min("code").alias(code))


def prepared_offers(offers: DataFrame, tables: CodeTables) -> DataFrame:
    """id, the ``VALUES`` and the whole ``offer`` of every landed version.

    If a commune or label has several codes, the smallest counts; what cannot be found is NULL.
    """
    of_department = tables.departments.groupBy(F.col("code").alias("department_code")).agg(F.min("region.code").alias("region_code"))
    places = tables.communes.groupBy(F.col("code").alias("_commune")).agg(F.min("codeDepartement").alias("department_code"))
    lookups = {
        "_commune": places.join(of_department, "department_code", "left"),
        "_nature": _codes_by_label(tables.labels("naturesContrats"), "_nature", "nature_code"),
        "_appellation": _codes_by_label(tables.labels("appellations"), "_appellation", "appellation_code"),
    }
    rows = offers.select(
        "id",
        annual_salary(F.col("salaire.libelle")).alias("annual_salary"),
        weekly_minutes(F.col("dureeTravailLibelle")).alias("weekly_minutes"),
        contract_months(F.col("typeContratLibelle")).alias("contract_months"),
        experience_band(F.col("experienceLibelle")).alias("experience_band"),
        F.col("lieuTravail.commune").alias("_commune"),
        _label("natureContrat").alias("_nature"),
        _label("appellationlibelle").alias("_appellation"),
        F.struct("*").alias("offer"),
    )
    for key, lookup in lookups.items():
        rows = rows.join(broadcast_if_small(lookup), key, "left")
    return rows.select("id", *VALUES, "offer")


def current_prepared(rows: DataFrame) -> DataFrame:
    """One row per id: its latest version. If several rows tie for it, each column takes their greatest value.

    Copies of a version are merged before versions are compared, both in every task before the shuffle, so an
    offer landed very often is never gathered.
    """
    version = [F.col(f"offer.{name}").alias(f"_{name}") for name in _VERSION]
    columns = [*VALUES, "offer"]
    versions = rows.groupBy("id", *version).agg(*[F.max(name).alias(name) for name in columns])
    latest = F.max(F.struct(*[f"_{name}" for name in _VERSION], *columns)).alias("_latest")
    return versions.groupBy("id").agg(latest).select("id", *[f"_latest.{name}" for name in columns])
