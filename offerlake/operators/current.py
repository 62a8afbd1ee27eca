"""Current offers: one row per France Travail offer id, the latest landed version.

The offer lake holds every landed version of an offer. The current version of
an id is the one with the latest ``snapshot_date``, ties broken by the greater
``dateActualisation`` text, then the greater ``description`` (NULL lowest).

Two forms:

* ``current_offers`` keeps whole rows (a window ranked per id; Spark plans it
  as one shuffle by id, and only the columns used downstream travel);
* ``current_summary`` keeps the bookkeeping columns and is *mergeable*: the
  summary of a union equals the merge of the summaries, which is what makes
  the incremental upsert (batch by batch, in any split) equal the full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def version_order() -> list:
    """Newest version first: snapshot_date, then dateActualisation, then description."""
    return [
        F.col("snapshot_date").desc_nulls_last(),
        F.col("dateActualisation").desc_nulls_last(),
        F.col("description").desc_nulls_last(),
    ]


def current_offers(offers: DataFrame) -> DataFrame:
    """Whole current rows of the offer lake, one per id."""
    w = Window.partitionBy("id").orderBy(*version_order())
    return offers.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_places(offers: DataFrame) -> DataFrame:
    """id, commune, latitude and longitude of every current offer; among equal versions the greatest place counts."""
    version = ("snapshot_date", "dateActualisation", "description")
    place = ("commune", "latitude", "longitude")
    latest = F.max(F.struct(*version, *[f"lieuTravail.{name}" for name in place])).alias("_latest")
    return offers.groupBy("id").agg(latest).select("id", *[f"_latest.{name}" for name in place])


SUMMARY_COLUMNS = ["id", "first_snapshot_date", "last_snapshot_date", "dateActualisation", "n_rows"]


def version_partials(offers: DataFrame) -> DataFrame:
    """Per-id partial summary of some versions; merge partials with ``merge_summaries``.

    ``_winner`` orders versions as the current-offer rule does (struct order,
    NULL lowest), so the maximum is the current version.
    """
    winner = F.struct(
        F.col("snapshot_date").alias("snapshot_date"),
        F.col("dateActualisation").alias("dateActualisation"),
        F.col("description").alias("description"),
    )
    return offers.groupBy("id").agg(
        F.min("snapshot_date").alias("first_snapshot_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(winner).alias("_winner"),
    )


def merge_summaries(*partials: DataFrame) -> DataFrame:
    """Merge partial summaries (an associative, commutative combine per id)."""
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    return union.groupBy("id").agg(
        F.min("first_snapshot_date").alias("first_snapshot_date"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.max("_winner").alias("_winner"),
    )


def finish_summary(partials: DataFrame) -> DataFrame:
    """The public current-offers summary from merged partials."""
    return partials.select(
        "id",
        "first_snapshot_date",
        F.col("_winner.snapshot_date").alias("last_snapshot_date"),
        F.col("_winner.dateActualisation").alias("dateActualisation"),
        "n_rows",
    )


def current_summary(offers: DataFrame) -> DataFrame:
    """id, first_snapshot_date, last_snapshot_date, dateActualisation, n_rows."""
    return finish_summary(version_partials(offers))
