"""The history of offers: every version with the days on which it was valid.

An offer's state on a day is its row with the greatest ``dateActualisation`` (ties: greater description).
A new version begins on each day whose ``dateActualisation`` differs from the landed day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["id", "version", "valid_from", "valid_to", "dateActualisation"]


def offer_history(offers: DataFrame) -> DataFrame:
    """One row per id and version: the whole offer as first landed, ``valid_from`` and ``valid_to`` (excluded)."""
    return _versions(offers.withColumn("version", F.lit(None).cast("int")))


def extend_history(history: DataFrame, landed: DataFrame) -> DataFrame:
    """The history after more days, all later than those it holds. Open versions that a new day replaces
    are closed; closed ones stay as they are."""
    still_open = history.where(F.col("valid_to").isNull())
    begun = still_open.withColumn("snapshot_date", F.col("valid_from")).drop("valid_from", "valid_to")
    later = _versions(begun.unionByName(landed.withColumn("version", F.lit(None).cast("int"))))
    return history.where(F.col("valid_to").isNotNull()).unionByName(later)


def _versions(rows: DataFrame) -> DataFrame:
    # All windows start from the id, so one shuffle by id serves them.
    day = Window.partitionBy("id", "snapshot_date").orderBy(
        F.col("dateActualisation").desc_nulls_last(), F.col("description").desc_nulls_last()
    )
    days = Window.partitionBy("id").orderBy("snapshot_date")
    state = rows.repartition("id").withColumn("_row", F.row_number().over(day)).where(F.col("_row") == 1)
    same = F.col("dateActualisation").eqNullSafe(F.lag("dateActualisation").over(days))
    started = state.withColumn("_new", (F.row_number().over(days) == 1) | ~same).where(F.col("_new"))
    first = F.coalesce(F.first("version").over(days), F.lit(1))
    numbered = started.select(
        *[c for c in rows.columns if c not in ("version", "snapshot_date")],
        (first + F.row_number().over(days) - 1).cast("int").alias("version"),
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(days).alias("valid_to"),
    )
    return numbered
