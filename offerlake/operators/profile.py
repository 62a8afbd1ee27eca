"""Profiling of the landed feeds: field kinds, missingness, distinct values, counts.

All profiles are aggregations with map-side partial aggregation; a top-level
key is exploded per record, so the work grows with the records and the number
of groups stays bounded by the number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.json import json_kind, object_entries


def explore_records(recs: DataFrame) -> DataFrame:
    """Per source and top-level key of object records: kinds, missing_pct, rank.

    ``missing_pct`` is 100 × records where the key is absent or null over the
    source's records (``""``, ``[]`` and ``{}`` are present); ranked by the
    unrounded value descending, ties by field, then rounded half to even.
    """
    totals = recs.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    entries = recs.select("source", F.explode(object_entries(F.col("rec"))).alias("field", "value"))
    kinds = entries.select("source", "field", json_kind(F.col("value")).alias("kind"))
    per_key = kinds.groupBy("source", "field").agg(
        F.count_if(F.col("kind") != "null").alias("_present"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("kinds"),
    )
    joined = per_key.join(F.broadcast(totals), "source")
    pct = F.lit(100.0) * (F.col("_n") - F.col("_present")) / F.col("_n")
    ranked = joined.withColumn("_pct", pct).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("source").orderBy(F.col("_pct").desc(), F.col("field").asc())).cast("int"),
    )
    return ranked.select("source", "field", "kinds", F.bround("_pct", 2).alias("missing_pct"), "rank")


def missing_ratio(df: DataFrame) -> DataFrame:
    """For a typed frame: percentage of NULLs per column (column, missing_pct), one pass."""
    n = F.count(F.lit(1))
    aggs = [(F.lit(100.0) * F.count_if(F.col(c).isNull()) / n).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column", "missing_pct")


def rank_missing(profile: DataFrame, value: str = "missing_pct", key: str = "column") -> DataFrame:
    """Sort by the unrounded ratio descending, then round to 2 places half to even."""
    return profile.orderBy(F.col(value).desc(), F.col(key)).withColumn(value, F.bround(value, 2))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()
