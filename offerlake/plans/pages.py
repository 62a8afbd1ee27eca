"""Jobs over landed Adzuna search pages (``adzuna_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.json import is_kind
from offerlake.operators.normalize import normalize_adzuna
from offerlake.operators.pages import kept_offers, offer_listing, request_summary
from offerlake.plans.feeds import OUTPUT_COLUMNS
from offerlake.sources.sinks import write_json_lines
from offerlake.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "adzuna_pages")


def land_adzuna_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land the day snapshots in a fresh shared folder and list the offers kept by the paging rules.

    Columns: request_id, search_date, page, pos, offer_id.
    """
    from offerlake.session import work_dir

    pages = _pages(spark, root)
    write_adzuna_snapshots(pages, work_dir(spark, "adzuna_snapshots"))
    return offer_listing(pages)


def adzuna_request_summary(spark: SparkSession, root: str) -> DataFrame:
    return request_summary(_pages(spark, root))


def normalize_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept offers normalized as Adzuna records; the day is the request's search_date."""
    offers = kept_offers(_pages(spark, root)).where(is_kind(F.col("rec"), "object"))
    return normalize_adzuna(offers.withColumn("snapshot_date", F.col("search_date"))).select(*OUTPUT_COLUMNS)


def write_adzuna_snapshots(pages: DataFrame, out: str) -> DataFrame:
    """Write one raw JSON Lines snapshot per search_date, offers in request and page order.

    Range partitioning on (day, request, page, pos) keeps each part file in
    order and splits a large day over several files. Returns offers kept per request.
    """
    offers = kept_offers(pages)
    ordered = offers.repartitionByRange("search_date", "request_id", "page", "pos").sortWithinPartitions(
        "search_date", "request_id", "page", "pos"
    )
    write_json_lines(ordered.select("search_date", F.to_json("rec").alias("value")), out, "search_date")
    # Days searched but left with no kept offer are replaced by an empty folder (one row per day).
    days = pages.select("search_date").distinct().join(offers.select("search_date").distinct(), "search_date", "left_anti")
    spark = pages.sparkSession
    for row in days.collect():
        spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{out}/search_date={row['search_date']}")
    return offers.groupBy("request_id").agg(F.count(F.lit(1)).alias("offers_kept"))
