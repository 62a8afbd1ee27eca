"""Assemble landed Adzuna search pages into snapshot offers.

Pages of one search request are fetched in parallel, so pages past a failure
or past the reported total land too. Assembly keeps, per request and in page
order, pages 1 to ``max_pages`` until:

* a page number is missing (``exhausted``);
* a page is refused: status other than 200 or a body that is not JSON (``status``);
* after a kept page, the running number of offers reaches that page's
  ``count`` (absent count is 0) (``count``);
* page ``max_pages`` was kept (``max_pages``).

The rules are running aggregates over a window per request ordered by page:
one shuffle by request id, with small groups (a request has a few pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.json import array_items, field, id_text, is_kind, whole_document

MAX_PAGES = 5


def page_flags(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Each landed page with ``kept``, ``n_offers``, ``count_reached`` and its parsed ``doc``."""
    doc = whole_document(F.col("body"))
    parsed = pages.select("request_id", "search_date", "page", "status", doc.alias("doc"))
    results = F.coalesce(array_items(field(F.col("doc"), "results")), F.array().cast("array<variant>"))
    ok = (F.col("status") == 200) & F.col("doc").isNotNull()
    flagged = parsed.select(
        "*",
        ok.alias("ok"),
        F.size(F.when(ok, results)).alias("n_offers"),
        F.coalesce(F.try_variant_get(F.col("doc"), "$.count", "bigint"), F.lit(0)).alias("count"),
    )
    w = Window.partitionBy("request_id").orderBy("page")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    running = F.sum(F.when(F.col("ok"), F.col("n_offers")).otherwise(0)).over(upto)
    out = flagged.select(
        "*",
        (F.row_number().over(w) == F.col("page")).alias("contiguous"),
        F.bool_and("ok").over(upto).alias("ok_so_far"),
        (running >= F.col("count")).alias("count_reached"),
    )
    stopped_before = F.coalesce(F.bool_or("count_reached").over(before), F.lit(False))
    kept = (
        F.col("contiguous") & (F.col("page") <= max_pages) & F.col("ok_so_far") & ~stopped_before
    )
    return out.withColumn("kept", kept)


def kept_offers(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per offer element of a kept page: request_id, search_date, page, pos, rec."""
    flags = page_flags(pages, max_pages).where("kept")
    items = array_items(field(F.col("doc"), "results"))
    return flags.select("request_id", "search_date", "page", F.posexplode(items).alias("pos", "rec"))


def offer_listing(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """request_id, search_date, page, pos, offer_id of every kept offer."""
    offers = kept_offers(pages, max_pages)
    oid = F.when(is_kind(F.col("rec"), "object"), id_text(field(F.col("rec"), "id")))
    return offers.select("request_id", "search_date", "page", F.col("pos").cast("int").alias("pos"), oid.alias("offer_id"))


def request_summary(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per request: pages landed and kept, offers kept, and why assembly stopped."""
    flags = page_flags(pages, max_pages)
    per_request = flags.groupBy("request_id").agg(
        F.min("search_date").alias("search_date"),
        F.count(F.lit(1)).alias("pages_landed"),
        F.count_if("kept").alias("pages_kept"),
        F.sum(F.when(F.col("kept"), F.col("n_offers")).otherwise(0)).cast("bigint").alias("offers_kept"),
        F.max(F.when(F.col("kept"), F.col("page"))).alias("_last_kept"),
        F.max(F.when(F.col("kept") & F.col("count_reached"), F.col("page"))).alias("_count_page"),
        F.collect_set("page").alias("_pages"),
    )
    last = F.coalesce(F.col("_last_kept"), F.lit(0))
    reason = (
        F.when(F.col("_count_page").isNotNull(), F.lit("count"))
        .when(last >= max_pages, F.lit("max_pages"))
        .when(F.array_contains(F.col("_pages"), last + 1), F.lit("status"))
        .otherwise(F.lit("exhausted"))
    )
    return per_request.select(
        "request_id", "search_date", "pages_landed", "pages_kept", "offers_kept", reason.alias("stop_reason")
    )
