"""Jobs over the landed snapshot files (``raw_files``): normalize, scan, profile, merge."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions.json import as_string, field, id_text
from offerlake.functions.labels import parse_iso_utc
from offerlake.operators.normalize import NORMALIZED_COLUMNS, normalize_files
from offerlake.operators.profile import explore_records
from offerlake.sources import raw as R
from offerlake.sources.landing import read_landing
from offerlake.sources.sinks import read_normalized_csv, write_day_partitioned, write_json_lines, write_normalized_csv
from offerlake.sources.tables import read_table

OUTPUT_COLUMNS = NORMALIZED_COLUMNS + ["snapshot_date"]
REPORT_SCHEMA = "path string, source string, snapshot_date date, problem string, n_offers bigint"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_files")


# ------------------------------------------------------------------ the daily normalization


def daily_offers(spark: SparkSession, root: str) -> DataFrame:
    """Every object record of every landed file, normalized to the 11 columns plus its day."""
    return normalize_files(_raw(spark, root)).select(*OUTPUT_COLUMNS)


def daily_offers_compat(spark: SparkSession, root: str) -> DataFrame:
    """daily_offers with the historical location quirks."""
    return normalize_files(_raw(spark, root), compat=True).select(*OUTPUT_COLUMNS)


def files_of_day(raw: DataFrame, day: str) -> DataFrame:
    """The files of one snapshot day, picked by their file name."""
    names = [f"{s}_results_{day}.json" for s in R.SOURCES]
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col("path").endswith(n)
    return raw.where(cond)


def offers_of_day(spark: SparkSession, root: str, day: str = "2026-03-16") -> DataFrame:
    """The per-day run: write the day's normalized CSV (replacing an earlier run) and return its rows.

    Only files whose name carries the day are read; the file-name filter runs
    before any JSON is parsed.
    """
    from offerlake.session import work_dir

    raw_day = files_of_day(_raw(spark, root), day)
    run_daily_batch(raw_day, work_dir(spark, "normalized_csv"))
    return normalize_files(raw_day).select(*OUTPUT_COLUMNS)


def run_daily_batch(raw: DataFrame, out: str, compat: bool = False) -> DataFrame:
    """The daily batch: write the normalized CSV per day and return the run report.

    Days present in ``raw`` are replaced; the report names every file that
    could not be read (path, source, problem).
    """
    write_normalized_csv(normalize_files(raw, compat).select(*OUTPUT_COLUMNS), out, covered=raw)
    return R.corrupt_files(raw)


def normalize_landing(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The daily batch over a landing folder: the normalized CSV of every day, and a report on every file.

    Under ``out``, ``normalized`` holds a folder for each day and ``report`` one for each day's files; a rerun
    replaces both for the days that it finds files of. Returns the report: path, source, snapshot_date, problem
    (NULL if the file is fine) and n_offers.
    """
    raw = read_landing(spark, folder)
    write_normalized_csv(normalize_files(raw).select(*OUTPUT_COLUMNS), f"{out}/normalized", covered=raw)
    write_day_partitioned(R.file_report(raw), f"{out}/report", "parquet", "snapshot_date")
    return read_report(spark, out)


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The saved report of ``normalize_landing``."""
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report")
    return report.select("path", "source", "snapshot_date", "problem", "n_offers")


def normalized_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the normalized CSV into a fresh shared folder and read it back typed."""
    from offerlake.session import work_dir

    out = work_dir(spark, "normalized_csv")
    run_daily_batch(_raw(spark, root), out)
    return read_normalized_csv(spark, out).select(*OUTPUT_COLUMNS)


def parse_offer_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Creation-date text of the normalized offers as UTC timestamps (ISO 8601 with a zone)."""
    d = daily_offers(spark, root)
    return d.select("source", "id", "date_creation", parse_iso_utc(F.col("date_creation")).alias("created_at"))


def contract_mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    d = daily_offers(spark, root)
    return d.groupBy("source", "contract_type").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_companies_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per day (1% relative standard deviation)."""
    d = daily_offers(spark, root)
    return d.groupBy("snapshot_date").agg(
        F.approx_count_distinct("company", rsd).cast("double").alias("n_companies_est")
    )


def new_offers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids seen per source and day, and those seen for the first time.

    Days per (source, id) are collected as a set (bounded by the number of
    days), deduplicated map-side, so each id is shuffled once.
    """
    d = daily_offers(spark, root).where(F.col("id").isNotNull())
    per_id = d.groupBy("source", "id").agg(F.collect_set("snapshot_date").alias("days"))
    per_day = per_id.select(
        "source", F.explode("days").alias("snapshot_date"), (F.array_min("days")).alias("first_day")
    )
    return per_day.groupBy("source", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_seen"),
        F.count_if(F.col("snapshot_date") == F.col("first_day")).alias("n_new"),
    )


# ------------------------------------------------------------------ snapshot merge (upsert by source, id)

MERGE_WINNER_FIELDS = ["title", "company", "contract_type", "date_creation"]


def snapshot_partials(normalized: DataFrame) -> DataFrame:
    """Per (source, id) partial merge state of some normalized rows (with provenance).

    The winner is the row with the latest snapshot_date, then landed_at, then
    path, then position: the maximum of that struct. Partials merge with
    ``merge_snapshot_partials`` in any order and any grouping of days.
    """
    winner = F.struct(
        "snapshot_date", "landed_at", "path", "pos", *[F.col(c) for c in MERGE_WINNER_FIELDS]
    )
    return (
        normalized.where(F.col("id").isNotNull())
        .groupBy("source", "id")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(winner).alias("_winner"),
        )
    )


def merge_snapshot_partials(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("source", "id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.max("_winner").alias("_winner"),
    )
    return merged


def finish_snapshot_merge(merged: DataFrame) -> DataFrame:
    return merged.select(
        "source", "id", "first_seen", "last_seen", "n_rows", *[F.col(f"_winner.{c}").alias(c) for c in MERGE_WINNER_FIELDS]
    )


def merge_day_into(raw_day: DataFrame, table: str) -> None:
    """Upsert one day's files into the merge table at ``table``.

    The table keeps one partial per (source, id, merged day) partitioned by
    day: merging a day overwrites only that day's partials, so rerunning a day
    changes nothing and days merged in any order give the same table. Read it
    with ``read_merged``.
    """
    parts = (
        normalize_files(raw_day, keep=("path", "pos", "landed_at"))
        .where(F.col("id").isNotNull())
        .withColumn("merged_day", F.col("snapshot_date"))
    )
    winner = F.struct("snapshot_date", "landed_at", "path", "pos", *MERGE_WINNER_FIELDS)
    partials = parts.groupBy("merged_day", "source", "id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(winner).alias("_winner"),
    )
    covered = raw_day.select(F.col("snapshot_date").alias("merged_day"))
    write_day_partitioned(partials, table, "parquet", "merged_day", covered=covered)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    return finish_snapshot_merge(merge_snapshot_partials(spark.read.parquet(table).drop("merged_day")))


def merge_offer_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (source, id) over all days, latest snapshot winning."""
    norm = normalize_files(_raw(spark, root), keep=("path", "pos", "landed_at"))
    return finish_snapshot_merge(merge_snapshot_partials(snapshot_partials(norm)))


# ------------------------------------------------------------------ scans and file checks


def scan_adzuna_records(spark: SparkSession, root: str) -> DataFrame:
    return R.record_listing(_raw(spark, root), R.ADZUNA)


def scan_ft_records(spark: SparkSession, root: str) -> DataFrame:
    return R.record_listing(_raw(spark, root), R.FRANCE_TRAVAIL)


def corrupt_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return R.corrupt_files(_raw(spark, root))


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Files, unreadable files and offers per source and calendar day, next to the week before's mean."""
    return daily_feed_health(_raw(spark, root))


def daily_feed_health(raw: DataFrame, usual_days: int = 7) -> DataFrame:
    """One row per source and day of the whole span, days without a file included.

    ``usual_offers`` is the mean over up to ``usual_days`` days before; NULL on the first day.
    """
    landed = raw.select("source", "snapshot_date")
    span = landed.agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    every_day = F.sequence(span.select("first").scalar(), span.select("last").scalar())
    calendar = landed.select("source").distinct().select("source", F.explode(every_day).alias("day"))

    def tally(rows: DataFrame, n_files: int, n_corrupt: Column, n_offers: int) -> DataFrame:
        return rows.select(
            "source",
            F.col("snapshot_date").alias("day"),
            F.lit(n_files).alias("f"),
            n_corrupt.cast("int").alias("c"),
            F.lit(n_offers).alias("o"),
        )

    files = tally(R.parse_files(raw), 1, F.col("problem").isNotNull(), 0)
    offers = tally(R.records(raw), 0, F.lit(0), 1)
    per_day = files.unionByName(offers).groupBy("source", "day").agg(
        F.sum("f").alias("n_files"), F.sum("c").alias("n_corrupt"), F.sum("o").alias("n_offers")
    )
    before = Window.partitionBy("source").orderBy("day").rowsBetween(-usual_days, -1)
    return (
        calendar.join(per_day, ["source", "day"], "left")
        .fillna(0, ["n_files", "n_corrupt", "n_offers"])
        .withColumn("usual_offers", F.avg("n_offers").over(before))
    )


def profile_envelope_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.envelope_keys(_raw(spark, root))


def scan_facets(spark: SparkSession, root: str) -> DataFrame:
    return R.facets(_raw(spark, root))


def landed_file_counts(raw: DataFrame) -> DataFrame:
    """Per (source, day): files, records (Adzuna elements; one per parsable FT envelope), unparsable files."""
    files = R.parse_files(raw)
    unparsable = F.col("problem").eqNullSafe("unparsable")
    n_rec = (
        F.when(unparsable, F.lit(0))
        .when(F.col("source") == R.ADZUNA, F.coalesce(F.size(R.adzuna_items(F.col("doc"), F.col("large"))), F.lit(0)))
        .otherwise(F.lit(1))
    )
    return files.groupBy("source", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.when(n_rec < 0, 0).otherwise(n_rec)).cast("bigint").alias("n_records"),
        F.count_if(unparsable).alias("n_unparsable"),
    )


def land_raw_records(raw: DataFrame) -> DataFrame:
    """Records to land as JSON Lines: Adzuna elements, or whole FT envelopes (facets survive)."""
    adz = R.records(raw, R.ADZUNA).select("source", "snapshot_date", "path", "pos", F.to_json("rec").alias("value"))
    ft = (
        R.parse_files(raw.where(F.col("source") == R.FRANCE_TRAVAIL))
        .where(~F.col("problem").eqNullSafe("unparsable"))
        .select(
            "source",
            "snapshot_date",
            "path",
            F.lit(0).cast("int").alias("pos"),
            F.when(F.col("doc").isNull(), F.col("large_text")).otherwise(F.to_json("doc")).alias("value"),
        )
    )
    return adz.unionByName(ft)


def write_raw_snapshots(raw: DataFrame, out: str) -> DataFrame:
    """Land every day's records as JSON Lines under ``out/source=<s>/snapshot_date=<d>``.

    A rerun replaces each day it covers, even a day left with zero records.
    Returns the per-day counts; unparsable files are reported by
    ``corrupt_files``.
    """
    recs = land_raw_records(raw)
    ordered = recs.repartitionByRange("source", "snapshot_date", "path", "pos").sortWithinPartitions(
        "source", "snapshot_date", "path", "pos"
    )
    write_json_lines(ordered.select("source", "snapshot_date", "value"), out, "snapshot_date", ("source",), covered=raw)
    return landed_file_counts(raw)


def land_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land every day's records as JSON Lines in a fresh shared folder; per (source, day) counts."""
    from offerlake.session import work_dir

    return write_raw_snapshots(_raw(spark, root), work_dir(spark, "raw_snapshots"))


def distinct_contract_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw Adzuna contract types (JSON strings as sent), NULL for absent and null."""
    recs = R.object_records(_raw(spark, root), R.ADZUNA)
    return recs.select(as_string(field(F.col("rec"), "contract_type")).alias("contract_type")).distinct()


def explore_feeds(spark: SparkSession, root: str) -> DataFrame:
    return explore_records(R.object_records(_raw(spark, root)))


# ------------------------------------------------------------------ duplicates and provider facets


def _canonical(value: str | None) -> str | None:
    """Key order ignored, numbers by value, strings exactly."""
    if value is None:
        return None

    def norm(x):
        if isinstance(x, dict):
            return {k: norm(v) for k, v in x.items()}
        if isinstance(x, list):
            return [norm(v) for v in x]
        if isinstance(x, bool) or x is None or isinstance(x, str):
            return x
        d = Decimal(str(x)).normalize()
        return {"$num": format(d, "f") if d == d.to_integral_value() else str(d)}

    return json.dumps(norm(json.loads(value, parse_float=Decimal, parse_int=Decimal)), sort_keys=True, ensure_ascii=False)


@F.pandas_udf(T.StringType())
def canonical_json(values: pd.Series) -> pd.Series:
    return values.map(_canonical)


def duplicate_offer_records(spark: SparkSession, root: str) -> DataFrame:
    """Offers found in two or more records, with copies counted by file and by distinct content.

    Only the records of repeated ids reach the (Arrow-batched) canonical-JSON
    helper: repeated keys are found first with a map-side pre-aggregated count.
    """
    recs = R.object_records(_raw(spark, root)).select(
        "source", "path", id_text(field(F.col("rec"), "id")).alias("offer_id"), "rec"
    ).where(F.col("offer_id").isNotNull())
    repeated = recs.groupBy("source", "offer_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").drop("n")
    dup = recs.join(repeated, ["source", "offer_id"], "left_semi")
    canon = dup.select("source", "offer_id", "path", canonical_json(F.to_json("rec")).alias("canon"))
    return canon.groupBy("source", "offer_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("path").alias("n_files"),
        F.count_distinct(F.xxhash64("canon"), F.length("canon")).alias("n_variants"),
    )


# Provider facet names and the offer field each counts.
FACET_FIELDS = {
    "typeContrat": "typeContrat",
    "experience": "experienceExige",
    "qualification": "qualificationCode",
    "natureContrat": "natureContrat",
}


def provider_facet_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Provider facet counts of each FT envelope next to the counts of the offers it holds."""
    raw = _raw(spark, root)
    provider = (
        R.facets(raw)
        .where(F.col("filtre").isin(*FACET_FIELDS))
        .groupBy("path", "filtre", F.col("valeur_possible").alias("valeur"))
        .agg(F.sum("nb_resultats").cast("bigint").alias("provider_n"))
    )
    recs = R.object_records(raw, R.FRANCE_TRAVAIL)
    values = recs.select(
        "path",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("filtre"), as_string(field(F.col("rec"), col)).alias("valeur"))
                    for name, col in FACET_FIELDS.items()
                ]
            )
        ).alias("f"),
    ).select("path", "f.filtre", "f.valeur")
    in_file = values.where(F.col("valeur").isNotNull()).groupBy("path", "filtre", "valeur").agg(
        F.count(F.lit(1)).alias("file_n")
    )
    joined = provider.join(in_file, ["path", "filtre", "valeur"], "full_outer")
    return joined.select("path", "filtre", "valeur", "provider_n", F.coalesce("file_n", F.lit(0)).alias("file_n"))


