"""Jobs that validate landed records against the offer contracts and the code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import strip_ws
from offerlake.operators.contracts import (
    ADZUNA_OFFER,
    CODE_TABLE_FIELDS,
    CODE_TABLE_NESTED,
    FT_FULL_OFFER,
    FT_LIGHT_OFFER,
    Contract,
)
from offerlake.operators.validate import checked_typed, rejects, with_errors
from offerlake.sources import raw as R
from offerlake.sources.sinks import write_clean_csv
from offerlake.sources.tables import read_table

# The contract each feed's clean export is validated against.
FEED_CONTRACTS = {R.ADZUNA: ADZUNA_OFFER, R.FRANCE_TRAVAIL: FT_LIGHT_OFFER}


def _recs(spark: SparkSession, root: str, source: str) -> DataFrame:
    return R.records(read_table(spark, root, "raw_files"), source)


def clean_records(recs: DataFrame, contract: Contract) -> DataFrame:
    """Valid records typed in declared order, with path, pos and snapshot_date."""
    typed = checked_typed(recs, contract, keep=("path", F.col("pos").cast("int").alias("pos"), "snapshot_date"))
    return typed.where(F.size("errors") == 0).drop("errors")


def clean_adzuna_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return clean_records(_recs(spark, root, R.ADZUNA), ADZUNA_OFFER).drop("snapshot_date")


def clean_ft_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return clean_records(_recs(spark, root, R.FRANCE_TRAVAIL), FT_LIGHT_OFFER).drop("snapshot_date")


def export_clean(raw: DataFrame, source: str, out: str) -> DataFrame:
    """Write one clean CSV per day (BOM, header, nested values as JSON); return records read and valid per file."""
    recs = R.records(raw, source)
    contract = FEED_CONTRACTS[source]
    write_clean_csv(clean_records(recs, contract).drop("path", "pos"), out, covered=raw.where(F.col("source") == source))
    return per_file_counts(recs, contract)


def per_file_counts(recs: DataFrame, contract: Contract) -> DataFrame:
    checked = with_errors(recs, contract)
    return checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_read"), F.count_if(F.size("errors") == 0).alias("n_valid")
    )


def adzuna_validation_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejects(_recs(spark, root, R.ADZUNA), ADZUNA_OFFER)


def ft_light_validation_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejects(_recs(spark, root, R.FRANCE_TRAVAIL), FT_LIGHT_OFFER)


def ft_full_validation_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejects(_recs(spark, root, R.FRANCE_TRAVAIL), FT_FULL_OFFER)


def validate_ft_full(spark: SparkSession, root: str) -> DataFrame:
    """FT records passing the full contract, key fields typed and stripped."""
    typed = checked_typed(
        _recs(spark, root, R.FRANCE_TRAVAIL), FT_FULL_OFFER, keep=("path", F.col("pos").cast("int").alias("pos"))
    )
    valid = typed.where(F.size("errors") == 0)
    return valid.select(
        "path",
        "pos",
        "id",
        "intitule",
        F.col("dateCreation").alias("date_creation"),
        F.col("dateActualisation").alias("date_actualisation"),
        F.col("nombrePostes").alias("nombre_postes"),
        F.col("lieuTravail.libelle").alias("lieu_libelle"),
        F.col("origineOffre.origine").alias("origine"),
    )


def rejects_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failures per contract, field and error, and the records they are in.

    A record fails a field at most once, so both counts are the same.
    """
    raw = read_table(spark, root, "raw_files")
    adz = R.records(raw, R.ADZUNA)
    ft = R.records(raw, R.FRANCE_TRAVAIL)
    parts = [
        rejects(adz, ADZUNA_OFFER).withColumn("contract", F.lit("adzuna")),
        rejects(ft, FT_LIGHT_OFFER).withColumn("contract", F.lit("ft_light")),
        rejects(ft, FT_FULL_OFFER).withColumn("contract", F.lit("ft_full")),
    ]
    allr = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allr.groupBy("contract", "field", "error").agg(
        F.count(F.lit(1)).alias("n_failures"), F.count(F.lit(1)).alias("n_records")
    )


def count_rows(raw: DataFrame) -> DataFrame:
    """One row per record (1 read, 1 if valid) and one zero row per file, for summing per day.

    Summing these rows per (source, snapshot_date) gives the read and valid
    counts, days whose files hold no record included; the same plan runs on a
    stream (a running aggregate) and on a table.
    """
    parts = []
    for source, contract in FEED_CONTRACTS.items():
        checked = with_errors(R.records(raw, source), contract)
        parts.append(
            checked.select(
                "source",
                "snapshot_date",
                F.lit(1).alias("r"),
                F.when(F.size("errors") == 0, 1).otherwise(0).alias("v"),
            )
        )
    files = raw.select("source", "snapshot_date", F.lit(0).alias("r"), F.lit(0).alias("v"))
    return parts[0].unionByName(parts[1]).unionByName(files)


def feed_counts(raw: DataFrame) -> DataFrame:
    """Records read and valid per (source, snapshot_date), each feed against its clean contract."""
    return count_rows(raw).groupBy("source", "snapshot_date").agg(
        F.sum("r").cast("bigint").alias("n_read"), F.sum("v").cast("bigint").alias("n_valid")
    )


def offer_counts(spark: SparkSession, root: str) -> DataFrame:
    return feed_counts(read_table(spark, root, "raw_files"))


def approx_salary_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of salary_min of valid Adzuna offers per category.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy) and returns values that occur in the group.
    """
    clean = clean_adzuna_snapshots(spark, root).where(F.col("salary_min").isNotNull())
    q = F.percentile_approx("salary_min", [0.5, 0.9], accuracy)
    agg = clean.groupBy(F.col("category.label").alias("label")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("label", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def validate_code_tables(spark: SparkSession, root: str) -> DataFrame:
    """Null fields of the code tables (after stripping white space): table_name, code, field, error."""
    parts = []
    for table, fields in CODE_TABLE_FIELDS.items():
        df = read_table(spark, root, table)
        checks = [
            F.when(strip_ws(F.col(f)).isNull(), F.struct(F.lit(f).alias("field"), F.lit("null").alias("error")))
            for f in fields
        ]
        for parent, kids in CODE_TABLE_NESTED.get(table, {}).items():
            for k in kids:
                checks.append(
                    F.when(
                        F.col(parent).isNotNull() & strip_ws(F.col(f"{parent}.{k}")).isNull(),
                        F.struct(F.lit(f"{parent}.{k}").alias("field"), F.lit("null").alias("error")),
                    )
                )
        errs = df.select(F.col("code"), F.array_compact(F.array(*checks)).alias("e"))
        parts.append(errs.select(F.lit(table).alias("table_name"), "code", F.inline("e")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
