"""The normalized table kept right while landed files are written again in place.

A stream of file writes may bring a path several times; the latest write replaces the whole file. Every
micro-batch logs its writes and their normalized rows, then the days it touches are built anew from the log and
replace their partitions, also when no rows are left. Other days are not read. What a day holds depends only on
the writes logged so far, so batch boundaries, restarts and reruns never change it.

Under the table's folder, ``writes`` logs one small row for each write, ``rows`` the normalized rows of every write
by day, and ``normalized`` is the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerlake.operators.joins import broadcast_if_small
from offerlake.operators.normalize import NORMALIZED_SCHEMA, normalize_files
from offerlake.sources import raw as R
from offerlake.sources.sinks import write_day_partitioned
from offerlake.streaming.jobs import RAW_FILES_SCHEMA

#: Landed files, and which of two writes at the same instant is the later one (the greater).
FILE_WRITES_SCHEMA = T.StructType([*RAW_FILES_SCHEMA.fields, T.StructField("rewrite", T.IntegerType())])
_WRITE = ["path", "landed_at", "rewrite"]
_WRITES = "path string, landed_at timestamp, rewrite int, source string, snapshot_date date, problem string, batch bigint"
_OUTPUT = [f.name for f in NORMALIZED_SCHEMA.fields]


def _log(batch: DataFrame, batch_id: int, table: str) -> None:
    """Log a batch's writes and rows in folders of its own, which a repeated batch writes again."""
    once = batch.dropDuplicates(_WRITE)
    writes = R.parse_files(once.withColumn("path", F.struct(*_WRITE)))
    writes.select("path.*", "source", "snapshot_date", "problem").write.mode("overwrite").parquet(f"{table}/writes/batch={batch_id}")
    # The path column carries the whole write through the normalization.
    rows = normalize_files(once.withColumn("path", F.struct(*_WRITE)), keep=("path",))
    rows.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{table}/rows/batch={batch_id}")


def latest_writes(spark: SparkSession, table: str) -> DataFrame:
    """The write of every path that counts: path, landed_at, rewrite, source, snapshot_date, problem, batch."""
    writes = spark.read.schema(_WRITES).parquet(f"{table}/writes")
    columns = ["landed_at", "rewrite", "batch", "source", "snapshot_date", "problem"]
    return writes.groupBy("path").agg(F.max(F.struct(*columns)).alias("w")).select("path", "w.*")


def start_normalized_replace(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``<table>/normalized`` at the rows of the files as last written.

    ``stream`` has the columns of ``FILE_WRITES_SCHEMA``. Copies of a write count once.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _log(batch, batch_id, table)
        writes = spark.read.schema(_WRITES).parquet(f"{table}/writes")
        paths = broadcast_if_small(writes.where(F.col("batch") == batch_id).select("path").distinct())
        # An earlier write of a path may have been of another day.
        touched = writes.join(paths, "path", "left_semi").select("snapshot_date").distinct()
        days = [row["snapshot_date"] for row in touched.collect()]
        if not days:
            return
        rows_schema = T.StructType(
            [
                *[f for f in NORMALIZED_SCHEMA.fields if f.name != "snapshot_date"],
                T.StructField("path", T.StructType([f for f in FILE_WRITES_SCHEMA.fields if f.name in _WRITE])),
                T.StructField("batch", T.LongType()),
                T.StructField("snapshot_date", T.DateType()),
            ]
        )
        rows = spark.read.schema(rows_schema).parquet(f"{table}/rows").where(F.col("snapshot_date").isin(days))
        counts = latest_writes(spark, table).where(F.col("snapshot_date").isin(days)).select(*_WRITE, "batch")
        current = (
            rows.withColumns({"_path": F.col("path.path"), "landed_at": F.col("path.landed_at"), "rewrite": F.col("path.rewrite")})
            .drop("path")
            .withColumnRenamed("_path", "path")
            .join(broadcast_if_small(counts), [*_WRITE, "batch"], "left_semi")
            .select(*_OUTPUT)
        )
        covered = spark.createDataFrame([(day,) for day in days], "snapshot_date date")
        write_day_partitioned(current, f"{table}/normalized", "parquet", "snapshot_date", covered=covered)

    return stream.writeStream.foreachBatch(replace).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_replaced(spark: SparkSession, table: str) -> DataFrame:
    """The normalized table that ``start_normalized_replace`` keeps."""
    return spark.read.schema(NORMALIZED_SCHEMA).parquet(f"{table}/normalized").select(*_OUTPUT)


def unreadable_files(spark: SparkSession, table: str) -> DataFrame:
    """The files whose latest write cannot be read as a snapshot: path, source, problem."""
    return latest_writes(spark, table).where("problem is not null").select("path", "source", "problem")
