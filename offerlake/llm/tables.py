"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, computed once, written under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs no step before them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_texts(spark: SparkSession) -> None:
    """Hand Python workers a few MB of texts at a time, however many rows or however long these are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
