"""Parquet tables: those of the offer lake, read by name, and results saved for later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new folder and read them back, so that later steps share one computed copy."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
