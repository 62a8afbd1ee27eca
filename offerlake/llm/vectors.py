"""Shared steps of the embedding operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector) that can be compared.

    Left out are vectors that are NULL, all zero, hold a NULL or non-finite component, or differ in
    length from most others.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(key).isNotNull() & finite & some).select(
        F.col(key).alias("id"), F.col(vector).alias("vector")
    )
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes["n"] if sizes else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of doubles."""
    return np.array(vectors.tolist(), dtype=float)


def sample_rows(rows: DataFrame, size: int) -> np.ndarray:
    """About ``size`` of the vectors, chosen by the hash of their ids; all of a smaller table."""
    total = max(rows.count(), 1)
    limit = int(size / total * (1 << 30)) + 1
    taken = rows.where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 30)) < limit)
    return matrix(taken.orderBy("id").select("vector").toPandas()["vector"])
