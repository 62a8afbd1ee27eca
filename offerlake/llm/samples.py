"""Reproducible samples of bounded size, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.joins import broadcast_if_small

_RANGE = 1 << 30


def sample_per_group(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """About ``size`` rows of each group, all of a smaller one; the same rows on every run.

    A row is taken by the hash of its key, so the expected number is the bound and no group is
    gathered or sorted. Rows without a group are left out.
    """
    rows = rows.where(F.col(group).isNotNull())
    limits = rows.groupBy(F.col(group).alias("_group")).agg(
        F.ceil(F.lit(size) / F.count(F.lit(1)) * _RANGE).alias("_limit")
    )
    # One row for each group: broadcast once a count shows that there are few.
    limits = broadcast_if_small(limits)
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_RANGE))
    return rows.join(limits, (F.col(group) == F.col("_group")) & (place < F.col("_limit"))).drop("_group", "_limit")
