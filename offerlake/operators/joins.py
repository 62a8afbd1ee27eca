"""Join helpers: size-checked broadcasts and array-membership semi joins.

Lookup sides here are code tables (regions, departments, communes, label
referentials) or values derived from them. They are broadcast only after a
row count proves them small; above the bound the same join runs as a shuffle
join, so nothing breaks when a lookup grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000
# Value sets up to this size are tested in place as one array (a scalar subquery), with no join.
INLINE_MAX_VALUES = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def row_key(df: DataFrame) -> Column:
    """A key shared by exact copies of a row only: a 256-bit digest of all its values.

    Exact copies always take the same decision in a membership filter, so the
    key only needs to tell different rows apart.
    """
    return F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)


def rows_with_member(df: DataFrame, elements: Column, values: DataFrame, value_col: str) -> DataFrame:
    """Keys (``_row``) of rows having at least one element in ``values[value_col]``.

    The elements are exploded and equi-joined to the values, so the work is a
    shuffle (or broadcast) hash join however many values there are.
    """
    keyed = df.select(row_key(df).alias("_row"), F.explode(elements).alias("_elem"))
    wanted = broadcast_if_small(values.select(F.col(value_col).alias("_elem")).distinct())
    return keyed.join(wanted, "_elem", "left_semi").select("_row").distinct()


def filter_by_membership(
    df: DataFrame, elements: Column, values: DataFrame, value_col: str, keep_members: bool = True
) -> DataFrame:
    """Rows with (``keep_members``) or without any element among the values. Copies repeat.

    A value set proven small by a bounded count is collected into one array by
    a scalar subquery and tested with ``arrays_overlap``: a map-only filter,
    no shuffle of the rows. A larger set takes the join path of
    ``rows_with_member``. NULL elements never match.
    """
    wanted = values.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    if wanted.limit(INLINE_MAX_VALUES + 1).count() <= INLINE_MAX_VALUES:
        arr = wanted.agg(F.collect_set("_v")).scalar()
        hit = F.coalesce(F.arrays_overlap(elements, arr), F.lit(False))
        return df.where(hit if keep_members else ~hit)
    keys = rows_with_member(df, elements, values, value_col)
    keyed = df.withColumn("_row", row_key(df))
    how = "left_semi" if keep_members else "left_anti"
    return keyed.join(keys, "_row", how).drop("_row")
