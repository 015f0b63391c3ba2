"""Grouped and global aggregates.

All of them are hash aggregates with a partial (map-side) step, so a hot
group key costs one row per task in the shuffle, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_of_numbers(col: Column | str) -> Column:
    """Average over values that are neither null nor NaN; null when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(F.when(~F.isnan(c), c))


def share_true(col: Column | str) -> Column:
    """Fraction of true among non-null booleans; null when all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("double"))


def filtered_means(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """One row: ``avg_<c>`` for each column over the rows matching ``predicate``.

    Averages follow SQL: nulls are skipped and a NaN makes the mean NaN. With
    no matching rows every mean is null.
    """
    return df.where(predicate).agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; a null key is one group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """SQL average of ``column`` per key."""
    return df.groupBy(*keys).agg(F.avg(column).alias(name or f"avg_{column}"))


def count_and_mean(df: DataFrame, keys: Sequence[str | Column], column: str, mean_name: str) -> DataFrame:
    """Row count ``n_rows`` and the mean of non-null ``column`` per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(column).alias(mean_name),
    )
