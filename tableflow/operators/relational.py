"""Row-level operators: filters, fills, projections, ids, sorts and cuts.

Each is one Catalyst node or a short chain of them, so filters reach the
Parquet scan as pushed predicates and unused columns are pruned.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose ``column`` equals ``value``; a null never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_flag(df: DataFrame, column: str) -> DataFrame:
    """Rows whose boolean ``column`` is true; false and null are dropped."""
    return df.where(F.col(column))


def filter_above(df: DataFrame, column: str, threshold: Any) -> DataFrame:
    """Rows with ``column`` strictly above ``threshold``; nulls are dropped."""
    return df.where(F.col(column) > F.lit(threshold))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def fill_missing(df: DataFrame, value: float = 0, subset: Iterable[str] | None = None) -> DataFrame:
    """Replace null and NaN in numeric columns with ``value``.

    Strings, booleans and dates are left alone, as ``DataFrame.fillna`` does
    with a numeric value.
    """
    cols = list(subset) if subset is not None else numeric_columns(df)
    return df.fillna(value, subset=cols) if cols else df


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove the named columns; absent names are ignored."""
    return df.drop(*columns)


def scale_column(df: DataFrame, column: str, divisor: float, output: str) -> DataFrame:
    """Add ``output = column / divisor`` as an unrounded double."""
    return df.withColumn(output, F.col(column).cast("double") / F.lit(float(divisor)))


def add_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Append a unique 64-bit id without a shuffle.

    Ids are unique but not consecutive, and are stable only once written,
    because they depend on the partitioning of the plan that computes them.
    """
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.monotonically_increasing_id())


def sort_desc(df: DataFrame, column: str, *tie_breakers: str | Column) -> DataFrame:
    """Order rows by ``column`` from highest to lowest, nulls last."""
    return df.orderBy(F.col(column).desc_nulls_last(), *tie_breakers)


def top_k(df: DataFrame, column: str, k: int, *tie_breakers: str | Column) -> DataFrame:
    """The ``k`` rows with the highest ``column``; Spark plans this as a
    per-partition top-k followed by a merge, never a full sort."""
    return sort_desc(df, column, *tie_breakers).limit(k)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
