"""Top-k per group and rank statistics that stay balanced under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of every group under ``order_cols``, ranked 1..k.

    A hot group would put all its rows into one window task. The rows are
    first cut to ``k`` per (group, hash bucket), which bounds the input of the
    final per-group ranking to ``k * buckets`` rows whatever the skew. The
    order must be total (end with a unique tie-breaker) for a stable result.
    """
    bucket = (F.abs(F.xxhash64(*df.columns)) % F.lit(buckets)).alias("_bucket")
    keyed = df.select("*", bucket)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    cut = keyed.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = cut.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
    return ranked.drop("_bucket", "_r")


def global_top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` with a 1-based rank.

    The limit runs as a per-partition top-k merged on one task, so only
    ``k`` rows per partition move; the rank is computed over those ``k`` rows.
    """
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)))
