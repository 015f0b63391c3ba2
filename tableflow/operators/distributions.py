"""Chart data computed on the executors: histograms, 2-D grids, bounded point
samples and correlations.

Each histogram takes two passes over the pruned columns: one global min/max
aggregate (a single row comes back to the driver) and one counting pass whose
partial aggregation leaves at most ``bins`` rows per task and feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.binning import bin_edges, double_sql, histogram_range, usable, with_bins


def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Histogram range of every column, from one aggregate over usable values."""
    aggs = []
    for c in columns:
        v = F.when(usable(F.col(c)), F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: histogram_range(row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def _grid(df: DataFrame, columns: Sequence[str], edges: dict[str, list[float]], bins: int) -> DataFrame:
    """Every (feature, bin) with its edges, as a small JVM-side relation."""
    cells = ", ".join(
        f"named_struct('feature', '{c}', 'bin', {i}, "
        f"'bin_lo', {double_sql(edges[c][i])}, 'bin_hi', {double_sql(edges[c][i + 1])})"
        for c in columns
        for i in range(bins)
    )
    return df.sparkSession.range(1).select(F.expr(f"inline(array({cells}))"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width histograms of several numeric columns in one counting pass.

    Null, NaN and infinite values are ignored. One row per (feature, bin),
    empty bins included, with the bin edges and the count ``n``.
    """
    ranges = _ranges(df, columns)
    edges = {c: bin_edges(*ranges[c], bins) for c in columns}
    values = df.select(*[F.when(usable(F.col(c)), F.col(c).cast("double")).alias(c) for c in columns])
    binned = with_bins(values, edges)
    tagged = binned.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}_bin").alias("bin")) for c in columns])
        ).alias("h")
    ).where(F.col("h.bin").isNotNull())
    counts = tagged.groupBy(F.col("h.feature").alias("feature"), F.col("h.bin").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = _grid(df, columns, edges, bins)
    return (
        grid.join(counts, ["feature", "bin"], "left")
        .select("feature", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of one column: ``(bin, bin_lo, bin_hi, n)``."""
    return histograms(df, [column], bins).drop("feature")


def scatter_grid(
    df: DataFrame, x: str, y: str, label: str, bins: int = 20
) -> DataFrame:
    """Joint counts of ``x`` against ``y`` on a ``bins`` by ``bins`` grid per label.

    Rows missing either coordinate (null or NaN) are dropped; a null label is
    a group of its own. Only occupied cells are returned.
    """
    points = df.where(usable(F.col(x)) & usable(F.col(y)))
    ranges = _ranges(points, [x, y])
    ex = bin_edges(*ranges[x], bins)
    ey = bin_edges(*ranges[y], bins)
    coords = points.select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"), F.col(label)
    )
    cells = with_bins(coords, {"_x": ex, "_y": ey}).select(
        F.col("_x_bin").alias("x_bin"), F.col("_y_bin").alias("y_bin"), label
    )
    return cells.groupBy("x_bin", "y_bin", label).agg(F.count(F.lit(1)).alias("n"))


def scatter_points(df: DataFrame, columns: Sequence[str], n: int = 1000) -> DataFrame:
    """A sample of ``n`` rows of ``columns``, or all rows if there are fewer.

    Every row, repeats included, is as likely as any other, yet the choice
    depends only on the values, never on partitioning or input order. Each
    copy of a point gets a pseudo-random time from an exponential distribution
    and the ``n`` earliest copies are kept. A point's times are drawn in order
    from its number of copies, so repeated rows cost one row each per task.
    """
    values = [F.col(c) for c in columns]

    def wait(copy: Column) -> Column:
        """Time between a copy and the one before it."""
        uniform = (F.pmod(F.xxhash64(copy, *values), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
        return -F.log(uniform) / (F.col("copies") - copy + 1)

    order = [c.asc_nulls_first() for c in values]
    points = df.groupBy(*values).agg(F.count(F.lit(1)).alias("copies"))
    # Only the n points whose first copies come earliest can have a copy in the sample.
    first = points.orderBy(wait(F.lit(1).cast("bigint")), *order).limit(n)
    copies = first.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least("copies", F.lit(n)))))
    so_far = Window.partitionBy(*values).orderBy("copy").rowsBetween(Window.unboundedPreceding, 0)
    timed = copies.withColumn("time", F.sum(wait(F.col("copy"))).over(so_far))
    return timed.orderBy("time", *order, "copy").limit(n).select(*values)


def correlation(x: str, y: str) -> Column:
    """Pearson sample correlation as an aggregate, null for fewer than two
    rows or a zero variance (where the co-moment ratio would be NaN)."""
    r = F.corr(x, y)
    return F.when(~F.isnan(r), r)


def correlation_with_total(df: DataFrame, x: str, y: str, label: str) -> DataFrame:
    """Row count and correlation of ``x`` and ``y`` for every value of
    ``label`` and for all rows together, in one pass.

    ``is_total`` marks the row over all rows, so it is not confused with the
    group of null labels.
    """
    return df.rollup(label).agg(
        F.count(F.lit(1)).alias("n"),
        correlation(x, y).alias("correlation"),
        (F.grouping(label) == 1).alias("is_total"),
    )
