"""Data behind the catalog charts: the popularity histogram, the
danceability-energy scatter (as a grid and as a bounded point sample), a
profile of every audio measure and the danceability-energy correlation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binning import usable
from ..operators import distributions as dist
from ..schema import AUDIO_MEASURES


def popularity_histogram(songs: DataFrame, bins: int = 20) -> DataFrame:
    """Popularity counts in ``bins`` equal-width bins between its min and max."""
    return dist.histogram(songs.select("popularity"), "popularity", bins)


def audio_feature_histograms(songs: DataFrame, bins: int = 20) -> DataFrame:
    """Histograms of popularity and every audio measure, in one counting pass."""
    columns = ["popularity", *AUDIO_MEASURES]
    return dist.histograms(songs.select(*columns), columns, bins)


def dance_energy_grid(songs: DataFrame, bins: int = 20) -> DataFrame:
    """Danceability against energy on a grid, split by the explicit flag."""
    return dist.scatter_grid(songs, "danceability", "energy", "explicit", bins)


def scatter_points(songs: DataFrame, n: int = 1000) -> DataFrame:
    """A partition-independent sample of at most ``n`` plottable points."""
    x, y = F.col("danceability"), F.col("energy")
    points = songs.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    return dist.scatter_points(points, ["danceability", "energy", "explicit"], n)


def dance_energy_correlation(songs: DataFrame) -> DataFrame:
    """Correlation of danceability and energy overall and per explicit flag."""
    points = songs.where(usable(F.col("danceability")) & usable(F.col("energy")))
    stats = dist.correlation_with_total(points, "danceability", "energy", "explicit")
    group = (
        F.when(F.col("is_total"), F.lit("all"))
        .when(F.col("explicit").isNull(), F.lit("null"))
        .when(F.col("explicit"), F.lit("true"))
        .otherwise(F.lit("false"))
    )
    return stats.select(group.alias("explicit_group"), "n", "correlation")
