"""The five catalog queries and the batch that runs them over the stored table.

1. songs of a release year, 2. mean danceability and energy of explicit
songs, 3. songs above a popularity threshold, most popular first, 4. songs
per genre string and 5. mean popularity per genre string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import relational as rel
from ..sources import tables


def songs_of_year(songs: DataFrame, year: int = 2000) -> DataFrame:
    """Every catalog row released in ``year``, all columns unchanged."""
    return rel.filter_equals(songs, "year", year)


def explicit_means(songs: DataFrame) -> DataFrame:
    """Mean danceability and energy over explicit rows, as one row."""
    return agg.filtered_means(songs, F.col("explicit"), ["danceability", "energy"])


def popular_songs_sorted(songs: DataFrame, threshold: int = 75) -> DataFrame:
    """Every row with popularity above ``threshold``, most popular first."""
    return rel.sort_desc(rel.filter_above(songs, "popularity", threshold), "popularity")


def top_popular(songs: DataFrame, threshold: int = 75, k: int = 20) -> DataFrame:
    """The display cut of :func:`popular_songs_sorted`: its first ``k`` rows."""
    return rel.top_k(rel.filter_above(songs, "popularity", threshold), "popularity", k)


def genre_song_count(songs: DataFrame) -> DataFrame:
    """Rows per exact genre string; null genre is one group."""
    return agg.group_count(songs, ["genre"], "song_count")


def genre_avg_popularity(songs: DataFrame) -> DataFrame:
    """Mean popularity per exact genre string."""
    return agg.group_mean(songs, ["genre"], "popularity", "avg_popularity")


def named_queries(catalog: DataFrame, year: int = 2000, threshold: int = 75) -> dict[str, DataFrame]:
    """The five queries over one catalog, by name."""
    return {
        "songs_of_year": songs_of_year(catalog, year),
        "explicit_means": explicit_means(catalog),
        "popular_songs_sorted": popular_songs_sorted(catalog, threshold),
        "genre_song_count": genre_song_count(catalog),
        "genre_avg_popularity": genre_avg_popularity(catalog),
    }


def result_sizes(results: dict[str, DataFrame]) -> DataFrame:
    """One row per result: ``query_name`` and its full row count ``n_rows``.

    Sorting does not change a count, so the ordered query is counted without
    its sort; the counts run as one Spark job.
    """
    parts = []
    for name, df in results.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("query_name"), "n_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_queries(
    spark: SparkSession, table: str, year: int = 2000, threshold: int = 75
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the five queries against stored table ``table``.

    Returns every full result by name, and a summary of their sizes.
    """
    catalog = tables.scan_table(spark, table)
    results = named_queries(catalog, year, threshold)
    return results, result_sizes(results)
