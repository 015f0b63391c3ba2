"""Catalog analytics beyond the five fixed queries.

Trends per release year, genre-tag statistics, artist summaries, rankings
and distributions. Normalised artist and title keys are computed after a
first aggregation by the raw text, so the Unicode work runs once per distinct
spelling instead of once per row, and a hot artist is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import genre_tags, normalized_key
from ..operators.aggregates import mean_of_numbers, share_true
from ..operators.joins import lookup_join
from ..operators.ranking import global_top_k, top_k_per_group


def with_tags(songs: DataFrame, *columns: str) -> DataFrame:
    """One row per (catalog row, distinct genre tag); rows without tags vanish."""
    return songs.select(*columns, F.explode(genre_tags(F.col("genre"))).alias("tag"))


def yearly_audio_trends(songs: DataFrame) -> DataFrame:
    """Per release year: rows, mean audio measures and popularity, explicit share."""
    return (
        songs.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_songs"),
            mean_of_numbers("danceability").alias("avg_danceability"),
            mean_of_numbers("energy").alias("avg_energy"),
            mean_of_numbers("valence").alias("avg_valence"),
            F.avg("popularity").alias("avg_popularity"),
            share_true("explicit").alias("explicit_share"),
        )
    )


def genre_tag_counts(songs: DataFrame) -> DataFrame:
    """Rows and mean popularity per genre tag."""
    return (
        with_tags(songs, "popularity")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("popularity").alias("avg_popularity"))
    )


def tag_cooccurrence(songs: DataFrame) -> DataFrame:
    """Rows carrying each unordered pair of distinct tags, ``tag_a < tag_b``.

    Pairs are formed inside one row's sorted tag array, so the work per row
    is bounded by that row's own tags.
    """
    tags = F.array_sort(genre_tags(F.col("genre")))
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    exploded = songs.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_rows"))


def genre_year_popularity(songs: DataFrame) -> DataFrame:
    """Rows and mean popularity per (genre tag, release year)."""
    return (
        with_tags(songs.where(F.col("year").isNotNull()), "year", "popularity")
        .groupBy("tag", "year")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("popularity").alias("avg_popularity"))
    )


def genre_share_by_year(songs: DataFrame) -> DataFrame:
    """Each tag's share of a year's rows and the change from the year before."""
    dated = songs.where(F.col("year").isNotNull())
    per_year = dated.groupBy("year").agg(F.count(F.lit(1)).alias("n_year"))
    per_tag = with_tags(dated, "year").groupBy("year", "tag").agg(F.count(F.lit(1)).alias("n_tag"))
    shares = per_tag.join(per_year, "year").select(
        "year", "tag", (F.col("n_tag") / F.col("n_year")).alias("share")
    )
    previous = shares.select(
        (F.col("year").cast("bigint") + 1).alias("year"), "tag", F.col("share").alias("prev_share")
    )
    return shares.join(previous, ["year", "tag"], "left").select(
        "year",
        "tag",
        "share",
        "prev_share",
        (F.col("share") - F.col("prev_share")).alias("share_change"),
    )


def _artist_title_groups(songs: DataFrame) -> DataFrame:
    """Rows of non-null artists aggregated by raw (artist, song) text, with keys."""
    raw = (
        songs.where(F.col("artist").isNotNull())
        .groupBy("artist", "song")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("popularity").alias("pop_sum"),
            F.count("popularity").alias("pop_n"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return raw.select(
        normalized_key(F.col("artist")).alias("artist_key"),
        normalized_key(F.col("song")).alias("title_key"),
        "n",
        "pop_sum",
        "pop_n",
        "first_year",
        "last_year",
    )


def artist_catalog_summary(songs: DataFrame) -> DataFrame:
    """Per normalised artist: rows, distinct titles, mean popularity, year span."""
    per_title = (
        _artist_title_groups(songs)
        .groupBy("artist_key", "title_key")
        .agg(
            F.sum("n").alias("n"),
            F.sum("pop_sum").alias("pop_sum"),
            F.sum("pop_n").alias("pop_n"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
    return per_title.groupBy("artist_key").agg(
        F.sum("n").alias("n_rows"),
        F.count("title_key").alias("n_titles"),
        (F.sum("pop_sum") / F.sum("pop_n")).alias("avg_popularity"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def artist_row_counts(songs: DataFrame) -> DataFrame:
    """Rows per normalised artist key; null artists are left out."""
    raw = songs.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
    keyed = raw.select(normalized_key(F.col("artist")).alias("artist_key"), "n")
    return keyed.groupBy("artist_key").agg(F.sum("n").alias("n_rows"))


def top_artists_by_songs(songs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists with the most rows, ties by artist key."""
    ranked = global_top_k(
        artist_row_counts(songs), [F.col("n_rows").desc(), F.col("artist_key").asc()], k
    )
    return ranked.select(F.col("rank").cast("int"), "artist_key", "n_rows")


def top_songs_per_year(songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular (artist, song) pairs of each release year."""
    best = (
        songs.where(
            F.col("year").isNotNull()
            & F.col("artist").isNotNull()
            & F.col("song").isNotNull()
            & F.col("popularity").isNotNull()
        )
        .groupBy("year", "artist", "song")
        .agg(F.max("popularity").alias("popularity"))
    )
    ranked = top_k_per_group(
        best,
        ["year"],
        [F.col("popularity").desc(), F.col("artist").asc(), F.col("song").asc()],
        k,
    )
    return ranked.select("year", F.col("rank").cast("int"), "artist", "song", "popularity")


def explicit_means_by_genre(songs: DataFrame) -> DataFrame:
    """Rows and mean danceability and energy per (genre tag, explicit flag)."""
    return (
        with_tags(songs.where(F.col("explicit").isNotNull()), "explicit", "danceability", "energy")
        .groupBy("tag", "explicit")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            mean_of_numbers("danceability").alias("avg_danceability"),
            mean_of_numbers("energy").alias("avg_energy"),
        )
    )


def key_mode_distribution(songs: DataFrame) -> DataFrame:
    """Rows and mean popularity per (key, mode), null being a value of its own."""
    return songs.groupBy("key", "mode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("popularity").alias("avg_popularity")
    )


def duration_minute_counts(songs: DataFrame) -> DataFrame:
    """Rows and mean popularity per whole minute of track length."""
    minute = F.floor(F.col("duration_ms") / F.lit(60000)).cast("int").alias("minute")
    return songs.groupBy(minute).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("popularity").alias("avg_popularity")
    )


def popularity_rank_in_year(songs: DataFrame) -> DataFrame:
    """Each row's percentile rank of popularity within its release year.

    Ranks depend only on how many rows of the year have a lower popularity,
    so they are computed on the (year, popularity) counts and joined back.
    The window then sorts distinct popularity values, not rows, and a hot
    year costs no more than a cold one.
    """
    rows = songs.where(F.col("year").isNotNull() & F.col("popularity").isNotNull()).select(
        "artist", "song", "year", "popularity"
    )
    counts = rows.groupBy("year", "popularity").agg(F.count(F.lit(1)).alias("c"))
    before = Window.partitionBy("year").orderBy("popularity").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("year")
    ranks = counts.select(
        "year",
        "popularity",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("smaller"),
        F.sum("c").over(whole).alias("n"),
    ).select(
        "year",
        "popularity",
        F.when(F.col("n") <= 1, F.lit(0.0))
        .otherwise(F.col("smaller") / (F.col("n") - 1))
        .alias("pct_rank"),
    )
    return lookup_join(rows, ranks, ["year", "popularity"]).select(
        "artist", "song", "year", "popularity", "pct_rank"
    )
