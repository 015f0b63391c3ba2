"""Runnable jobs: each reads the tables of a source folder and returns a DataFrame.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one Parquet
table per name (``songs.parquet``, ``song_lines.parquet``, ...). Jobs that store
results (catalog tables, vocabularies, feature folders) write them to a new
folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import catalog_analytics as analytics
from .plans import catalog_queries as queries
from .plans import artists, backtest, buckets, charts, features, history, imputation, inference, loading, monitoring, popularity, quality, refresh, repair, sketches, sound, spelling, versions
from .session import configure, read_source, run_dir
from .sources import csv_files, landing, tables
from .schema import SONG_SCHEMA


def _songs(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_source(spark, source_dir, "songs")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_source(spark, source_dir, "song_lines")


def _table_name(stem: str) -> str:
    return f"{stem}_{uuid.uuid4().hex[:8]}"


# The five catalog queries.


def songs_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.songs_of_year(_songs(spark, source_dir), 2000)


def explicit_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.explicit_means(_songs(spark, source_dir))


def popular_songs_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.popular_songs_sorted(_songs(spark, source_dir), 75)


def top20_popular(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.top_popular(_songs(spark, source_dir), 75, 20)


def genre_song_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.genre_song_count(_songs(spark, source_dir))


def genre_avg_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.genre_avg_popularity(_songs(spark, source_dir))


def run_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the catalog as a table, then run the five queries against it."""
    folder = run_dir(spark, "run-queries")
    name = _table_name("catalog")
    tables.overwrite_table(_songs(spark, source_dir), name, f"{folder}/catalog")
    _, sizes = queries.run_queries(spark, name)
    return sizes


# Catalog analytics.


def yearly_audio_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.yearly_audio_trends(_songs(spark, source_dir))


def genre_tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.genre_tag_counts(_songs(spark, source_dir))


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.tag_cooccurrence(_songs(spark, source_dir))


def genre_year_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.genre_year_popularity(_songs(spark, source_dir))


def genre_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.genre_share_by_year(_songs(spark, source_dir))


def artist_catalog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.artist_catalog_summary(_songs(spark, source_dir))


def top_artists_by_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_artists_by_songs(_songs(spark, source_dir), 20)


def top_songs_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_songs_per_year(_songs(spark, source_dir), 10)


def explicit_means_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.explicit_means_by_genre(_songs(spark, source_dir))


def key_mode_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.key_mode_distribution(_songs(spark, source_dir))


def duration_minute_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duration_minute_counts(_songs(spark, source_dir))


def popularity_rank_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.popularity_rank_in_year(_songs(spark, source_dir))


def approx_distinct_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_artists(_songs(spark, source_dir))


def approx_popularity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_popularity_quantiles(_songs(spark, source_dir))


def approx_top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_top_artists(_songs(spark, source_dir))


# Chart data.


def popularity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.popularity_histogram(_songs(spark, source_dir))


def audio_feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.audio_feature_histograms(_songs(spark, source_dir))


def dance_energy_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.dance_energy_grid(_songs(spark, source_dir))


def scatter_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.scatter_points(_songs(spark, source_dir), 1000)


def dance_energy_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.dance_energy_correlation(_songs(spark, source_dir))


# Features.


def index_genres(spark: SparkSession, source_dir: str, vocabulary: str = "genre_vocabulary") -> DataFrame:
    """Fit the genre vocabulary and publish it under the name ``vocabulary``."""
    path = f"{run_dir(spark, 'genre-vocabulary')}/model"
    labels = features.index_genres(_songs(spark, source_dir), path)
    tables.publish(spark, vocabulary, path)
    return labels


def prepare_features(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_dir(spark, "features")
    return features.prepare_features(_songs(spark, source_dir), f"{folder}/model", f"{folder}/features")


def _saved_genre_fit(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> features.FittedVocabulary:
    """The published vocabulary of that name; without a name, one fitted on the folder's songs."""
    if vocabulary:
        path = tables.published(spark, vocabulary)
    else:
        path = f"{run_dir(spark, 'genre-vocabulary')}/model"
        features.index_genres(_songs(spark, source_dir), path)
    return features.load_vocabulary(spark, path, ["genre"])


def encode_incoming(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode the received rows with a published vocabulary, or one fitted on the catalog."""
    fit = _saved_genre_fit(spark, source_dir, vocabulary)
    return features.encode_incoming(fit, read_source(spark, source_dir, "incoming_songs"))


def encoding_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    fit = _saved_genre_fit(spark, source_dir)
    return features.encoding_coverage(fit, read_source(spark, source_dir, "incoming_songs"))


def encode_artist_and_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_dir(spark, "artist-genre-vocabulary")
    return features.encode_artist_and_genre(_songs(spark, source_dir), f"{folder}/model")


def export_feature_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_dir(spark, "feature-arrays")
    return features.export_feature_arrays(_songs(spark, source_dir), f"{folder}/model", f"{folder}/arrays")


def extend_genre_vocabulary(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Add the genres of the received rows to a published vocabulary, or to one fitted and published for this run."""
    if vocabulary is None:
        vocabulary = _table_name("genre_vocabulary")
        index_genres(spark, source_dir, vocabulary)
    path = f"{run_dir(spark, 'extended-vocabulary')}/model"
    received = read_source(spark, source_dir, "incoming_songs")
    labels = features.extend_vocabulary(spark, tables.published(spark, vocabulary), received, "genre", path)
    tables.publish(spark, vocabulary, path)
    return labels.select(F.col("label").alias("genre"), F.col("idx").alias("genre_index"), "is_new", "n_received")


# Models on the features.


def predict_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save a popularity model on the catalog; score the received rows with it."""
    model = popularity.fit_popularity(_songs(spark, source_dir), f"{run_dir(spark, 'popularity-model')}/model")
    return model.predict(read_source(spark, source_dir, "incoming_songs"), "artist", "song", "received_at", "popularity")


def backtest_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each release year by a model of the years before it."""
    return backtest.backtest_popularity(_songs(spark, source_dir), run_dir(spark, "backtest"))


def sound_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight kinds of sound."""
    return sound.sound_clusters(_songs(spark, source_dir), f"{run_dir(spark, 'sound-clusters')}/points", k=8)


def similar_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each received song the ten catalog songs that sound most like it."""
    return sound.similar_songs(_songs(spark, source_dir), read_source(spark, source_dir, "incoming_songs"), run_dir(spark, "similar-songs"), k=10)


def impute_missing_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the catalog with missing numbers filled from each artist's songs, for the feature step."""
    filled = imputation.fill_with_medians(_songs(spark, source_dir))
    return tables.overwrite_table(filled, _table_name("filled_catalog"), f"{run_dir(spark, 'impute')}/catalog")


def artist_circles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists connected through guest appearances."""
    return artists.artist_circles(_songs(spark, source_dir))


# Quality.


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_profile(_songs(spark, source_dir))


def dedupe_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_dir(spark, "dedupe")
    deduped = quality.dedupe_catalog(_songs(spark, source_dir))
    return tables.overwrite_table(deduped, _table_name("catalog_deduped"), f"{folder}/catalog")


def song_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.song_versions(_songs(spark, source_dir))


def genre_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.genre_label_variants(_songs(spark, source_dir))


def artist_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.artist_name_variants(_songs(spark, source_dir))


def artist_spelling_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return spelling.suggest_artists(_songs(spark, source_dir), read_source(spark, source_dir, "incoming_songs"))


def upsert_incoming_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the catalog in buckets, merge the received rows into those they touch and return the new table."""
    folder = run_dir(spark, "upsert")
    name = _table_name("catalog")
    buckets.store_catalog(_songs(spark, source_dir), f"{folder}/v0", name)
    return buckets.merge_received(spark, read_source(spark, source_dir, "incoming_songs"), f"{folder}/v1", name)


# Loading and file checks.


def load_catalog(spark: SparkSession, source_dir: str, table: str = "catalog") -> DataFrame:
    """Replace the catalog table and publish it, so that later sessions can open it."""
    path = f"{run_dir(spark, 'load')}/catalog"
    stored, _ = loading.load_catalog(_lines(spark, source_dir), table, path)
    tables.publish(spark, table, path)
    return stored


def open_catalog(spark: SparkSession, table: str = "catalog") -> DataFrame:
    """The catalog that ``load_catalog`` published last, in this session or another."""
    return tables.point_table(spark, table, tables.published(spark, table))


def load_catalog_validated(
    spark: SparkSession, source_dir: str, table: str = "validated_catalog", quarantine: str = "quarantine"
) -> DataFrame:
    folder = run_dir(spark, "validated-load")
    catalog, _, _ = loading.load_catalog_validated(_lines(spark, source_dir), table, quarantine, folder)
    return catalog


def quarantine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.quarantine_records(_lines(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.quarantine_summary(_lines(spark, source_dir))


def late_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.late_files(_lines(spark, source_dir))


def infer_catalog_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return inference.infer_catalog_schema(_lines(spark, source_dir))


def load_catalog_inferred(spark: SparkSession, source_dir: str, table: str = "inferred_catalog") -> DataFrame:
    """Load the landed files with the types their values show; describe the stored table."""
    folder = run_dir(spark, "inferred-load")
    return inference.describe_inferred(inference.load_inferred(_lines(spark, source_dir), table, folder))


def refresh_changes(spark: SparkSession, source_dir: str, table: str = "refreshed_catalog") -> DataFrame:
    """Publish the folder's songs as the catalog, then refresh it from the landed files; the songs that changed."""
    folder = run_dir(spark, "refresh")
    _songs(spark, source_dir).write.parquet(f"{folder}/before")
    tables.publish(spark, table, f"{folder}/before")
    return refresh.refresh_catalog(spark, _lines(spark, source_dir), table, folder)


def catalog_versions(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Keep the last five versions that the refresh log published; describe them.

    With the name of a ``table`` that has versions, only newer ones are added.
    """
    kept = versions.CatalogVersions(spark, table or _table_name("catalog"), keep=5)
    kept.follow(_lines(spark, source_dir), read_source(spark, source_dir, "catalog_refreshes"))
    return kept.describe()


def popularity_history(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Every song's popularity over time, from all landed files.

    With the name of a ``table`` that holds a history, only newer files are taken in.
    """
    stored = history.extend_history(_lines(spark, source_dir), table or _table_name("popularity_history"))
    return stored.select("artist_key", "title_key", "popularity", "valid_from", "valid_to")


def repair_quarantine(spark: SparkSession, source_dir: str, release: str = "validated_release") -> DataFrame:
    """Load the landed files strictly, then move what can be repaired from the quarantine to the catalog."""
    lines = _lines(spark, source_dir)
    repair.load_release(lines, run_dir(spark, "validated-load"), release)
    return repair.repair_quarantine(spark, lines, run_dir(spark, "repair"), release)


def validate_drop_files(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_dir(spark, "drop-report")
    report = loading.validate_drop_files(_lines(spark, source_dir))
    return tables.overwrite_table(report, _table_name("drop_report"), f"{folder}/report")


def drop_arrival_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.drop_arrival_lateness(_lines(spark, source_dir))


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.duplicate_deliveries(_lines(spark, source_dir))


def manifest_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    manifest = read_source(spark, source_dir, "fetch_manifest")
    return landing.validate_manifest(manifest).select("request_id", "file_name", "verdict")


def export_catalog_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_dir(spark, "csv-export")
    csv_files.write_csv(_songs(spark, source_dir), f"{folder}/songs")
    return csv_files.read_csv(spark, f"{folder}/songs", SONG_SCHEMA)


# Watching the daily refresh.


def catalog_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.catalog_freshness(_lines(spark, source_dir), read_source(spark, source_dir, "catalog_refreshes"))


def genre_vocabulary_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.genre_vocabulary_drift(_songs(spark, source_dir), read_source(spark, source_dir, "incoming_songs"))


def staging_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.staging_retries(read_source(spark, source_dir, "staging_status"))


def trace_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("fetch_manifest", "staging_status", "song_lines", "catalog_refreshes")
    configure(spark)
    return monitoring.trace_exports(*[read_source(spark, source_dir, name) for name in names])
