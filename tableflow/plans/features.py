"""Model-ready features and the category vocabularies behind them.

A vocabulary is fitted once on the catalog and saved to shared storage: the
ranked labels as a table and, for one-hot encoded columns, the MLlib
``OneHotEncoderModel``. Rows received later are encoded with the saved fit,
which is never refitted on them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoderModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding as enc
from ..operators.joins import lookup_join
from ..operators.relational import drop_columns, fill_missing, scale_column
from ..session import cut_lineage, spread


@dataclass
class FittedVocabulary:
    """A saved fit: ranked labels per column, their sizes, and the one-hot encoder.

    ``path/labels`` holds ``(column, label, n, idx)``; ``path/one_hot`` holds
    the encoder when columns are one-hot encoded.
    """

    path: str
    columns: list[str]
    widths: dict[str, int]
    one_hot: list[str] = field(default_factory=list)

    def labels(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/labels")

    def encoder(self) -> OneHotEncoderModel | None:
        return OneHotEncoderModel.load(f"{self.path}/one_hot") if self.one_hot else None

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``<c>_index`` for every column and ``<c>_encoded`` for one-hot ones."""
        indexed = enc.index_with(rows, self.labels(rows.sparkSession), self.widths, self.columns)
        model = self.encoder()
        return model.transform(indexed) if model is not None else indexed


def fit_vocabulary(
    df: DataFrame, columns: list[str], path: str, one_hot: list[str] | None = None
) -> tuple[FittedVocabulary, DataFrame]:
    """Fit and save the vocabularies of ``columns``; one-hot encode ``one_hot``.

    Returns the saved fit and its stored label table ``(column, label, n, idx)``.
    """
    spark = df.sparkSession
    ranked = enc.rank_labels(enc.label_counts(df, columns))
    ranked.write.mode("overwrite").parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    widths = enc.vocabulary_sizes(labels, columns)
    fit = FittedVocabulary(path, list(columns), widths, list(one_hot or []))
    if fit.one_hot:
        indexed = enc.index_with(df.limit(0), labels, widths, fit.one_hot)
        enc.one_hot_encoder(indexed, fit.one_hot).write().overwrite().save(f"{path}/one_hot")
    return fit, labels


def load_vocabulary(
    spark: SparkSession, path: str, columns: list[str], one_hot: list[str] | None = None
) -> FittedVocabulary:
    """Reopen a vocabulary saved by :func:`fit_vocabulary`."""
    labels = spark.read.parquet(f"{path}/labels")
    return FittedVocabulary(path, list(columns), enc.vocabulary_sizes(labels, columns), list(one_hot or []))


def extend_vocabulary(spark: SparkSession, path: str, received: DataFrame, column: str, new_path: str) -> DataFrame:
    """Add the labels first seen in ``received`` rows to a saved vocabulary.

    The vocabulary at ``path`` isn't fitted again: its labels keep their
    indices, and new ones follow, most frequent first, ties by code point. The
    whole is saved at ``new_path``, with a one-hot encoder for its new width,
    for jobs to load in place of the old one. Vectors encoded earlier stay
    right; what was unknown then had the index of that time's width.
    Returns ``(label, idx, is_new, n_received)`` for every label.
    """
    saved = spark.read.parquet(f"{path}/labels")
    of_column = saved.where(F.col("column") == column)
    width = enc.vocabulary_sizes(of_column, [column])[column]
    counts = cut_lineage(enc.label_counts(received, [column]))
    unseen = lookup_join(counts, of_column.select("label"), "label", "left_anti").select("column", "label", "n")
    added = enc.rank_labels(unseen).withColumn("idx", F.col("idx") + width)
    saved.unionByName(added).write.parquet(f"{new_path}/labels")
    fit = load_vocabulary(spark, new_path, [column])
    indexed = enc.index_with(received.limit(0), fit.labels(spark), fit.widths, [column])
    enc.one_hot_encoder(indexed, [column]).write().save(f"{new_path}/one_hot")
    labels = fit.labels(spark).where(F.col("column") == column).select("label", "idx")
    return labels.join(counts.select("label", F.col("n").alias("n_received")), "label", "left").select(
        "label", "idx", (F.col("idx") >= width).alias("is_new"), F.coalesce("n_received", F.lit(0)).alias("n_received")
    )


def index_genres(songs: DataFrame, path: str) -> DataFrame:
    """Fit and save the genre vocabulary; one row per label with its count and rank."""
    _, labels = fit_vocabulary(songs, ["genre"], path, one_hot=["genre"])
    return labels.select(F.col("label").alias("genre"), "n", F.col("idx").alias("genre_index"))


def prepare_features(songs: DataFrame, path: str, table_path: str) -> DataFrame:
    """Build, write and return the model-ready feature table.

    Missing or NaN numbers become 0, ``duration_minutes`` is derived from the
    filled ``duration_ms``, genre is indexed and one-hot encoded, and the raw
    ``duration_ms`` and ``genre`` are dropped. The written table holds the
    encoded vector; the returned rows describe it by ``hot_position`` (1-based,
    0 for the all-zero vector) and ``width``.
    """
    fit, _ = fit_vocabulary(songs, ["genre"], path, one_hot=["genre"])
    width = fit.widths["genre"]
    filled = scale_column(fill_missing(spread(songs)), "duration_ms", 60000.0, "duration_minutes")
    features = drop_columns(fit.apply(filled), "duration_ms", "genre")
    features.write.mode("overwrite").parquet(table_path)
    stored = songs.sparkSession.read.parquet(table_path)
    return stored.select(
        *[c for c in stored.columns if c not in ("genre_index", "genre_encoded")],
        "genre_index",
        enc.hot_position(F.col("genre_index"), width).alias("hot_position"),
        F.lit(width).cast("int").alias("width"),
    )


def encode_with(fit: FittedVocabulary, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Index ``rows`` with a saved genre vocabulary; unseen, null and empty get K."""
    width = fit.widths["genre"]
    indexed = enc.index_with(rows, fit.labels(rows.sparkSession), fit.widths, ["genre"])
    return indexed.select(
        *keep,
        "genre_index",
        enc.hot_position(F.col("genre_index"), width).alias("hot_position"),
        F.lit(width).cast("int").alias("width"),
    )


def encode_incoming(fit: FittedVocabulary, incoming: DataFrame) -> DataFrame:
    """Encode newly received rows with the catalog's saved genre vocabulary."""
    return encode_with(fit, incoming, ["artist", "song", "genre", "received_at"])


def encoding_coverage(fit: FittedVocabulary, incoming: DataFrame) -> DataFrame:
    """Per UTC date of arrival: rows, rows the vocabulary cannot encode, share."""
    width = fit.widths["genre"]
    encoded = encode_with(fit, incoming, ["received_at"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        encoded.groupBy(day.alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("genre_index") >= F.lit(float(width)), 1)).alias("n_unknown"),
        )
        .withColumn("unknown_share", F.col("n_unknown") / F.col("n_rows"))
    )


def encode_artist_and_genre(songs: DataFrame, path: str) -> DataFrame:
    """Fit artist and genre vocabularies as one saved fit and encode every row."""
    fit, _ = fit_vocabulary(songs, ["artist", "genre"], path)
    encoded = fit.apply(songs.select("artist", "song", "genre"))
    return encoded.select(
        "artist",
        "song",
        "genre",
        "artist_index",
        "genre_index",
        F.lit(fit.widths["artist"]).cast("int").alias("artist_width"),
        F.lit(fit.widths["genre"]).cast("int").alias("genre_width"),
    )


def export_feature_arrays(songs: DataFrame, path: str, folder: str) -> DataFrame:
    """Write the features with the one-hot vector as a plain ``array<double>``.

    The folder is Parquet, replaced on every run, and is read back.
    """
    fit, _ = fit_vocabulary(songs, ["genre"], path, one_hot=["genre"])
    encoded = fit.apply(spread(songs.select("artist", "song", "genre")))
    out = encoded.select(
        "artist", "song", "genre_index", vector_to_array("genre_encoded").alias("genre_encoded")
    )
    out.write.mode("overwrite").parquet(folder)
    return songs.sparkSession.read.parquet(folder)
