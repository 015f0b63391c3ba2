"""Data-quality views of the catalog: column profiles, exact duplicates,
song versions, spelling variants of genres and artists, and the merge of
newly received rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import genre_normal_form, normalized_key
from ..operators.joins import lookup_join
from ..schema import SONG_COLUMNS

_NUMBERS = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, NaN, distinct values, numeric range, longest text.

    Null, NaN, range and length figures come from one aggregate over the
    table. Distinct counts come from one more pass that tags every non-null
    value with its column and counts distinct (column, value) pairs, which
    keeps the shuffled rows two columns wide. Both results are unpivoted
    into one row per column inside Spark.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        is_number = isinstance(field.dataType, _NUMBERS)
        is_text = isinstance(field.dataType, T.StringType)
        plain = F.when(~F.isnan(c), c) if is_double else c
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"null_{i}"),
            (F.count(F.when(F.isnan(c), 1)) if is_double else F.lit(0).cast("bigint")).alias(f"nan_{i}"),
            (F.min(plain).cast("double") if is_number else F.lit(None).cast("double")).alias(f"min_{i}"),
            (F.max(plain).cast("double") if is_number else F.lit(None).cast("double")).alias(f"max_{i}"),
            (F.max(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"len_{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("n_rows"),
                F.col(f"null_{i}").alias("n_null"),
                F.col(f"nan_{i}").alias("n_nan"),
                F.col(f"min_{i}").alias("min_num"),
                F.col(f"max_{i}").alias("max_num"),
                F.col(f"len_{i}").alias("max_length"),
            )
        )
    summary = df.agg(*aggs)
    stats = summary.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
    distinct = distinct_counts(df)
    return stats.join(distinct, "column_name", "left").select(
        "column_name",
        "data_type",
        "n_rows",
        "n_null",
        "n_nan",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_num",
        "max_num",
        "max_length",
    )


def _distinct_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # -0.0 equals 0.0 and every NaN is one value, as in SQL grouping.
        c = F.when(c == 0, F.lit(0.0)).when(F.isnan(c), F.lit(float("nan"))).otherwise(c)
    return c.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column: ``(column_name, n_distinct)``."""
    tagged = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), _distinct_text(f).alias("v"))
                    for f in df.schema.fields
                ]
            )
        ).alias("t")
    ).where(F.col("t.v").isNotNull())
    pairs = tagged.select(F.col("t.column_name").alias("column_name"), F.col("t.v").alias("v")).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def dedupe_rows(df: DataFrame, columns: list[str], count_name: str = "n_copies") -> DataFrame:
    """Distinct rows over ``columns`` with the number of copies of each.

    Grouping treats null as equal to null and NaN as equal to NaN; a row
    repeated very often is collapsed map-side before the shuffle.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def dedupe_catalog(songs: DataFrame) -> DataFrame:
    """Exactly repeated catalog rows collapsed into one, with ``n_copies``."""
    return dedupe_rows(songs, SONG_COLUMNS)


def song_versions(songs: DataFrame) -> DataFrame:
    """Per normalised (artist, title): rows, distinct versions, years, best popularity."""
    distinct_rows = dedupe_rows(
        songs.where(F.col("artist").isNotNull() & F.col("song").isNotNull()), SONG_COLUMNS, "copies"
    )
    keyed = distinct_rows.select(
        normalized_key(F.col("artist")).alias("artist_key"),
        normalized_key(F.col("song")).alias("title_key"),
        "copies",
        "year",
        "popularity",
    )
    return keyed.groupBy("artist_key", "title_key").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("popularity").alias("max_popularity"),
    )


def spelling_variants(df: DataFrame, column: str, key: Column, key_name: str) -> DataFrame:
    """Normal forms of ``column`` that have two or more distinct raw spellings.

    Rows are first counted per raw spelling, so the normal form is computed
    once per spelling; ``variants`` lists the spellings in code-point order.
    """
    raw = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keyed = raw.select(key.alias(key_name), F.col(column).alias("raw"), "n")
    grouped = keyed.groupBy(key_name).agg(
        F.array_sort(F.collect_list("raw")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.select(
        key_name, "variants", F.size("variants").alias("n_variants"), "n_rows"
    ).where(F.col("n_variants") >= 2)


def genre_label_variants(songs: DataFrame) -> DataFrame:
    """Raw genre strings that differ only in case, blanks or tag order."""
    return spelling_variants(songs, "genre", genre_normal_form(F.col("genre")), "genre_norm")


def artist_name_variants(songs: DataFrame) -> DataFrame:
    """Raw artist spellings that differ only in case, blanks or composition."""
    return spelling_variants(songs, "artist", normalized_key(F.col("artist")), "artist_key")


def _identity(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_artist_key": normalized_key(F.col("artist")), "_title_key": normalized_key(F.col("song"))}
    )


def upsert_songs(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge received rows into the catalog by song identity.

    The identity is the normalised (artist, title). Catalog rows whose
    identity appears among the received rows are replaced by the latest
    received row of that identity (ties broken by the row values, so a rerun
    picks the same row). Received rows without identity are added as they
    are, replacing catalog rows equal to them in every column including
    ``received_at``, so merging the same rows twice gives the same table.
    """
    cols = [*SONG_COLUMNS, "received_at"]
    cat = catalog if "received_at" in catalog.columns else catalog.withColumn(
        "received_at", F.lit(None).cast("timestamp")
    )
    cat = _identity(cat.select(*cols))
    inc = _identity(incoming.select(*cols))
    has_id = F.col("_artist_key").isNotNull() & F.col("_title_key").isNotNull()
    latest = (
        inc.where(has_id)
        .groupBy("_artist_key", "_title_key")
        .agg(F.max(F.struct("received_at", *SONG_COLUMNS)).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )
    ids = inc.where(has_id).select("_artist_key", "_title_key").distinct()
    kept_with_id = lookup_join(cat.where(has_id), ids, ["_artist_key", "_title_key"], "left_anti")
    no_id = inc.where(~has_id).select(*cols)
    merged_rows = no_id.select(F.struct(*cols).alias("_row")).distinct()
    kept_without_id = lookup_join(
        cat.where(~has_id).withColumn("_row", F.struct(*cols)), merged_rows, "_row", "left_anti"
    )
    return (
        kept_with_id.select(*cols)
        .unionByName(kept_without_id.select(*cols))
        .unionByName(no_id)
        .unionByName(latest)
    )
