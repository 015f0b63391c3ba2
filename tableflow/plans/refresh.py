"""Full refresh of the catalog that says what changed, song by song."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalized_key
from ..schema import SONG_FIELDS
from ..sources import tables
from . import loading


def row_hashes(seeds: int = 2) -> list[Column]:
    """Independent 64-bit hashes of a catalog row: nulls and NaN equal themselves, and -0.0 is 0.0."""
    values = [F.col(name) + F.lit(0.0) if kind == "double" else F.col(name) for name, kind in SONG_FIELDS]
    # Hashes skip nulls, so where they are is hashed along.
    nulls = F.concat(*[F.when(F.col(name).isNull(), F.lit("1")).otherwise(F.lit("0")) for name, _ in SONG_FIELDS])
    return [F.xxhash64(F.lit(seed), nulls, *values) for seed in range(seeds)]


def compare_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Songs whose rows differ between two catalogs, repeats included.

    A song is its normalised artist and title; rows without them are left
    out. Each row is hashed, and per song the hashes of ``after`` are added
    and those of ``before`` subtracted: what is left is zero only if both hold
    the same rows equally often. Rows are thus added up where they are read
    and never sorted or compared in pairs, however many a song has.
    """

    def keyed(catalog: DataFrame, sign: int) -> DataFrame:
        # Halves of 32 bits, so that sums of two thousand million rows fit a long.
        halves = [part for h in row_hashes() for part in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        return catalog.where("artist is not null and song is not null").select(
            normalized_key(F.col("artist")).alias("artist_key"),
            normalized_key(F.col("song")).alias("title_key"),
            F.lit(int(sign < 0)).alias("old"),
            *[(F.lit(sign) * half).alias(f"h{i}") for i, half in enumerate(halves)],
        )

    both = keyed(before, -1).unionByName(keyed(after, 1))
    songs = both.groupBy("artist_key", "title_key").agg(
        F.sum("old").alias("n_before"), F.sum(1 - F.col("old")).alias("n_after"), *[F.sum(f"h{i}").alias(f"h{i}") for i in range(4)]
    )
    change = F.when(F.col("n_before") == 0, "added").when(F.col("n_after") == 0, "removed").otherwise("changed")
    return songs.where("h0 <> 0 or h1 <> 0 or h2 <> 0 or h3 <> 0 or n_before <> n_after").select(
        "artist_key", "title_key", "n_before", "n_after", change.alias("change")
    )


def refresh_catalog(spark: SparkSession, lines: DataFrame, table: str, folder: str) -> DataFrame:
    """Replace the published catalog ``table`` by the landed files; return what changed.

    The catalog before is found by its published name, in whatever session it
    was made. The changes are stored in ``folder`` beside the new catalog,
    before it is published, so that a job that stops in between can run again.
    """
    before = spark.read.parquet(tables.published(spark, table))
    path = f"{folder}/catalog"
    loading.write_catalog(lines, path)
    compare_catalogs(before, spark.read.parquet(path)).write.parquet(f"{folder}/changes")
    tables.publish(spark, table, path)
    tables.point_table(spark, table, path)
    return spark.read.parquet(f"{folder}/changes")
