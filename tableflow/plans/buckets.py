"""A catalog in buckets of songs, of which a merge writes only those it touches.

Each bucket is a folder of its own, and a release lists the folders that make
up the table. A merge reads and writes the buckets of the received songs; the
next release names the new folders for them and the old ones for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalized_key
from ..schema import SONG_COLUMNS
from ..sources import tables
from .quality import upsert_songs

COLUMNS = [*SONG_COLUMNS, "received_at"]


def bucket_of(buckets: int) -> Column:
    """The bucket of a row: by its song, or by all of its columns if it lacks artist or title."""
    song = F.xxhash64(normalized_key(F.col("artist")), normalized_key(F.col("song")))
    whole = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in COLUMNS])
    return F.pmod(F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), song).otherwise(whole), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, folder: str, buckets: int) -> list[int]:
    """Write the rows below ``folder``, parted by bucket; return the buckets that have any."""
    held = Observation("buckets")
    rows = rows.select(*COLUMNS, bucket_of(buckets).alias("bucket"))
    # Rebalancing splits a large bucket over several tasks.
    rows.observe(held, F.collect_set("bucket").alias("held")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    return list(held.get["held"])


def store_catalog(songs: DataFrame, folder: str, table: str, buckets: int = 16) -> DataFrame:
    """Publish the songs as the bucketed catalog ``table``."""
    if "received_at" not in songs.columns:
        songs = songs.withColumn("received_at", F.lit(None).cast("timestamp"))
    held = write_buckets(songs, folder, buckets)
    # The name of the first folder says how many buckets there are; it holds no rows, so an empty table can be read as well.
    empty = f"{folder}-of-{buckets}"
    songs.sparkSession.createDataFrame([], songs.select(*COLUMNS).schema).write.parquet(empty)
    return _publish(songs.select(*COLUMNS), table, [empty, *[f"{folder}/bucket={b}" for b in sorted(held)]])


def _publish(rows: DataFrame, table: str, folders: list[str]) -> DataFrame:
    return tables.release(rows.sparkSession, table, {table: folders}, {table: rows.schema})[table]


def merge_received(spark: SparkSession, received: DataFrame, folder: str, table: str) -> DataFrame:
    """Merge received rows into the bucketed catalog ``table``; see ``upsert_songs`` for the rules.

    Until the new release is published, readers have the old one, and a
    merge that stopped can simply run again.
    """
    empty, *folders = tables.released(spark, table)[table]
    buckets = int(empty.rpartition("-of-")[2])
    touched = {r.bucket for r in received.select(bucket_of(buckets).alias("bucket")).distinct().collect()}
    if not touched:
        return tables.open_release(spark, table)[table]
    number = lambda path: int(path.rpartition("=")[2])
    schema = tables.open_release(spark, table)[table].schema
    before = spark.read.schema(schema).parquet(empty, *[f for f in folders if number(f) in touched])
    held = write_buckets(upsert_songs(before, received), folder, buckets)
    kept = [f for f in folders if number(f) not in touched]
    return _publish(before, table, [empty, *sorted([*kept, *[f"{folder}/bucket={b}" for b in held]], key=number)])
