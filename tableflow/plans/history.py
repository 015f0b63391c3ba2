"""Each song's popularity over time, which the daily refresh of the catalog overwrites.

The history is a stored table with one row for each period in which a song kept
its popularity. A row also lists the dates on which exports showed that value
(``seen``). So a file that lands late can split or join periods exactly, and no
older file is parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import normalized_key
from ..operators.joins import lookup_join
from ..session import run_dir
from ..sources import tables
from . import loading

SONG = ["artist_key", "title_key"]
PERIODS = "artist_key string, title_key string, popularity int, valid_from date, valid_to date, seen array<date>"
FILES = "file_name string, landed_at timestamp, n_lines long, h1 decimal(30,0), h2 decimal(30,0)"
# Stored histories are laid out by this number of buckets; a refresh writes those of the songs it brings.
BUCKETS = 16


def daily_popularity(lines: DataFrame) -> DataFrame:
    """``(artist_key, title_key, date, popularity)``: the greatest value among a song's valid records of a drop date.

    Records without artist, title, popularity or a drop date in their file's
    name say nothing about a song's history.
    """
    records = loading.validated_records(lines).where("reason is null").select(
        normalized_key(F.col("artist")).alias("artist_key"),
        normalized_key(F.col("song")).alias("title_key"),
        loading.drop_date(F.col("file_name")).alias("date"),
        "popularity",
    )
    return records.dropna().groupBy(*SONG, "date").agg(F.max("popularity").alias("popularity"))


def periods(seen: DataFrame) -> DataFrame:
    """Unbroken runs of equal popularity in ``(artist_key, title_key, date, popularity)``.

    Of several values for a date, the greatest counts. Dates without a record
    neither end nor start a run. A run is valid until the song's next one starts.
    """
    daily = seen.groupBy(*SONG, "date").agg(F.max("popularity").alias("popularity"))
    by_date = Window.partitionBy(*SONG).orderBy("date")
    changed = ~F.col("popularity").eqNullSafe(F.lag("popularity").over(by_date))
    runs = daily.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(by_date))
    found = runs.groupBy(*SONG, "run").agg(
        F.first("popularity").alias("popularity"), F.min("date").alias("valid_from"), F.array_sort(F.collect_list("date")).alias("seen")
    )
    next_run = F.lead("valid_from").over(Window.partitionBy(*SONG).orderBy("valid_from"))
    return found.select(*SONG, "popularity", "valid_from", next_run.alias("valid_to"), "seen")


def bucket_of() -> Column:
    return F.pmod(F.xxhash64(*SONG), F.lit(BUCKETS)).cast("int")


def extend_history(lines: DataFrame, name: str) -> DataFrame:
    """Take the files of ``lines`` that the history ``name`` doesn't know yet into it; return its periods.

    Files that repeat an earlier one exactly are left out. The periods and the
    list of known files are published together: a run that stops early changes
    nothing, and a run without new files writes nothing. Taking in files as they
    land gives the same history as taking in all at once. One run at a time may
    extend a history.
    """
    spark = lines.sparkSession
    before = tables.released_if_any(spark, name)
    known = _read(spark, FILES, before.get(f"{name}_files", []))
    folder = run_dir(spark, f"{name}-history")
    new_lines = lookup_join(lines, known.select("file_name"), "file_name", "left_anti")
    loading.file_fingerprints(new_lines).write.parquet(f"{folder}/new-files")
    new_files = spark.read.parquet(f"{folder}/new-files")
    if before and new_files.isEmpty():
        return tables.open_release(spark, name)[name]

    _without_repeated(lines, new_files, known).write.partitionBy("bucket").parquet(f"{folder}/daily")
    daily = spark.read.schema(f"{', '.join(f'{c} string' for c in SONG)}, date date, popularity int, bucket int").parquet(f"{folder}/daily")
    touched = {r.bucket for r in daily.select("bucket").distinct().collect()}
    stored = before.get(name, [])
    old = _read(spark, PERIODS, [path for path in stored if _bucket(path) in touched])
    seen = old.select(*SONG, F.explode("seen").alias("date"), "popularity").unionByName(daily.drop("bucket"))
    # Rebalancing splits a large bucket over several tasks.
    periods(seen).withColumn("bucket", bucket_of()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{folder}/periods")
    if not stored:
        spark.createDataFrame([], PERIODS).write.parquet(f"{folder}/empty")
        stored = [f"{folder}/empty"]
    known.unionByName(new_files).select(*known.columns).write.parquet(f"{folder}/files")
    parts = {
        name: [*[path for path in stored if _bucket(path) not in touched], *[f"{folder}/periods/bucket={b}" for b in sorted(touched)]],
        f"{name}_files": [f"{folder}/files"],
    }
    return tables.release(spark, name, parts, {name: StructType.fromDDL(PERIODS), f"{name}_files": known.schema})[name]


def _without_repeated(lines: DataFrame, new_files: DataFrame, known: DataFrame) -> DataFrame:
    """What new files say for each date, without those that repeat another; ``bucket`` is the song's.

    Of the known files, only those with the fingerprint of a new one are read again.
    """
    alike = known.join(new_files, ["n_lines", "h1", "h2"], "left_semi")
    compared = lookup_join(lines, alike.select("file_name").unionByName(new_files.select("file_name")), "file_name", "left_semi")
    repeated = loading.duplicate_deliveries(compared).select("file_name")
    taken = new_files.join(repeated, "file_name", "left_anti").select("file_name")
    return daily_popularity(lookup_join(lines, taken, "file_name", "left_semi")).withColumn("bucket", bucket_of())


def _bucket(path: str) -> int | None:
    number = path.rpartition("/bucket=")
    return int(number[2]) if number[1] else None


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
