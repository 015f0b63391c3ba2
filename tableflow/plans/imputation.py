"""Missing numbers filled with values typical of the artist."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalized_key
from ..operators.joins import lookup_join
from ..schema import SONG_COLUMNS, SONG_FIELDS
from ..session import cut_lineage, spread

NUMBERS = {name: kind for name, kind in SONG_FIELDS if kind in ("int", "double")}


def is_missing(name: str) -> Column:
    """True for null and, in a column of doubles, NaN."""
    value = F.col(name)
    return value.isNull() | F.isnan(value) if NUMBERS[name] == "double" else value.isNull()


def medians(counts: DataFrame, *keys: str) -> DataFrame:
    """``(keys, median)`` of ``(keys, value, n)``, where each value stands for ``n`` rows.

    The median is the value at half of the rows, rounded up, so it always
    occurs. All values are sorted into ranges. The rows of each range tell which
    one holds a group's median, and only that one is looked through: a group
    may be of any size.
    """
    ranged = cut_lineage(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    parts = ranged.groupBy(*keys, "part").agg(F.sum("n").alias("in_part")).select(
        *keys,
        "part",
        (F.sum("in_part").over(group.orderBy("part")) - F.col("in_part")).alias("before"),
        "in_part",
        F.expr("(sum(in_part) over (partition by {}) + 1) div 2".format(", ".join(f"`{key}`" for key in keys))).alias("middle"),
    )
    holding = parts.where("before < middle and middle <= before + in_part").select(*keys, "part", (F.col("middle") - F.col("before")).alias("place"))
    # Sums within the ranges need the order that the join needs, so rows are moved and sorted once for both.
    reached = ranged.withColumn("reached", F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value")))
    return reached.join(holding, [*keys, "part"]).where("reached >= place").groupBy(*keys, "part").agg(F.min("value").alias("median")).drop("part")


def overall_medians(songs: DataFrame) -> dict[str, float]:
    """The median of each column over all songs, for columns that have any number.

    Approximate quantiles enclose each median. Numbers beyond them are counted
    as if they were equal to them: that leaves the median where it is, and only
    few different numbers to sort.
    """
    numbers = {name: F.when(~is_missing(name), F.col(name).cast("double")) for name in NUMBERS}
    around = songs.select(*[F.percentile_approx(value, [0.49, 0.51], 1000).alias(name) for name, value in numbers.items()]).first()
    near = [
        F.struct(F.lit(name).alias("column"), F.when(value.isNotNull(), F.greatest(F.lit(around[name][0]), F.least(F.lit(around[name][1]), value))).alias("value"))
        for name, value in numbers.items()
        if around[name]
    ]
    if not near:
        return {}
    counts = songs.select(F.inline(F.array(*near))).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    return {r["column"]: r["median"] for r in medians(counts, "column").collect()}


def fill_with_medians(songs: DataFrame) -> DataFrame:
    """All songs, with each missing number replaced by its median over the artist's songs.

    Songs without an artist, and artists without any such number, take the
    median of the whole catalog; a column without numbers becomes 0. Filled
    values never count. Only columns in which an artist lacks a number are
    sorted by artist, and only songs that lack one are moved to be filled.
    """
    artist_key = normalized_key(F.col("artist")).alias("artist_key")
    incomplete = reduce(or_, map(is_missing, NUMBERS))
    overall = overall_medians(songs)

    gaps = spread(songs.where(incomplete & F.col("artist").isNotNull()).select("artist", *[is_missing(name).alias(f"lacks_{name}") for name in NUMBERS]))
    lacking = gaps.groupBy(artist_key).agg(*[F.max(f"lacks_{name}").alias(f"lacks_{name}") for name in NUMBERS])
    needed = lookup_join(songs.select(artist_key, *NUMBERS), lacking, "artist_key").select(
        "artist_key", *[F.when(F.col(f"lacks_{name}") & ~is_missing(name), F.col(name).cast("double")).alias(name) for name in NUMBERS]
    )
    values = F.array(*[F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("column"), F.col(name).alias("value"))) for name in NUMBERS])
    present = spread(needed, songs).select("artist_key", F.inline(F.array_compact(values)))
    by_artist = medians(cut_lineage(present.groupBy("artist_key", "column", "value").agg(F.count("*").alias("n"))), "artist_key", "column")
    typical = by_artist.groupBy("artist_key").agg(*[F.max(F.when(F.col("column") == name, F.col("median"))).alias(f"typical_{name}") for name in NUMBERS])
    joined = lookup_join(spread(songs.where(incomplete)).select(*SONG_COLUMNS, artist_key), typical, "artist_key", "left")

    def filled(name: str) -> Column:
        typical = F.coalesce(F.col(f"typical_{name}"), F.lit(overall.get(name, 0.0))).cast(NUMBERS[name])
        return F.when(is_missing(name), typical).otherwise(F.col(name)).alias(name)

    completed = joined.select(*[filled(name) if name in NUMBERS else F.col(name) for name in SONG_COLUMNS])
    return songs.where(~incomplete).select(*SONG_COLUMNS).unionByName(completed)
