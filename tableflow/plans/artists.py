"""Artists who are connected through guest appearances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_key, strip_blanks
from ..operators.components import connected_components
from ..session import cut_lineage


def guests(title: Column) -> Column:
    """The artists that a normalised title credits as ``(feat. one, another & a third)``."""
    credits = F.array_join(F.regexp_extract_all(title, F.lit(r"\(feat\. ([^)]*)\)"), F.lit(1)), ",")
    return F.filter(F.transform(F.split(credits, "[,&]"), strip_blanks), lambda name: name != "")


def artist_circles(songs: DataFrame) -> DataFrame:
    """Per artist with a guest, or who is one: its circle, the circle's size and its direct partners.

    A circle is everybody who can be reached over guest appearances. It is
    named by its least artist in the order of code points.
    """
    named = songs.where("artist is not null and song is not null")
    keyed = named.select(normalized_key(F.col("artist")).alias("a"), F.explode(guests(normalized_key(F.col("song")))).alias("b"))
    links = cut_lineage(keyed.where("a <> b").distinct())
    partners = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().groupBy("a").agg(F.count("*").alias("n_partners"))
    members = cut_lineage(connected_components(links))
    sizes = members.groupBy("component").agg(F.count("*").alias("n_artists"))
    return (
        members.join(sizes, "component")
        .join(partners.withColumnRenamed("a", "node"), "node")
        .select(F.col("node").alias("artist_key"), F.col("component").alias("circle"), "n_artists", "n_partners")
    )
