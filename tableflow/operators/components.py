"""Connected components of a graph whose nodes can be ordered, such as names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node linked with another one by ``(a, b)``.

    A component is named by its least node. In turns, the greater and the
    lesser neighbours of every node are linked with the least node it knows,
    which halves long chains, until a turn changes nothing. Links are joined by
    node and never gathered, so a node may have any number of them.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = cut_lineage(links.where("a <> b").select(pair("a", "b").alias("pair")).distinct().select("pair.*"))
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        across = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(across.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _state(links: DataFrame) -> tuple[int, int | None]:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
