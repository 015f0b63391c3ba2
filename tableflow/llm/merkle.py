"""Merkle manifests of tables, with a proof for each row.

Rows are the leaves of a tree, in the order of their ids. Every node is
labelled with the interval of leaf ranks that it covers. A node's parent is
the one of the next level whose interval contains its own, found by a join on
the rank's bucket at that level; its siblings are what remains of the parent's
interval. Trees of groups hang below one root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tableflow.llm.storage import stored
from tableflow.operators.joins import lookup_join

HEX = 64  # characters of a digest


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values, each with its length in bytes before it; nulls are marked."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``lo``, the rank within ``tree`` by ``id``, ``hi`` after it and ``n``, the tree's leaves.

    Leaves are range-partitioned, so a large tree is ranked by many tasks:
    ranks go on from how many leaves the partitions before hold.
    """
    order = ["tree", "id", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = W.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("tree", "part", (before - F.col("first")).alias("offset"), F.sum("n").over(whole).alias("n"))
    lo = F.col("at") + F.col("offset")
    return lookup_join(placed, offsets, ["tree", "part"]).withColumns({"lo": lo, "hi": lo + 1}).drop("part", "at", "offset")


def grow(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of all trees by level, from ``(tree, id, digest)``, until each tree has one node left.

    Nodes above the leaves have their children's digests in ``below``, joined in order.
    """
    levels = [stored(ranked(leaves), "leaves")]
    largest = levels[0].agg(F.max("n")).first()[0] or 0
    while (width := fanout ** len(levels)) < largest * fanout:
        children = F.array_sort(F.collect_list(F.struct("lo", "digest")))
        nodes = (
            levels[-1]
            .where(F.col("n") > width // fanout)
            .groupBy("tree", "n", F.floor(F.col("lo") / width).alias("bucket"))
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.array_join(F.transform(children, lambda c: c["digest"]), "").alias("below"))
        )
        levels.append(stored(nodes.select("tree", "n", "lo", "hi", "below", F.sha2("below", 256).alias("digest")), "nodes"))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of the node that covers all leaves of its tree."""
    tops = [nodes.where("lo = 0 and hi = n").select("tree", "digest") for nodes in levels]
    return stored(tops[0] if len(tops) == 1 else tops[0].unionAll(roots(levels[1:])), "roots")


def with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``path``: the siblings before and after each node on the way up.

    ``above`` has ``(tree, path)``, how the path goes on above a tree's root,
    and any columns that the leaves of the tree get. Paths are handed down
    from level to level, so a node meets its own children only.
    """
    extra = [c for c in above.columns if c not in ("tree", "path")]
    known = None
    for level in reversed(range(len(levels))):
        nodes, width = levels[level], fanout**level
        found = nodes.where("lo = 0 and hi = n").join(above, "tree")
        if known is not None:
            bucket = lambda: F.floor(F.col("lo") / (width * fanout)).alias("bucket")
            parents = known.select("tree", bucket(), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("below").alias("family"), "path", *extra)
            inside = nodes.select("*", bucket()).join(parents, ["tree", "bucket"]).where("from <= lo and hi <= to")
            place = ((F.col("lo") - F.col("from")) / width).cast("int") * HEX
            siblings = F.struct(F.substr("family", F.lit(1), place).alias("before"), F.substr("family", place + HEX + 1).alias("after"))
            inside = inside.withColumn("path", F.concat(F.array(siblings), "path"))
            found = found.unionByName(inside.select(*found.columns))
        known = found
    return known


def manifest(leaves: DataFrame, *, fanout: int = 8) -> tuple[DataFrame, str | None]:
    """The leaves ``(tree, id, digest)`` with ``subroot`` and ``path``, and the root above all trees.

    Within a tree leaves ascend by ``id``, and every ``fanout`` nodes in a row
    have a parent whose digest is that of theirs joined; the last may have
    fewer. Trees ascend by name, null first, and are the leaves of the top
    tree. Further columns stay. The root is None if there are no leaves.
    """
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # null first, then by bytes
    levels = grow(leaves.withColumn("tree", name), fanout)
    subroots = roots(levels)
    top = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), fanout)
    root = roots(top).first()
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    above = with_paths(top, roots(top).select("tree", nothing.alias("path")), fanout)
    above = stored(above.select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "path"), "subroots")
    found = with_paths(levels, above, fanout)
    return found.withColumn("tree", F.when(F.col("tree") != "", F.substr("tree", F.lit(2)))).drop("n", "lo", "hi"), root and root["digest"]


def proof(path: Column) -> Column:
    """All siblings of a path, level by level and left to right."""
    return F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), "")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, digest, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
