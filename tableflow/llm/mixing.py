"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a cap, the most times its documents may be
repeated. Sources that reach their cap are clamped there and their excess is
shared among the others by weight, until none is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tableflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents are drawn by a 63-bit hash, totalled in 2^16 equal ranges of it.
RANGE_BITS = 47


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: Column, seed: int) -> Column:
    """A document's place in the seeded random order, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source, size, weight)``: its words in a mix as large as all sources.

    With sources ordered by cap over weight, the level is the largest of
    (words left by the sources before) / (weight of this and later ones).
    A source without a positive weight gets 0. If all are clamped, the mix
    is smaller than the sources. The table has one row for each source.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    cap = F.col("size") * F.lit(float(max_epochs))
    order = W.orderBy(F.when(weight > 0, cap / weight).otherwise(-1.0), "source")
    before = F.coalesce(F.sum(F.when(weight > 0, cap)).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("size").over(W.partitionBy())
    level = F.when(weight > 0, (total - before) / rest)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(W.partitionBy()))
        .withColumn("target", F.coalesce(F.least(cap, F.col("level") * weight), F.lit(0.0)))
        .drop("level")
    )


def plan_mix(sized: DataFrame, weights: DataFrame, *, max_epochs: float = 3.0) -> DataFrame:
    """How often each source's documents are taken.

    ``sized`` has ``(source, size, draw)`` for each document and ``weights``
    ``(source, weight)``; a null source is a source. A document is taken
    ``whole`` times, and once more if its draw is at most ``cut``: the cut
    lies where the documents in drawn order reach the fraction left, so a
    source misses its target by half a document or so. Only the one range of
    draws that holds the cut is ordered, never a whole source.
    """
    ranges = sized.groupBy("source", F.shiftright("draw", RANGE_BITS).alias("range")).agg(F.sum("size").alias("words"))
    ranges = stored(ranges, "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("words").alias("size"))
    sources = sources.join(weights.select(F.col("source").alias("name"), "weight"), F.col("source").eqNullSafe(F.col("name")), "left")
    repeats = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    targets = (
        water_fill(sources.select("source", "size", "weight"), max_epochs)
        .withColumn("whole", F.floor(repeats))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("size"))
    )
    targets = stored(targets, "mix-targets")
    running = W.partitionBy("source").orderBy("range")
    edge = (
        ranges.withColumn("before", F.sum("words").over(running) - F.col("words"))
        .join(targets.select(F.col("source").alias("name"), "part"), F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("before") < F.col("part")) & (F.col("part") <= F.col("before") + F.col("words")))
        .select("name", "range", "before", "part")
    )
    at_edge = sized.join(edge, F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("draw", RANGE_BITS) == F.col("range")))
    reached = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    last = (
        at_edge.select("source", "draw", "part", reached.alias("reached"))
        .where("reached <= part")
        .groupBy(F.col("source").alias("last_source"))
        .agg(F.max("draw").alias("last"))
    )
    edge = edge.select("name", F.shiftleft("range", RANGE_BITS).alias("range_start"))
    return (
        targets.join(edge, F.col("source").eqNullSafe(F.col("name")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
        .select(
            "source",
            F.col("size").alias("source_size"),
            "target",
            "whole",
            F.coalesce("last", F.col("range_start") - 1, F.lit(-1)).alias("cut"),
        )
    )


def repetitions(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``repeats`` to documents with ``source`` and ``draw``."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return (
        documents.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
        .withColumn("repeats", F.col("whole") + (F.col("draw") <= F.col("cut")).cast("long"))
        .drop("plan_source", "whole", "cut")
    )


def rotating_weights(sized: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources by code point, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    return sized.select("source").distinct().withColumn("weight", (place - 1) % cycle + 1)


def measured(documents: DataFrame, seed: int) -> DataFrame:
    """``(doc_id, source, size, draw)`` of every document, stored."""
    return stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), seed).alias("draw")),
        "mix-sizes",
    )


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, *, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Documents repeated as often as the mix takes them, with their own columns.

    Without ``weights`` the sources weigh 1, 2 and 3 in turn. Null and empty
    texts have no words and follow the same draw. Repeated rows of one
    document are taken alike.
    """
    sized = measured(documents, seed)
    plan = stored(plan_mix(sized, weights or rotating_weights(sized), max_epochs=max_epochs), "mix-plan")
    work = documents.select("source", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), draw(F.col("doc_id"), seed).alias("draw"))
    taken = repetitions(work, plan).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select("row.*")
