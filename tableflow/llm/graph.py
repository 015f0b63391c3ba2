"""Connected components of links, in tasks and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import stored


def smallest_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            return label
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on a link ``(a, b)`` of long ids.

    The component is its smallest node. Links to itself and repeated links
    change nothing; nodes without another one are left out. Each round hooks
    every node's neighbours to the smallest one it knows (first the larger
    neighbours, then the smaller), until nothing changes. Rounds are stored,
    joins are on single keys and nothing but a count and a checksum reaches
    the driver, so a node with very many links is split like any skewed key.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hooked = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hooked.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            hooked.join(low, "a")
            .where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(low.select("a", F.col("low").alias("b")))
            .distinct(),
            "links",
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
